"""Properties: duplicate removal is idempotent, both sides of a match agree
on a swap, and the scoring rules agree with a plain-Python statement of
them on random inputs (including NULLs)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import bag
from tryline.functions import columns as C
from tryline.operators import matches
from tryline.plans.season import Season

score = st.one_of(st.none(), st.integers(min_value=0, max_value=60).map(float))


def swapped_py(r, d, r2, d2, tol=2.0):
    if None in (r, d, r2, d2):
        return False
    return (r != r2 and abs(r - d2) <= tol and abs(r2 - d) <= tol
            and abs(r - d2) + abs(r2 - d) < abs(r - d) + abs(r2 - d2))


def points_py(s, o):
    if s is None or o is None:
        return None, 0
    result = 4 if s > o else 2 if s == o else 0
    return result, 1 if s < o and o - s <= 7 else 0


def test_dedup_is_idempotent(spark, sf001):
    s = Season(spark, sf001)
    once = s.kept_matches
    twice = matches.dedup_fixtures(once)
    assert bag(once.collect()) == bag(twice.collect())


def test_both_sides_agree_on_a_swap(spark, sf001):
    scores = Season(spark, sf001).team_match_scores
    per_match = scores.groupBy("match_id").agg(F.count_distinct("is_score_swapped").alias("n"))
    assert per_match.where("n > 1").count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(score, score, score, score), min_size=1, max_size=200))
def test_scoring_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "r double, d double, r2 double, d2 double")
    out = df.select(
        "r", "d", "r2", "d2",
        C.is_score_swapped("r", "d", "r2", "d2").alias("swap"),
        C.is_score_swapped("r2", "d2", "r", "d").alias("swap_other_side"),
        C.match_points("r", "r2").alias("mp"),
        C.losing_bonus("r", "r2").alias("lb"),
    ).collect()
    for row in out:
        assert row.swap == swapped_py(row.r, row.d, row.r2, row.d2)
        assert row.swap == row.swap_other_side
        assert (row.mp, row.lb) == points_py(row.r, row.r2)
