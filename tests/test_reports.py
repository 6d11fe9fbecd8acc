"""Season reports and checks on a few made-up side results, with rows worked out
by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from tryline.operators import matches, players, quality, scoring

COLUMNS = """match_id string, team_id string, opponent_id string, date_key long, is_home string, has_scores boolean,
    team_score double, derived_score double, corrected_score double, opponent_score double, is_score_swapped boolean,
    match_points long, losing_bonus_point long, try_bonus_point long, total_points long"""
ROWS = [
    ("m1", "ash", "birch", 20251004, "Y", True, 20.0, 20.0, 20.0, 10.0, False, 4, 0, 1, 5),
    ("m1", "birch", "ash", 20251004, "N", True, 10.0, 12.0, 10.0, 20.0, False, 0, 0, 0, 0),
    # scores filed against the wrong sides
    ("m2", "birch", "ash", 20251011, "Y", True, 13.0, 15.0, 15.0, 13.0, True, 4, 0, 0, 4),
    ("m2", "ash", "birch", 20251011, "N", True, 15.0, 13.0, 13.0, 15.0, True, 0, 1, 0, 1),
    ("m3", "ash", "cedar", 20251012, "N", True, 9.0, None, 9.0, 9.0, False, 2, 0, 0, 2),
    ("m3", "cedar", "ash", 20251012, "Y", True, 9.0, None, 9.0, 9.0, False, 2, 0, 0, 2),
    # no score yet; one side unmapped; a side landed twice
    ("m4", "ash", "cedar", 20251101, "Y", True, None, None, None, 3.0, False, None, 0, 1, None),
    ("m4", "cedar", "ash", 20251101, "N", True, 3.0, None, 3.0, None, False, None, 0, 0, None),
    ("m5", "ash", None, 20251102, "Y", False, 50.0, 50.0, None, None, None, None, None, None, None),
    ("m5", None, None, 20251102, "N", False, 0.0, None, None, None, None, None, None, None, None),
    ("m6", "cedar", "birch", 20251018, "Y", True, 30.0, None, 30.0, 0.0, False, 4, 0, 0, 4),
    ("m6", "cedar", "birch", 20251018, "Y", True, 30.0, None, 30.0, 0.0, False, 4, 0, 0, 4),
    ("m6", "birch", "cedar", 20251018, "N", True, 0.0, None, 0.0, 30.0, False, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame(ROWS, COLUMNS).cache()


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_scores_filed_against_the_wrong_sides(results):
    assert rows(scoring.score_swaps(results)) == {("m2", "birch", "ash", 13.0, 15.0, 15.0, 13.0)}
    assert rows(scoring.score_discrepancies(scoring.team_match_scores(results))) == {
        ("m1", "birch", 10.0, 12.0, -2.0, False), ("m2", "birch", 13.0, 15.0, -2.0, True), ("m2", "ash", 15.0, 13.0, 2.0, True),
    }


def test_checks_of_points(results):
    points, scores = scoring.team_match_points(results), scoring.team_match_scores(results)
    assert rows(quality.points_sum(points)) == {("m6", 8)}
    assert rows(quality.two_teams(results)) == {("m6", 3)}
    assert rows(quality.bonus_points(points)) == set() and rows(quality.points_match_scores(points, scores)) == set()
    wrong = points.withColumn("match_points", F.when(F.col("match_id") == "m1", 2).otherwise(F.col("match_points"))).withColumn("losing_bonus_point", F.lit(1))
    assert rows(quality.points_match_scores(wrong, scores)) == {("m1", "ash", 20.0, 10.0, 2), ("m1", "birch", 10.0, 20.0, 2)}
    assert ("m1", "ash", 2, 1, 1, 5) in rows(quality.bonus_points(wrong.where("match_id = 'm1'")))


def test_orphans_and_outsiders(spark):
    child = spark.createDataFrame([(1, "a"), (1, "A"), (7, "a"), (None, "b"), (7, None)], "k long, v string")
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (3, None)], "k long, v string")
    relations = [("child.k->parent.k", child, "k", parent, "k"), ("child.v->parent.v", child, "v", parent, "v")]
    assert rows(quality.relationships(relations)) == {("child.k->parent.k", "7", 2), ("child.v->parent.v", "A", 1), ("child.v->parent.v", "b", 1)}
    allowed = [("child.k", child, "k", [1]), ("child.v", child, "v", ["a", "b"]), ("parent.k", parent, "k", [1, 3])]
    assert rows(quality.accepted_values(allowed)) == {("child.k", "7", 2), ("child.v", "A", 1)}


def test_stats_that_reach_no_side(spark):
    stats = spark.createDataFrame([("A", "m1"), ("A", "m2"), ("A", "m2"), ("Z", "m1")], "team_id string, match_id string")
    sides = spark.createDataFrame([("A", "m1"), (None, "m1")], "source_id string, match_id string")
    mirrors = spark.createDataFrame([("m2", "m1")], "match_id string, kept_match_id string")
    found = sorted(tuple(r) for r in matches.orphaned_team_stats(stats, sides, mirrors).collect())
    assert found == [("A", "m2", "mirror_dropped"), ("A", "m2", "mirror_dropped"), ("Z", "m1", "no_side")]


def test_opponents_pair_every_copy(spark):
    sides = spark.createDataFrame([("m1", "ash", 5.0), ("m1", "ash", 5.0), ("m1", "birch", None), ("m1", None, 1.0), ("m2", "ash", 2.0)],
                                  "match_id string, team_id string, team_score double")
    for measure in ("tries", "conversions", "penalty_goals", "drop_goals"):
        sides = sides.withColumn(measure, F.lit(None).cast("double"))
    found = sorted((tuple(r) for r in scoring.opponent_pairs(scoring.score_pairs(sides)).collect()), key=str)
    assert found == [("m1", "ash", "birch", 5.0, None)] * 2 + [("m1", "birch", "ash", None, 5.0)] * 2
