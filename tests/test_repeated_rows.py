"""Repeated landed rows keep exact bag semantics: a side whose team row was
landed many times, with equal or with other values, keeps one row per side row
in the scores, the points and the fact. Both ways of cutting lineage give the
same tables. Ids and numbers are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import bag
from tests.tables import write_tables
from tryline.plans.season import Season

TARGET = "5e0d7a3c"
COPIES = 40


@pytest.fixture(scope="module")
def folder(spark, scratch):
    when = datetime(2025, 10, 4, 15)
    detail = {"match_id": "hot", "file_row": 0, "home_team_id": "A", "home_team": "Ash", "home_score": 24.0,
              "away_team_id": "B", "away_team": "Birch", "away_score": 10.0, "competition_id": TARGET}
    stats_a = {"team_id": "A", "match_id": "hot", "tries": 4.0, "conversions": 2.0}
    stats_b = {"team_id": "B", "match_id": "hot", "tries": 2.0}
    return write_tables(
        spark, scratch,
        match_registry=[{"match_id": "hot", "home_team": "Ash", "away_team": "Birch", "date": when}],
        match_details=[detail],
        team_history=[stats_a] * COPIES + [stats_b] * 3,
        ref_team=[{"team_id": "ash", "team_name": "Ash", "source_team_id": "A"},
                  {"team_id": "birch", "team_name": "Birch", "source_team_id": "B"}],
        ref_team_name_mapping=[{"source_team_name": "Ash", "team_id": "ash"},
                               {"source_team_name": "Birch", "team_id": "birch"}],
    )


def test_copies_pair_but_fact_keeps_one_row_per_side(spark, folder):
    s = Season(spark, folder)
    assert s.team_match_stats.count() == COPIES + 3
    assert s.team_match_scores.count() == COPIES + 3
    assert s.fact_team_match.count() == COPIES + 3
    assert s.team_match_points.where("team_id = 'ash'").select("total_points").distinct().collect()[0][0] == 5


@pytest.mark.parametrize("name", ["fact_team_match", "team_match_scores", "dim_player", "season_matches"])
def test_lineage_cut_modes_agree(spark, sf001, name):
    tables = [bag(getattr(Season(spark, sf001, materialize=mode), name).collect())
              for mode in ("checkpoint", "persist", "none")]
    assert tables[0] == tables[1] == tables[2]


def test_expand_copies_in_chunks(spark):
    from pyspark.sql import functions as F

    from tryline.operators.scoring import expand_copies

    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 8), ("d", 23)], "k string, copies long")
    got = expand_copies(df, chunk=7).groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.k: r.n for r in got} == {"a": 1, "b": 7, "c": 8, "d": 23}


def test_differing_copies_do_not_multiply(spark, scratch):
    """The away club's stats landed twice with other values: three side rows stay three."""
    when = datetime(2025, 10, 4, 15)
    folder = write_tables(
        spark, scratch,
        match_registry=[{"match_id": "m", "home_team": "Ash", "away_team": "Birch", "date": when}],
        match_details=[{"match_id": "m", "file_row": 0, "home_team_id": "A", "home_team": "Ash", "home_score": 24.0,
                        "away_team_id": "B", "away_team": "Birch", "away_score": 10.0, "competition_id": TARGET}],
        team_history=[{"team_id": "A", "match_id": "m", "tries": 4.0, "conversions": 2.0},
                      {"team_id": "B", "match_id": "m", "tries": 2.0}, {"team_id": "B", "match_id": "m", "tries": 1.0}],
        ref_team=[{"team_id": "ash", "team_name": "Ash", "source_team_id": "A"},
                  {"team_id": "birch", "team_name": "Birch", "source_team_id": "B"}],
        ref_team_name_mapping=[{"source_team_name": "Ash", "team_id": "ash"}, {"source_team_name": "Birch", "team_id": "birch"}],
    )
    s = Season(spark, folder)
    assert [s.team_match_stats.count(), s.team_match_points.count(), s.fact_team_match.count(), s.team_match_scores.count()] == [3] * 4
    points = {(r.team_id, r.total_points) for r in s.team_match_points.collect()}
    assert points == {("ash", 5), ("birch", 0)}


def test_fixture_key_ignores_the_session_zone(spark):
    from tryline.functions.columns import fixture_key

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-29 01:30:00' d, 'b' x, 'a' y").select(fixture_key("d", "x", "y")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-29 01:30:00|a|b"


def test_key_rules_name_each_violation(spark):
    from tryline.operators.quality import scores_points_keys

    scores = spark.createDataFrame([("m", "a", True), ("m", "a", None), ("m", "b", False)], "match_id string, team_id string, is_score_swapped boolean")
    points = spark.createDataFrame([("m", None, 0, 1), ("m", None, 0, None)], "match_id string, team_id string, try_bonus_point long, losing_bonus_point long")
    assert {tuple(r) for r in scores_points_keys(scores, points).collect()} == {
        ("team_match_scores", "unique_side", "m", "a", 2), ("team_match_scores", "not_null_is_score_swapped", None, None, 1),
        ("team_match_points", "unique_side", "m", None, 2), ("team_match_points", "not_null_team_id", None, None, 2),
        ("team_match_points", "not_null_losing_bonus_point", None, None, 1),
    }


def test_patched_player_table_is_stored(spark, sf001):
    from tryline.plans.marts import patch_player_table

    stored = patch_player_table(spark, sf001)
    assert "patched_player_stats" in stored.inputFiles()[0]
    assert stored.count() == Season(spark, sf001).season_player_stats.count()
