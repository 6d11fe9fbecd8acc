"""The player-match fact and scouting figures on small made-up rows, with results
worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import frame
from tryline.functions.columns import surrogate_key
from tryline.operators import matches, scouting
from tryline.schemas import PLAYER_HISTORY, REF_POSITION, REF_TEAM, TEAM_HISTORY, TEAM_MEASURES


@pytest.fixture(scope="module")
def positions(spark):
    return frame(spark, REF_POSITION, [
        {"position_id": -1, "position": "unknown", "position_group": "Unknown"},
        {"position_id": 1, "position": "prop", "position_group": "Front Row"},
        {"position_id": 2, "position": "hooker", "position_group": "Front Row"},
    ])


def test_fact_rows(spark, positions):
    clubs = frame(spark, REF_TEAM, [{"team_id": "ash", "source_team_id": "A"}, {"team_id": "aspen", "source_team_id": "A"},
                                    {"team_id": "birch", "source_team_id": "B"}])
    resolved = spark.createDataFrame(
        [("m1", datetime(2025, 10, 4, 23), "ash"), ("m2", datetime(2025, 10, 5), None)], "match_id string, date timestamp_ntz, resolved_home string"
    )
    row = {"player_id": "p", "match_id": "m1", "team_id": "A", "team_vs_id": "B", "position": "prop", "game_date": 20251005, "tries": 1.0}
    stg = frame(spark, PLAYER_HISTORY, [
        row, {**row, "name": "Other Name"},  # differ in no column of the fact
        {**row, "tries": 2.0},
        {**row, "player_id": "q", "team_id": "B", "team_vs_id": "Z", "position": "Prop"},
        {**row, "player_id": "r", "match_id": "m2", "position": None},
        {**row, "player_id": "s", "team_id": None},
    ])
    key = {r.v: r.k for r in spark.createDataFrame([(v,) for v in "pqrs"] + [("ash",), ("birch",)], "v string").select("v", surrogate_key("v").alias("k")).collect()}
    fact = scouting.fact_player_match(stg, resolved, clubs, positions)
    found = {tuple(r) for r in fact.select("player_key", "team_key", "opponent_key", "match_id", "date_key", "position_key", "is_home", "tries").collect()}
    assert fact.count() == len(found) and found == {
        (key["p"], key["ash"], key["birch"], "m1", 20251004, 1, "Y", 1.0),
        (key["p"], key["ash"], key["birch"], "m1", 20251004, 1, "Y", 2.0),
        (key["q"], key["birch"], None, "m1", 20251004, -1, "N", 1.0),
        (key["r"], key["ash"], key["birch"], "m2", 20251005, -1, None, 1.0),
        (key["s"], None, key["birch"], "m1", 20251004, 1, None, 1.0),
    }


def test_player_profile(spark, positions):
    rows = [  # player, match, carries, tries
        (1, "m1", 4.0, None), (1, "m1", 6.0, None), (1, "m2", 5.0, None), (2, "m1", 5.0, 1.0), (3, "m1", 7.0, None), (3, "m2", None, None),
        (4, "m1", 1.0, 3.0), (5, "m1", 9.0, 9.0),  # 4 plays elsewhere, 5 has no position
    ]
    fact = spark.createDataFrame(rows, "player_key long, match_id string, carries double, tries double")
    for measure in scouting.PLAYING_MEASURES:
        if measure not in fact.columns:
            fact = fact.withColumn(measure, F.lit(None).cast("double"))
    players = spark.createDataFrame(
        [(1, "p1", "One", 1), (2, "p2", "Two", 2), (3, "p3", None, 1), (4, "p4", "Four", -1)],
        "player_key long, player_id string, name string, primary_position_key long",
    )
    found = {tuple(r) for r in scouting.player_scouting_profile(fact, players, positions).collect()}
    assert found == {
        ("p1", "One", "Front Row", "carries", 2, 5.0, 0.0),
        ("p2", "Two", "Front Row", "carries", 1, 5.0, 0.0),
        ("p3", None, "Front Row", "carries", 1, 7.0, 1.0),
        ("p2", "Two", "Front Row", "tries", 1, 1.0, None),
        ("p4", "Four", "Unknown", "carries", 1, 1.0, None),
        ("p4", "Four", "Unknown", "tries", 1, 3.0, None),
    }


def test_team_profile(spark):
    rows = [  # club, match, home, tries; the second row is a copy
        ("ash", "m1", "Y", 4.0), ("ash", "m1", "Y", 4.0), ("ash", "m2", "N", 1.0), ("ash", "m3", "Y", None),
        ("birch", "m1", "N", 1.0), ("cedar", "m2", "Y", 2.5), (None, "m4", "Y", 50.0),
    ]
    sides = spark.createDataFrame(rows, "team_id string, match_id string, is_home string, tries double")
    for measure in TEAM_MEASURES[1:]:
        sides = sides.withColumn(measure, F.lit(None).cast("double"))
    found = {tuple(r) for r in scouting.team_scouting_profile(sides).collect()}
    league = (4 + 1 + 1 + 2.5) / 4
    assert found == {
        ("ash", "all", "tries", 2, 2.5, league, 1), ("cedar", "all", "tries", 1, 2.5, league, 1), ("birch", "all", "tries", 1, 1.0, league, 3),
        ("ash", "home", "tries", 1, 4.0, 3.25, 1), ("cedar", "home", "tries", 1, 2.5, 3.25, 2),
        ("ash", "away", "tries", 1, 1.0, 1.0, 1), ("birch", "away", "tries", 1, 1.0, 1.0, 1),
    }


def test_stats_of_a_hot_match_can_be_split(spark):
    """Every stats row meets its side in an inner join, which may split them."""
    sides = spark.createDataFrame(
        [("ash", "A", "m1"), ("birch", "B", "m1"), ("ash", "A", "m2"), (None, None, "m3")], "team_id string, source_id string, match_id string"
    ).selectExpr("*", "20251004L AS date_key", "'15:00' AS kickoff_time", "1D AS team_score", "'Y' AS is_home", "'N' AS is_away")
    stats = frame(spark, TEAM_HISTORY, [{"team_id": "A", "match_id": "m1", "tries": 2.0}] * 500 + [{"team_id": "A", "match_id": "m9", "tries": 1.0}])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = matches.attach_team_stats(sides, stats)
        rows = joined.groupBy("team_id", "match_id", "tries").count().collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {tuple(r) for r in rows} == {("ash", "m1", 2.0, 500), ("birch", "m1", None, 1), ("ash", "m2", None, 1), (None, "m3", None, 1)}
    assert "Inner" in plan and "LeftOuter" not in plan
