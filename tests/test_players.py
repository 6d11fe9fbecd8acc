"""Player cleaning and the player dimension on hand-made appearances.
Players, clubs and names are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tryline.config import PlayerRules
from tryline.operators import dimensions, players
from tryline.schemas import PLAYER_HISTORY, REF_POSITION, REF_TEAM


def rows(spark, data):
    full = [tuple(d.get(f.name) for f in PLAYER_HISTORY.fields) for d in data]
    return spark.createDataFrame(full, PLAYER_HISTORY)


@pytest.fixture(scope="module")
def positioned(spark):
    data = []
    for pos, n in (("lock", 3), ("hooker", 2), ("fullback", 2), ("fly_half", 1)):
        data += [{"player_id": "p1", "position": pos, "name": "Al", "team_id": "T1", "game_date": 20250101}] * n
    data += [
        {"player_id": "p2", "position": "wing", "name": "Bo B", "team_id": "T1", "game_date": 20250101},
        {"player_id": "p2", "position": "wing", "name": "Bo B", "team_id": "T1", "game_date": 20250102},
        {"player_id": "p2", "position": "wing", "name": "B. B", "team_id": "T2", "game_date": 20250301},
        {"player_id": "p2", "position": "wing", "name": "B. B", "team_id": "T1", "game_date": 20250302},
        {"player_id": "p3", "position": "mystery", "name": None, "team_id": "T9", "game_date": None},
        {"player_id": "p4", "position": None, "name": "Never", "team_id": "T1", "game_date": 20250101},
    ]
    return players.positioned_rows(rows(spark, data))


def test_top_positions_tie_by_label(positioned):
    top = players.top_positions(players.position_counts(positioned)).where(F.col("player_id") == "p1")
    assert [r.position for r in top.orderBy("position_rank").collect()] == ["lock", "fullback", "hooker"]


def test_modal_name_latest_wins_tie(positioned):
    got = {r.player_id: (r.name, r.team_id) for r in players.modal_attributes(positioned).collect()}
    assert got["p2"] == ("B. B", "T1")
    assert got["p3"] == (None, "T9")
    assert "p4" not in got


def test_dim_player(spark, positioned):
    pos = spark.createDataFrame(
        [(-1, "unknown", "", "Unknown", "Unknown", "-"), (4, "lock", "", "Second Row", "Forwards", "4/5"),
         (2, "hooker", "", "Front Row", "Forwards", "2"), (15, "fullback", "", "Back Three", "Backs", "15"),
         (11, "wing", "", "Back Three", "Backs", "11/14")], REF_POSITION)
    team = spark.createDataFrame([tuple({"team_id": "club_one", "team_name": "Club One", "source_team_id": "T1"}.get(f.name)
                                        for f in REF_TEAM.fields)], REF_TEAM)
    dim = {r.player_id: r for r in dimensions.dim_player(positioned, pos, team).collect()}
    assert (dim["p1"].primary_position_key, dim["p1"].secondary_position_key, dim["p1"].tertiary_position_key) == (4, 15, 2)
    assert (dim["p2"].primary_position_key, dim["p2"].secondary_position_key) == (11, -1)
    assert dim["p3"].primary_position_key == -1 and dim["p3"].team_key is None
    assert dim["p1"].team_key is not None and "p4" not in dim


def test_exclusion_drops_null_compared_column(spark):
    df = rows(spark, [
        {"player_id": "x1", "team_id": None, "name": "A"},
        {"player_id": "x1", "team_id": "ok", "name": "A"},
        {"player_id": "x2", "team_id": "bad", "name": "Wrong"},
    ])
    rules = PlayerRules(exclusions=(("team_id", "x1", "bad"),), corrections=(("x2", "Wrong", "Right"),))
    out = players.clean_player_stats(df, rules).collect()
    assert sorted((r.player_id, r.team_id, r.name) for r in out) == [("x1", "ok", "A"), ("x2", "bad", "Right")]
    assert "player_name" not in players.clean_player_stats(df, rules).columns


def test_patch_keeps_every_row(spark):
    df = rows(spark, [{"player_id": "a", "name": "Sam", "team": "North"}, {"player_id": "b", "name": "Sam", "team": "South"}])
    out = players.patch_player_table(df, (("Sam", "North", "Samuel"),))
    assert sorted((r.player_id, r.name) for r in out.collect()) == [("a", "Samuel"), ("b", "Sam")]
    assert out.columns == df.columns
