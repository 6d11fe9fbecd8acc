"""Dirty fixtures: unmapped names, NULL slug pairs that collide, a mirrored
pair at an unmapped venue and an override naming a club that is not
playing. Clubs and ids are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tryline.operators import quality
from tryline.plans.season import Season

TARGET = "5e0d7a3c"
SOURCE = {"Ash": "A", "Birch": "B", "Cedar": "C", "Elm": "E", "Fir": "F"}


def detail(mid, h, hs, a, as_, venue="v0"):
    return {"match_id": mid, "file_row": 0, "home_team_id": SOURCE[h], "home_team": h, "home_score": hs,
            "away_team_id": SOURCE[a], "away_team": a, "away_score": as_, "venue_id": venue,
            "competition_id": TARGET, "competition": "L", "season": 2025}


@pytest.fixture(scope="module")
def season(spark, scratch):
    day1, day2, day3, day4 = (datetime(2025, 10, d, 15) for d in (4, 11, 18, 25))
    rows = [
        (day1, detail("x1", "Elm", 10.0, "Ash", 12.0)),
        (day2, detail("y2", "Elm", 20.0, "Ash", 3.0)),
        (day2, detail("y1", "Fir", 3.0, "Birch", 20.0)),
        (day3, detail("z2", "Ash", 7.0, "Birch", 9.0)),
        (day3, detail("z1", "Birch", 7.0, "Ash", 9.0)),
        (day4, detail("w1", "Ash", 5.0, "Birch", 6.0, venue="vA")),
    ]
    folder = write_tables(
        spark, scratch,
        match_registry=[{"match_id": d["match_id"], "home_team": d["home_team"], "away_team": d["away_team"], "date": t}
                        for t, d in rows],
        match_details=[d for _, d in rows],
        ref_team=[{"team_id": n.lower(), "team_name": n, "source_team_id": i} for n, i in SOURCE.items() if n in ("Ash", "Birch", "Cedar")],
        ref_team_name_mapping=[{"source_team_name": n, "team_id": n.lower()} for n in ("Ash", "Birch", "Cedar")],
        team_history=[{"team_id": "A", "match_id": "x1", "tries": 5.0}],
        ref_venue_team_mapping=[{"venue_id": "vA", "team_id": "ash"}],
        ref_match_home_team_override=[{"match_id": "w1", "team_id": "cedar"}],
    )
    return Season(spark, folder)


def test_null_slug_pairs_collide_and_smallest_id_survives(season):
    kept = {r.match_id for r in season.kept_matches.collect()}
    assert "y1" in kept and "y2" not in kept
    assert "z1" in kept and "z2" not in kept


def test_override_naming_a_third_club_leaves_no_home(season):
    homes = {r.match_id: r.home_rows for r in quality.one_home(season.team_match_stats).collect()}
    assert homes["w1"] == 0
    assert homes["x1"] == 0
    null_slugs = quality.side_keys(season.team_match_stats).where(F.col("check") == "null_team_id").collect()
    assert {r.match_id for r in null_slugs} == {"x1", "y1"}
