"""The two publishing jobs: the season extract and the mart build."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime

import pytest

from tests.compare import bag
from tests.tables import write_tables
from tryline.operators import quality
from tryline.plans import checks
from tryline.plans.season import Season
from tryline.sources.files import read_published


def test_extract_publishes_and_reruns_to_the_same_tables(spark, scratch, sf001):
    root = f"{scratch}/raw-{uuid.uuid4().hex[:8]}"
    first = {r.table_name: r for r in checks.extract_season(spark, sf001, root).collect()}
    s = Season(spark, sf001)
    assert first["match_details"].rows_written == s.season_matches.count()
    assert first["player_stats"].rows_written == s.season_player_stats.count()
    before = bag(read_published(spark, root, "player_stats").collect())
    checks.extract_season(spark, sf001, root)
    assert bag(read_published(spark, root, "player_stats").collect()) == before
    assert len([v for v in os.listdir(f"{root}/player_stats") if v.startswith("v")]) == 2


MARTS = {"fact_team_match", "dim_player", "dim_team", "dim_stadium", "dim_position", "dim_date"}
POSITION = {"position_id": 1, "position": "prop", "position_description": "d", "position_group": "Front Row",
            "position_unit": "Forwards", "shirt_number": "1"}
STADIUM = {"stadium_id": "s1", "club_name": "Ash", "stadium_name": "Park", "venue_type": "Primary Home", "postcode": "P"}
ROUND = {"round_id": 1, "season": "25_26", "competition": "League", "round_type": "Regular",
         "start_date": date(2025, 10, 3), "end_date": date(2025, 10, 5)}


def build(spark, scratch, root, **changed):
    """Marts of one clean match between two made-up clubs, with some tables changed."""
    clubs = {"Ash": "A", "Birch": "B"}
    tables = {
        "match_registry": [{"match_id": "m1", "home_team": "Ash", "away_team": "Birch", "date": datetime(2025, 10, 4, 15)}],
        "match_details": [{"match_id": "m1", "file_row": 0, "home_team_id": "A", "home_team": "Ash", "home_score": 20.0,
                           "away_team_id": "B", "away_team": "Birch", "away_score": 3.0, "competition_id": "5e0d7a3c"}],
        "team_history": [{"team_id": "A", "match_id": "m1", "players": ["p1"]}],
        "player_history": [{"player_id": "p1", "match_id": "m1", "team_id": "A", "name": "Player One", "position": "prop"}],
        "ref_team": [{"team_id": n.lower(), "team_name": n, "source_team_id": i} for n, i in clubs.items()],
        "ref_team_name_mapping": [{"source_team_name": n, "team_id": n.lower()} for n in clubs],
        "ref_position": [POSITION, {**POSITION, "position_id": -1, "position": "unknown", "position_group": "Unknown"}],
        "ref_stadium": [STADIUM], "ref_rounds": [ROUND],
    }
    out = checks.build_marts(spark, write_tables(spark, scratch, **(tables | changed)), root).collect()
    assert {r.table_name for r in out} == MARTS
    return {r.table_name: r.rows for r in out}, {r.table_name for r in out if not r.published}


def test_clean_season_publishes_every_mart(spark, scratch):
    root = f"{scratch}/marts-{uuid.uuid4().hex[:8]}"
    rows, held = build(spark, scratch, root)
    assert held == set()
    assert rows == {"fact_team_match": 2, "dim_player": 1, "dim_team": 2, "dim_stadium": 1, "dim_position": 2, "dim_date": 730}
    # A fault holds back only what is built from it; the old contents stay.
    rows, held = build(spark, scratch, root, ref_position=[POSITION, {**POSITION, "position_id": -1, "position_group": "Nobody"}, POSITION])
    assert held == {"dim_position", "dim_player"} and rows["dim_position"] == 3
    assert read_published(spark, root, "dim_position").count() == 2


@pytest.mark.parametrize("table, rows, held", [
    ("ref_stadium", [{**STADIUM, "venue_type": "Field"}], {"dim_stadium", "dim_team"}),
    ("ref_rounds", [{**ROUND, "competition": "Friendly"}], {"dim_date"}),
    ("ref_team_name_mapping", [{"source_team_name": "Ash", "team_id": "ash"}], {"fact_team_match"}),
])
def test_faulty_lookups_hold_back_their_marts(spark, scratch, table, rows, held):
    assert build(spark, scratch, f"{scratch}/marts-{uuid.uuid4().hex[:8]}", **{table: rows})[1] == held


def test_counts_equal_the_listed_violations(spark, odd_dir):
    s = Season(spark, odd_dir)
    listed = {
        "check_season_match_keys": quality.season_match_keys(s.season_matches),
        "check_team_stats_keys": quality.team_stats_keys(s.season_team_stats),
        "check_player_stats_pairs": quality.player_stats_pairs(s.stg_player_stats),
        "check_side_keys": quality.side_keys(s.team_match_stats),
        "check_two_teams": quality.two_teams(s.fact_team_match),
        "check_one_home": quality.one_home(s.team_match_stats),
        "check_points_sum": quality.points_sum(s.team_match_points),
        "check_points_match_scores": quality.points_match_scores(s.team_match_points, s.team_match_scores),
        "check_bonus_points": quality.bonus_points(s.team_match_points),
        "check_accepted_values": checks.check_accepted_values(spark, odd_dir),
        "check_relationships": checks.check_relationships(spark, odd_dir),
        "not_null_total_points": s.fact_team_match.where("total_points IS NULL"),
    }
    report = {r.check_name: (r.failures, r.status) for r in checks.quality_report(spark, odd_dir).collect()}
    assert {name: failures for name, (failures, _) in report.items()} == {name: df.count() for name, df in listed.items()}
    assert all((status == "pass") == (failures == 0) for failures, status in report.values())


def test_command_line_extract(spark, scratch, sf001):
    from tryline.__main__ import main

    root = f"{scratch}/cli-{uuid.uuid4().hex[:8]}"
    main(["extract", sf001, root])
    assert read_published(spark, root, "match_details").count() == Season(spark, sf001).season_matches.count()


def test_release_removes_only_its_own_staging(spark, sf001):
    from tryline.session import checkpoint_dir

    root = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    s = Season(spark, sf001, materialize="checkpoint")
    s.season_matches.count()
    made = set(os.listdir(root)) - before
    assert len(made) == 1
    s.release()
    assert set(os.listdir(root)) == before
