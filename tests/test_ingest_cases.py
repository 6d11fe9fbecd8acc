"""Ingest scoping on hand-made matches: window bounds, other competitions,
rescues, shadowing, the whole-history roster and missing player files.
Ids and names are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.tables import write_tables
from tryline.operators import ingest
from tryline.plans.season import Season

TARGET = "5e0d7a3c"


def match(mid, when, h, a, comp=TARGET, date_text=None, file_row=0, hs=10.0, as_=5.0):
    return {
        "match_id": mid, "file_row": file_row, "date": date_text, "home_team_id": h, "home_team": h,
        "home_score": hs, "away_team_id": a, "away_team": a, "away_score": as_, "venue_id": None,
        "competition_id": comp, "competition": None if comp is None else ("Target League" if comp == TARGET else "Other"),
        "season": 2025, "kickoff_time": None,
    }


@pytest.fixture(scope="module")
def season(spark, scratch):
    rows = [
        ("start", datetime(2025, 8, 1, 0, 0), "A", "B", TARGET),
        ("end", datetime(2026, 7, 1, 0, 0), "A", "B", TARGET),
        ("late", datetime(2026, 7, 1, 15, 0), "A", "B", TARGET),
        ("other", datetime(2025, 9, 1, 15, 0), "A", "B", "ffffffff"),
        ("rescue", datetime(2025, 9, 8, 15, 0), "B", "C", None),
        ("half", datetime(2025, 9, 9, 15, 0), "A", "X", None),
        ("label1", datetime(2025, 9, 15, 15, 0), "A", "C", TARGET),
        ("twin", datetime(2025, 9, 15, 15, 0), "C", "A", None),
        ("copy1", datetime(2025, 9, 22, 15, 0), "B", "C", None),
        ("copy2", datetime(2025, 9, 22, 15, 0), "B", "C", None),
    ]
    registry = [{"match_id": m, "home_team": h, "away_team": a, "date": d} for m, d, h, a, _ in rows]
    registry.append(registry[0])  # listed twice
    details = [match(m, d, h, a, c, date_text="20250908" if m == "rescue" else None) for m, d, h, a, c in rows]
    details.append(match("label1", None, "A", "C", TARGET, file_row=1, hs=0.0, as_=99.0))  # later revision
    details.append(match("nofile-in-registry", None, "A", "B", TARGET))
    team_history = [
        {"team_id": "A", "match_id": "old", "players": ["p_old", None]},
        {"team_id": "B", "match_id": "rescue", "players": ["p1", "p2"]},
        {"team_id": "X", "match_id": "half", "players": ["p_x"]},
    ]
    player_history = [
        {"player_id": "p1", "match_id": "rescue", "team_id": "B", "tries": float("nan")},
        {"player_id": "p_old", "match_id": "start", "team_id": "A"},
        {"player_id": "p_x", "match_id": "start", "team_id": "X"},
    ]
    folder = write_tables(
        spark, scratch, match_registry=registry, match_details=details, team_history=team_history,
        player_history=player_history,
        ref_team=[{"team_id": t.lower(), "team_name": t, "source_team_id": t} for t in "ABC"],
    )
    return Season(spark, folder)


def test_season_matches(season):
    got = {r.match_id: r for r in season.season_matches.collect()}
    assert set(got) == {"start", "end", "rescue", "label1", "copy1", "copy2"}
    assert got["rescue"].date == datetime(2025, 9, 8, 15, 0)
    assert got["rescue"].competition_id == TARGET and got["rescue"].competition == "Target League"
    assert got["label1"].home_score == 10.0


def test_shadowed_rescue(season):
    rows = ingest.shadowed_rescues(season.rescue_candidates, season.labelled).collect()
    assert [(r.match_id, r.shadowed_by) for r in rows] == [("twin", "label1")]


def test_roster_spans_whole_history(season):
    roster = {r.player_id for r in season.roster.collect()}
    assert roster == {"p_old", "p1", "p2"}
    missing = {r.player_id for r in ingest.missing_player_files(season.roster, season.tables.player_history).collect()}
    assert missing == {"p2"}


def test_player_rows_scoped_and_nan_read_as_null(season):
    rows = season.season_player_stats.collect()
    assert sorted((r.player_id, r.match_id, r.tries) for r in rows) == [
        ("p1", "rescue", None), ("p_old", "start", None)]


def test_repaired_dates(season):
    rows = {r.match_id: r for r in ingest.repaired_match_dates(season.season_rows).collect()}
    assert rows["rescue"].file_date == "20250908" and rows["rescue"].day_shift == 0
    assert rows["start"].file_date is None and rows["start"].day_shift is None
