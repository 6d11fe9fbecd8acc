"""Audits over all history, coverage and lookup evidence on small made-up rows,
with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

from tests.tables import frame
from tryline.operators import coverage, history
from tryline.schemas import (
    MATCH_DETAILS,
    MATCH_REGISTRY,
    PLAYER_HISTORY,
    REF_TEAM,
    REF_TEAM_NAME_MAPPING,
    REF_VENUE_TEAM_MAPPING,
    TEAM_HISTORY,
)

NAN = float("nan")


def detail(match_id, home, home_score, away, away_score, competition="X", venue=None):
    return {"match_id": match_id, "file_row": 0, "home_team_id": home, "away_team_id": away, "home_score": home_score,
            "away_score": away_score, "competition_id": competition, "venue_id": venue}


def landed(spark, rows):
    """Registry and details from (kickoff, detail) pairs; the first is registered twice."""
    registry = [{"match_id": d["match_id"], "date": day} for day, d in rows]
    return frame(spark, MATCH_REGISTRY, registry + registry[:1]), frame(spark, MATCH_DETAILS, [d for _, d in rows])


def test_penalty_tries_show_in_the_gap(spark):
    day = datetime(2024, 3, 2)
    registry, details = landed(spark, [
        (day, detail("m1", "A", 22.0, "B", 10.0)), (day, detail("m2", "A", 17.0, "B", 21.0, "Y")),
        (day, detail("m3", "A", NAN, "B", 7.0, None)), (day, detail("m4", "C", 12.0, "C", 5.0, None)),
    ])
    stats = frame(spark, TEAM_HISTORY, [
        {"match_id": "m1", "team_id": "A", "tries": 3.0, "penalty_tries": 1.0},  # 22 = 15 + 7: left out; 3 + 1 tries
        {"match_id": "m1", "team_id": "B", "tries": 2.0, "penalty_tries": 0.0},
        {"match_id": "m2", "team_id": "A", "tries": 3.0, "penalty_tries": 1.0},  # 17 = 15 + 2: counted, conversion apart
        {"match_id": "m2", "team_id": "A", "tries": 3.0, "penalty_tries": 1.0},  # a copy
        {"match_id": "m2", "team_id": "B", "tries": 4.0, "penalty_tries": 1.0},  # 21 = 20 + 1: unclear
        {"match_id": "m3", "team_id": "A", "tries": 1.0, "penalty_tries": 1.0},  # no score
        {"match_id": "m3", "team_id": "B", "tries": NAN, "penalty_tries": 1.0},  # no tries
        {"match_id": "m4", "team_id": "C", "tries": 1.0, "penalty_tries": 1.0},  # both sides: 12 = 5 + 7, 5 = 5 + 0
    ])
    found = {tuple(r) for r in history.penalty_try_audit(registry, details, stats).collect()}
    assert found == {("X", 1, 1, 0, 0, 1), ("Y", 2, 0, 1, 1, 1), (None, 2, 1, 1, 0, 0)}


def test_league_history(spark):
    july, august = datetime(2025, 7, 31, 20), datetime(2025, 8, 1, 15)
    registry, details = landed(spark, [
        (july, detail("m1", "A", 10.0, "B", 16.0)),
        (august, detail("m2", "B", 20.0, "A", 20.0)),
        # one fixture under three ids: the venue belongs to B, so m5 stays
        (august, detail("m3", "A", 7.0, "B", 30.4, "Y", "vB")), (august, detail("m4", "A", 7.0, "B", 30.0, "Y", "vB")),
        (august, detail("m5", "B", 7.0, "A", 30.0, "Y", "vB")),
        (august, detail("m6", "A", 7.0, "B", 30.0, "Z", "vB")),  # the same fixture in another competition
        (august, detail("m7", "A", None, "C", 5.0)), (august, detail("m8", "A", 1.0, "A", 2.0)), (august, detail("m9", "A", 1.0, "B", 2.0, None)),
    ])
    stats = frame(spark, TEAM_HISTORY, [
        {"match_id": "m1", "team_id": "A", "tries": 2.0}, {"match_id": "m1", "team_id": "A", "tries": 2.0},
        {"match_id": "m2", "team_id": "A", "tries": 3.0, "penalty_tries": 1.0},
        # the scores of m5 fit the other side: 30 for B, 7 for A
        {"match_id": "m5", "team_id": "B", "tries": 6.0}, {"match_id": "m5", "team_id": "A", "tries": 1.0, "conversions": 1.0},
        {"match_id": "m7", "team_id": "A", "tries": 5.0},
    ])
    clubs = frame(spark, REF_TEAM, [{"team_id": "birch", "source_team_id": "B"}])
    venues = frame(spark, REF_VENUE_TEAM_MAPPING, [{"venue_id": "vB", "team_id": "birch"}])
    found = {tuple(r) for r in history.league_history(history.scored_matches(registry, details, stats, clubs, venues)).collect()}
    assert found == {
        ("X", 2024, "A", 1, 1, 0, 0, 1, 10.0, 16.0, 1), ("X", 2024, "B", 1, 1, 1, 0, 0, 16.0, 10.0, 4),
        ("X", 2025, "A", 2, 1, 0, 1, 0, 20.0, 20.0, 3), ("X", 2025, "B", 1, 1, 0, 1, 0, 20.0, 20.0, 2),
        ("X", 2025, "C", 1, 0, 0, 0, 0, 0.0, 0.0, 0),
        ("Y", 2025, "B", 1, 1, 1, 0, 0, 30.0, 7.0, 5), ("Y", 2025, "A", 1, 1, 0, 0, 1, 7.0, 30.0, 0),
        ("Z", 2025, "B", 1, 1, 1, 0, 0, 30.0, 7.0, 4), ("Z", 2025, "A", 1, 1, 0, 0, 1, 7.0, 30.0, 0),
    }


def test_stats_coverage(spark):
    matches = frame(spark, MATCH_DETAILS, [detail("m1", "A", 1.0, "B", 2.0), detail("m2", "A", 1.0, "C", 2.0), detail("m3", "D", 1.0, "D", 2.0)])
    stats = frame(spark, TEAM_HISTORY, [
        {"match_id": "m1", "team_id": "A", "players": ["p", "q", "q", None]}, {"match_id": "m1", "team_id": "A", "players": ["p", "r"]},
        {"match_id": "m1", "team_id": "B", "players": []}, {"match_id": "m2", "team_id": "A", "players": None},
        {"match_id": "m9", "team_id": "A", "players": ["p"]}, {"match_id": "m2", "team_id": "B", "players": ["p"]},
    ])
    players = frame(spark, PLAYER_HISTORY, [
        {"match_id": "m1", "player_id": "p", "team_id": "A"}, {"match_id": "m1", "player_id": "p", "team_id": "A"},
        {"match_id": "m1", "player_id": "r", "team_id": "B"},  # in A's squad, filed under B
        {"match_id": "m2", "player_id": "P", "team_id": "A"}, {"match_id": "m2", "player_id": "q", "team_id": "C"},
    ])
    found = {tuple(r) for r in coverage.season_stats_coverage(matches, stats, players).collect()}
    assert found == {
        ("m1", "A", 2, 3, 2, 1), ("m1", "B", 1, 0, 0, 1), ("m2", "A", 1, None, None, 1), ("m2", "C", 0, None, None, 1), ("m3", "D", 0, None, None, 0),
    }


def test_lookup_evidence(spark):
    def match(match_id, home, home_id, away, away_id, venue):
        return {"match_id": match_id, "home_team": home, "home_team_id": home_id, "away_team": away, "away_team_id": away_id, "venue_id": venue}

    matches = frame(spark, MATCH_DETAILS, [
        match("m1", "Ash", "A", "Birch", "B", "v1"), match("m2", "ASH", "A", "Birch", "Z", "v1"), match("m3", "Birch", "B", "Birch", "B", None),
    ])
    clubs = frame(spark, REF_TEAM, [{"team_id": "ash", "source_team_id": "A"}, {"team_id": "birch", "source_team_id": "B"}])
    aliases = frame(spark, REF_TEAM_NAME_MAPPING, [{"source_team_name": "Ash", "team_id": "ash"}, {"source_team_name": "Birch", "team_id": "birch"}])
    venues = frame(spark, REF_VENUE_TEAM_MAPPING, [{"venue_id": "v1", "team_id": "ash"}])
    found = {tuple(r) for r in coverage.lookup_evidence(matches, clubs, aliases, venues).collect()}
    assert found == {
        ("team_name", "Ash", "ash", 1, 1, True, "ash"), ("team_name", "ASH", "ash", 1, 1, True, None),
        ("team_name", "Birch", "birch", 2, 3, False, "birch"),
        ("venue", "v1", "ash", 1, 2, False, "ash"), ("venue", "v1", "birch", 2, 2, True, "ash"),
    }
