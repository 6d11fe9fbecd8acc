"""A hand-made season whose expected side rows were worked out from the
rules: mirrored duplicate, venue-resolved home, score swap at the tolerance,
override, draw, missing scores, stats for one side only. Clubs, ids and
scores are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import write_tables
from tryline.functions.columns import surrogate_key
from tryline.plans.season import Season

TARGET = "5e0d7a3c"
NAMES = {"Ash": "ash", "Ash Rovers": "ash", "Birch": "birch", "Cedar": "cedar", "Dune": "dune"}
SOURCE = {"ash": "A", "birch": "B", "cedar": "C", "dune": "D"}
MATCHES = [
    # match, date, home, score, away, score, venue, home stats, away stats
    ("m00", "2025-09-26", "Birch", 28, "Ash Rovers", 21, "vA", None, None),
    ("m01", "2025-09-26", "Ash", 28, "Birch", 21, "vA", (4, 0, 4, 0, 0), (3, 0, 3, 0, 0)),
    ("m02", "2025-10-04", "Birch", 10, "Cedar", 18, "vC", None, None),
    ("m03", "2025-10-11", "Ash", 12, "Cedar", 31, "vA", (4, 0, 4, 1, 0), (2, 0, 0, 0, 0)),
    ("m04", "2025-10-18", "Birch", 13, "Dune", 31, "vA", (4, 0, 4, 0, 1), (2, 0, 0, 0, 0)),
    ("m05", "2025-10-25", "Cedar", 22, "Dune", 22, "vC", (3, 1, 0, 0, 0), (3, 0, 2, 1, 0)),
    ("m06", "2025-11-29", "Ash", None, "Dune", None, "vA", None, None),
    ("m07", "2025-12-20", "Birch", 26, "Ash", 29, "vB", (4, 0, 3, 0, 0), None),
]
# match, team, is_home, derived, score, opponent, swapped, points, losing, try, total
EXPECTED = {
    ("m01", "ash"): ("Y", 28, 28, 21, False, 4, 0, 1, 5),
    ("m01", "birch"): ("N", 21, 21, 28, False, 0, 1, 0, 1),
    ("m02", "birch"): ("N", None, 10, 18, False, 0, 0, 0, 0),
    ("m02", "cedar"): ("Y", None, 18, 10, False, 4, 0, 0, 4),
    ("m03", "ash"): ("Y", 31, 31, 12, True, 4, 0, 1, 5),
    ("m03", "cedar"): ("N", 10, 12, 31, True, 0, 0, 0, 0),
    ("m04", "birch"): ("Y", 31, 13, 31, False, 0, 0, 1, 1),
    ("m04", "dune"): ("N", 10, 31, 13, False, 4, 0, 0, 4),
    ("m05", "cedar"): ("N", 15, 22, 22, False, 2, 0, 1, 3),
    ("m05", "dune"): ("Y", 22, 22, 22, False, 2, 0, 0, 2),
    ("m06", "ash"): ("Y", None, None, None, False, None, 0, 0, None),
    ("m06", "dune"): ("N", None, None, None, False, None, 0, 0, None),
    ("m07", "birch"): ("Y", 26, 26, 29, False, 0, 1, 1, 2),
    ("m07", "ash"): ("N", None, 29, 26, False, 4, 0, 0, 4),
}


def _stats(match_id, team, s):
    keys = ["tries", "penalty_tries", "conversions", "penalty_goals", "drop_goals"]
    row = {"team_id": SOURCE[team], "match_id": match_id, "players": ["p1", "p2"]}
    row.update({k: float(v) for k, v in zip(keys, s)})
    return row


@pytest.fixture(scope="module")
def season(spark, scratch):
    registry, details, team_history = [], [], []
    for m, d, h, hs, a, as_, venue, hst, ast in MATCHES:
        kickoff = datetime.fromisoformat(f"{d} 15:00:00")
        registry.append({"match_id": m, "home_team": h, "away_team": a, "date": kickoff})
        details.append({
            "match_id": m, "file_row": 0, "date": f"{d} 15:00:00",
            "home_team_id": SOURCE[NAMES[h]], "home_team": h,
            "home_score": None if hs is None else float(hs),
            "away_team_id": SOURCE[NAMES[a]], "away_team": a,
            "away_score": None if as_ is None else float(as_),
            "venue_id": venue, "competition_id": TARGET, "competition": "Test League",
            "season": 2025, "kickoff_time": "15:00",
        })
        if hst:
            team_history.append(_stats(m, NAMES[h], hst))
        if ast:
            team_history.append(_stats(m, NAMES[a], ast))
    folder = write_tables(
        spark, scratch,
        match_registry=registry,
        match_details=details,
        team_history=team_history,
        ref_team=[{"team_id": slug, "team_name": slug.title(), "source_team_id": src} for slug, src in SOURCE.items()],
        ref_team_name_mapping=[{"source_team_name": n, "team_id": s} for n, s in NAMES.items()],
        ref_venue_team_mapping=[{"venue_id": "vA", "team_id": "ash"}, {"venue_id": "vB", "team_id": "birch"},
                                {"venue_id": "vC", "team_id": "cedar"}],
        ref_match_home_team_override=[{"match_id": "m05", "team_id": "dune"}],
        ref_rounds=[{"round_id": 1, "season": "25_26", "competition": "League", "round_type": "normal",
                     "start_date": date(2025, 9, 26), "end_date": date(2025, 12, 31)}],
    )
    return Season(spark, folder)


def test_side_rows_scores_and_points(season):
    rows = season.results.select(
        "match_id", "team_id", "is_home", "derived_score", "corrected_score", "opponent_score",
        "is_score_swapped", "match_points", "losing_bonus_point", "try_bonus_point", "total_points",
    ).collect()
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(rows) == len(EXPECTED)
    assert got == EXPECTED


def test_mirror_keeps_the_self_consistent_row(season):
    mirrors = season.mirrors.collect()
    assert [(r.match_id, r.kept_match_id) for r in mirrors] == [("m00", "m01")]


def test_standings(season):
    pts = season.team_match_points.groupBy("team_id").agg(F.sum("total_points").alias("p"))
    assert {r.team_id: r.p for r in pts.collect()} == {"ash": 14, "cedar": 7, "dune": 6, "birch": 4}


def test_fact_keys_and_checks(season):
    fact = season.fact_team_match
    keys = {r.team_key for r in fact.select("team_key").distinct().collect()}
    expected = {r.k for r in season.spark.createDataFrame([(s,) for s in SOURCE], "s string")
                .select(surrogate_key("s").alias("k")).collect()}
    assert keys == expected
    assert fact.count() == 14
    assert fact.where(F.col("total_points").isNull()).count() == 2
