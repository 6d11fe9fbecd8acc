"""Club identities, team ratings, measures that go with winning, completed stats and
refreshed tables, on small made-up rows against plain computations or by hand."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest

from tests.tables import frame, write_tables
from tryline.config import SeasonScope
from tryline.operators import changes, clubs, completion, history, ratings
from tryline.plans.refresh import refresh_fact_team_match
from tryline.plans.season import Season
from tryline.schemas import MATCH_DETAILS, PLAYER_HISTORY, REF_TEAM, TEAM_HISTORY, TEAM_MEASURES

NAN = float("nan")
SCORED = "match_id string, competition_id string, h struct<team_id string>, a struct<team_id string>, hs double, `as` double"


@pytest.fixture
def stage(spark, scratch):
    count = iter(range(10**6))
    folder = f"{scratch}/stage-{random.getrandbits(64):x}"

    def store(df):
        path = f"{folder}/{next(count)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.mark.parametrize("matches", [1, 300])
def test_strengths_solve_the_least_squares_problem(spark, stage, matches):
    rng = random.Random(matches)
    teams = [f"t{i}" for i in range(25)]
    rows = []
    for i in range(matches):
        # two leagues that meet rarely, and one team that plays often
        league = teams[:12] if rng.random() < 0.5 else teams[12:]
        home, away = rng.sample(league if rng.random() < 0.97 else teams, 2)
        rows.append((str(i), "X", (home,), (away,), float(rng.randrange(50)), float(rng.randrange(40))))
    unplayed = [("u", "X", ("t0",), ("never",), None, 3.0)]
    found = ratings.team_strengths(spark.createDataFrame(rows + unplayed, SCORED), stage).collect()
    a, b = np.zeros((matches + 25, 26)), np.zeros(matches + 25)
    for i, (_, _, (home,), (away,), hs, as_) in enumerate(rows):
        a[i, [teams.index(home), teams.index(away), 25]] = 1, -1, 1
        b[i] = hs - as_
    a[matches:, :25] = np.eye(25)
    solution = np.linalg.lstsq(a, b, rcond=None)[0]
    played = [t for r in rows for t in (r[2][0], r[3][0])]
    assert {r.team_id: r.matches for r in found} == {t: played.count(t) for t in played}
    for r in found:
        assert r.rating == pytest.approx(100 + solution[teams.index(r.team_id)], abs=2e-4)
        assert r.home_advantage == pytest.approx(solution[25], abs=2e-4)


def test_no_matches_give_no_ratings(spark, stage):
    assert ratings.team_strengths(spark.createDataFrame([], SCORED), stage).collect() == []


def test_winning_factors(spark):
    scored = spark.createDataFrame([
        ("m1", "X", ("A",), ("B",), 20.0, 10.0), ("m2", "X", ("A",), ("B",), 5.0, 9.0), ("m3", "X", ("A",), ("B",), 7.0, 7.0),
        ("m4", "X", ("A",), ("B",), None, 7.0), ("m5", "Y", ("B",), ("A",), 3.0, 0.0), ("m6", "X", ("A",), ("C",), 3.0, 0.0),
    ], SCORED)
    stats = frame(spark, TEAM_HISTORY, [
        {"match_id": m, "team_id": t, "tries": tries, "kicks": kicks} for m, t, tries, kicks in [
            ("m1", "A", 4.0, 10.0), ("m1", "A", 4.0, 10.0), ("m1", "B", 1.0, 10.0), ("m2", "A", 2.0, NAN), ("m2", "B", 1.0, 3.0),
            ("m3", "A", 9.0, 9.0), ("m3", "B", 1.0, 1.0), ("m4", "A", 9.0, 9.0), ("m4", "B", 1.0, 1.0),
            ("m5", "A", 0.0, None), ("m5", "B", 1.0, 1.0), ("m6", "A", 1.0, 1.0),
        ]
    ])
    assert {tuple(r) for r in history.winning_factors(scored, stats).collect()} == {
        ("X", "tries", 2, 1, 1, 2.5, 1.5), ("X", "kicks", 1, 0, 0, 10.0, 10.0), ("Y", "tries", 1, 1, 0, 1.0, 0.0),
    }


def test_plain_names():
    assert clubs.plain_name("  Évreux \t RFC ") == clubs.plain_name("ÉVREUX rfc") == "evreux rfc"
    assert clubs.plain_name(None) is None and clubs.plain_name("Evreux") != clubs.plain_name("Ev reux")


def test_club_identities(spark, stage):
    def match(home_id, home, away_id="Z", away="Zenith"):
        return {"match_id": "m", "home_team_id": home_id, "home_team": home, "away_team_id": away_id, "away_team": away}

    details = frame(spark, MATCH_DETAILS, [
        match("D", "Ash"), match("D", "Ash"), match("C", "ÁSH "), match("C", "Ash Rovers"), match("B", "Ash  rovers"),  # D - C - B
        match("E", "Ash"),  # shares four players only
        match("F", "Birch"),  # shares players, but no name
        match("G", None), match("H", None),
    ])
    first, second = [f"p{i}" for i in range(5)], [f"q{i}" for i in range(5)]
    squads = [("D", first[:3]), ("D", first[2:] + [None]), ("C", first + second), ("B", second), ("E", first[:4] + first[:1]), ("F", first), ("G", first), ("H", first), ("Z", None)]
    stats = frame(spark, TEAM_HISTORY, [{"match_id": str(i), "team_id": t, "players": p} for i, (t, p) in enumerate(squads)])
    curated = frame(spark, REF_TEAM, [{"team_id": "ash", "source_team_id": "D"}, {"team_id": "ash_b", "source_team_id": "B"}, {"team_id": "birch", "source_team_id": "F"}])
    assert {tuple(r) for r in clubs.club_identities(details, stats, curated, stage).collect()} == {
        ("B", "B", 3, "ash"), ("C", "B", 3, "ash"), ("D", "B", 3, "ash"), ("E", "E", 1, None), ("F", "F", 1, "birch"),
        ("G", "G", 1, None), ("H", "H", 1, None), ("Z", "Z", 1, None),
    }


def test_long_chains_of_links(spark, stage):
    ids = [f"{i:03}" for i in range(60)]
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids[:39], ids[1:40])) + list(zip(ids[40:59], ids[41:])), "a string, b string")
    found = {r.team_id: r.club_id for r in clubs.smallest_reachable(links, stage).collect()}
    assert found == {i: min(ids[:40]) for i in ids[:40]} | {i: min(ids[40:]) for i in ids[40:]}


def test_completed_team_stats(spark):
    matches = frame(spark, MATCH_DETAILS, [{"match_id": "m", "home_team_id": "A", "away_team_id": "B"}])
    mirrors = spark.createDataFrame([("d2", "m")], "match_id string, kept_match_id string")
    shadowed = spark.createDataFrame([("d1", "d2"), ("d3", "m")], "match_id string, shadowed_by string")
    duplicates = completion.duplicate_ids(mirrors, shadowed)
    assert {tuple(r) for r in duplicates.collect()} == {("m", "d1"), ("m", "d2"), ("m", "d3")}
    stats = frame(spark, TEAM_HISTORY, [
        {"match_id": "m", "team_id": "A", "tries": 0.0}, {"match_id": "m", "team_id": "A", "tries": 0.0},
        {"match_id": "d3", "team_id": "A", "tries": 5.0, "kicks": 30.0}, {"match_id": "d1", "team_id": "A", "possession": 51.0},
        {"match_id": "d2", "team_id": "A", "kicks": 20.0}, {"match_id": "other", "team_id": "B", "kicks": 20.0},
    ])
    players = frame(spark, PLAYER_HISTORY, [
        {"match_id": "m", "team_id": "A", "player_id": "p", "carries": 3.0}, {"match_id": "m", "team_id": "A", "player_id": "p", "carries": 4.0},
        {"match_id": "m", "team_id": "A", "player_id": "q", "carries": 2.0, "tries": 1.0}, {"match_id": "m", "team_id": "C", "player_id": "r", "carries": 9.0},
        {"match_id": "d2", "team_id": "A", "player_id": "q", "carries": 50.0, "passes": 7.0}, {"match_id": "d3", "team_id": "A", "player_id": "q", "passes": 8.0},
    ])
    rows = completion.completed_team_stats(matches, duplicates, stats, players).collect()
    assert len(rows) == 2 * len(TEAM_MEASURES) == len({(r.team_id, r.measure) for r in rows})
    assert {tuple(r)[1:] for r in rows if r.source or r.value is not None} == {
        ("A", "tries", 0.0, "team"), ("A", "kicks", 20.0, "duplicate"), ("A", "possession", 51.0, "duplicate"),
        ("A", "carries", 6.0, "players"), ("A", "passes", 7.0, "players"),
    }


def test_changed_keys_count_repeats(spark):
    schema = "k string, v double"
    before = spark.createDataFrame([("same", None), ("same", 1.0), ("fewer", 1.0), ("fewer", 1.0), ("gone", 1.0), ("other", None)], schema)
    after = spark.createDataFrame([("same", 1.0), ("same", None), ("fewer", 1.0), ("new", 1.0), ("other", 2.0)], schema)
    assert {tuple(r) for r in changes.changed_keys(before, after, "k").collect()} == {
        ("fewer", "changed", 2, 1), ("gone", "removed", 1, 0), ("new", "added", 0, 1), ("other", "changed", 1, 1),
    }


def test_refreshing_twice_changes_nothing(spark, scratch):
    day, scope = datetime(2025, 10, 4, 15), SeasonScope()
    landed = {"match_id": "m", "file_row": 0, "home_team_id": "A", "home_team": "Ash", "away_team_id": "B", "away_team": "Birch",
              "home_score": 10.0, "away_score": 3.0, "competition_id": scope.competition_id}

    def season(**changed):
        return Season(spark, write_tables(
            spark, scratch, match_registry=[{"match_id": "m", "date": day}], match_details=[landed | changed],
            ref_team_name_mapping=[{"source_team_name": "Ash", "team_id": "ash"}, {"source_team_name": "Birch", "team_id": "birch"}],
        ))

    root = f"{scratch}/refreshed"
    runs = [season(), season(), season(home_score=12.0), season(home_score=12.0)]
    found = [[tuple(r) for r in refresh_fact_team_match(s, root).collect()] for s in runs]
    assert found == [[("m", "added", 0, 2)], [], [("m", "changed", 2, 2)], []]
