"""Scalar rules on small rows, including NULL and edge rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tryline.functions import columns as C


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_surrogate_key(spark):
    assert one(spark, C.surrogate_key(F.lit("a"), F.lit(1))) == 303168780814638436
    assert one(spark, C.surrogate_key(F.lit("a"), F.lit(None).cast("int"))) is None


def test_sunday_week_matches_strftime_u(spark):
    days = [date(2025, 1, 1), date(2025, 1, 5), date(2026, 6, 20), date(2026, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(C.sunday_week("d").alias("w")).collect()]
    assert got == [int(d.strftime("%U")) for d in days] == [0, 1, 24, 52]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(date(2025, 1, 5),), (date(2025, 1, 6),)], "d date")
    rows = df.select(*C.calendar_parts("d")).collect()
    assert rows[0].day_of_week == 1 and rows[0].is_weekend and rows[0].day_name == "Sunday"
    assert rows[1].day_of_week == 2 and not rows[1].is_weekend
    assert rows[0].month_name == "January" and rows[0].quarter == 1


def test_ordered_pair_is_null_when_either_side_is(spark):
    df = spark.createDataFrame([("b", "a"), ("a", None)], "x string, y string")
    lo, hi = C.ordered_pair("x", "y")
    assert [tuple(r) for r in df.select(lo, hi).collect()] == [("a", "b"), (None, None)]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (3.49,)], "x double")
    assert [r[0] for r in df.select(C.round_half_away("x")).collect()] == [3, -3, 3]


def test_fixture_key_is_order_free(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", None)], "h string, a string")
    keys = [r[0] for r in df.select(C.fixture_key(F.lit("2025-10-04 15:00:00").cast("timestamp_ntz"), "h", "a")).collect()]
    assert keys[0] == keys[1] == "2025-10-04 15:00:00|A|B"
    assert keys[2] == "2025-10-04 15:00:00|A|None"


def test_derived_score_needs_tries(spark):
    df = spark.createDataFrame([(4.0, 4.0, None, 1.0), (None, 3.0, 1.0, 0.0)],
                               "tries double, conversions double, penalty_goals double, drop_goals double")
    assert [r[0] for r in df.select(C.derived_score()).collect()] == [31.0, None]


def test_swap_detection(spark):
    df = spark.createDataFrame(
        [(12.0, 31.0, 31.0, 10.0), (13.0, 31.0, 31.0, 10.0), (12.0, None, 31.0, 10.0), (22.0, 15.0, 22.0, 22.0)],
        "r double, d double, r2 double, d2 double",
    )
    got = [r[0] for r in df.select(C.is_score_swapped("r", "d", "r2", "d2")).collect()]
    assert got == [True, False, False, False]


def test_points(spark):
    df = spark.createDataFrame([(21.0, 28.0), (20.0, 28.0), (22.0, 22.0), (None, 3.0)], "s double, o double")
    rows = df.select(C.match_points("s", "o"), C.losing_bonus("s", "o")).collect()
    assert [tuple(r) for r in rows] == [(0, 1), (0, 0), (2, 0), (None, 0)]
    tries = spark.createDataFrame([(3.0, 1.0), (None, None), (4.0, None)], "t double, p double")
    assert [r[0] for r in tries.select(C.try_bonus(C.total_tries("t", "p"))).collect()] == [1, 0, 1]


def test_resolve_home(spark):
    df = spark.createDataFrame(
        [(None, "ash", "birch", "ash"), (None, "elm", "birch", "ash"), ("dune", "ash", "cedar", "dune"), (None, None, None, "ash")],
        "o string, v string, h string, a string",
    )
    rows = df.select(C.resolve_home("o", "v", "h", "a"), C.home_evidence("o", "v", "h", "a")).collect()
    assert [tuple(r) for r in rows] == [("ash", "venue"), ("birch", "label"), ("dune", "override"), (None, "label")]


def test_parse_file_date(spark):
    df = spark.createDataFrame([("2025-10-04 15:00:00",), ("2025-10-04T15:00:00",), ("20251004",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(C.parse_file_date("t")).collect()]
    assert [g.isoformat() if g else None for g in got] == [
        "2025-10-04T15:00:00", "2025-10-04T15:00:00", "2025-10-04T00:00:00", None, None]


def test_short_name(spark):
    df = spark.createDataFrame([("Ashton RFC",), ("Ashton",), (None,)], "n string")
    assert [r[0] for r in df.select(C.short_name("n")).collect()] == ["Ashton", "Ashton", None]


def test_parse_file_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("2026-03-29 01:30:00",), ("2026-13-01 10:00:00",), ("20260230",)], "t string")
        got = [r[0] for r in df.select(C.parse_file_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [g.isoformat() if g else None for g in got] == ["2026-03-29T01:30:00", None, None]


def test_reversed_round_covers_no_day(spark):
    from tryline.operators.dimensions import round_days
    from tryline.schemas import REF_ROUNDS

    rounds = spark.createDataFrame(
        [(1, "25_26", "League", "normal", date(2025, 10, 3), date(2025, 10, 5)),
         (2, "25_26", "Cup", "final", date(2026, 3, 1), date(2026, 2, 27))], REF_ROUNDS)
    days = round_days(rounds).collect()
    assert sorted((r.round_id, r.date_id) for r in days) == [(1, 20251003), (1, 20251004), (1, 20251005)]
