"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tryline.config import DEFAULT_SCORING, ScoringRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other doubles pass unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def surrogate_key(*cols: Column | str) -> Column:
    """64-bit surrogate key: the first 15 hex digits of the MD5 of the fields
    cast to text and joined with ``~``. Any NULL field gives NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("~"))
        parts.append(_col(c).cast("string"))
    text = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def short_name(c: Column | str) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(_col(c), " ", 1)


def date_key(c: Column | str) -> Column:
    """Date or timestamp as an integer ``YYYYMMDD``."""
    return F.date_format(_col(c), "yyyyMMdd").cast("long")


def sunday_week(c: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday; days before the year's
    first Sunday are week 0 (``%U`` in strftime)."""
    d = _col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def calendar_parts(c: Column | str) -> list[Column]:
    """Calendar attributes of a date column, in dimension order."""
    d = _col(c)
    return [
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week(d).alias("week_of_year"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]


def ordered_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Smaller and larger of two values, both NULL when either is NULL
    (Spark's ``least`` would skip the NULL instead)."""
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, F.least(a, b)), F.when(both, F.greatest(a, b))


def round_half_away(c: Column | str) -> Column:
    """Double to integer, halves rounded away from zero."""
    return F.round(_col(c), 0).cast("long")


def fixture_key(date: Column | str, a: Column | str, b: Column | str) -> Column:
    """Order-free key of a fixture: kickoff as ``YYYY-MM-DD HH:MM:SS``, then the
    two source team ids sorted by code point, joined by ``|``. A NULL id is
    written as ``None`` so it still groups."""
    a = F.coalesce(_col(a), F.lit("None"))
    b = F.coalesce(_col(b), F.lit("None"))
    return F.concat_ws(
        "|",
        F.substring(_col(date).cast("string"), 1, 19),
        F.least(a, b),
        F.greatest(a, b),
    )


def derived_score(
    tries: Column | str = "tries",
    conversions: Column | str = "conversions",
    penalty_goals: Column | str = "penalty_goals",
    drop_goals: Column | str = "drop_goals",
    rules: ScoringRules = DEFAULT_SCORING,
) -> Column:
    """Score implied by the scoring events. NULL when ``tries`` is NULL; other
    NULL counts are 0. Penalty tries are left out on purpose."""
    t = _col(tries)
    total = (
        F.coalesce(t, F.lit(0.0)) * rules.try_points
        + F.coalesce(_col(conversions), F.lit(0.0)) * rules.conversion_points
        + F.coalesce(_col(penalty_goals), F.lit(0.0)) * rules.penalty_goal_points
        + F.coalesce(_col(drop_goals), F.lit(0.0)) * rules.drop_goal_points
    )
    return F.when(t.isNotNull(), total.cast("double"))


def is_score_swapped(
    r: Column | str,
    d: Column | str,
    r2: Column | str,
    d2: Column | str,
    tolerance: float = DEFAULT_SCORING.swap_tolerance,
) -> Column:
    """True when the two reported scores fit the opponent's derived score
    better than their own: they differ, each is within ``tolerance`` of the
    other side's derived score, and the crossed error is the smaller one.
    Any NULL input gives false."""
    r, d, r2, d2 = _col(r), _col(d), _col(r2), _col(d2)
    crossed = F.abs(r - d2) + F.abs(r2 - d)
    straight = F.abs(r - d) + F.abs(r2 - d2)
    cond = (
        (r != r2)
        & (F.abs(r - d2) <= tolerance)
        & (F.abs(r2 - d) <= tolerance)
        & (crossed < straight)
    )
    return F.coalesce(cond, F.lit(False))


def match_points(s: Column | str, o: Column | str, rules: ScoringRules = DEFAULT_SCORING) -> Column:
    """Result points: win, draw or loss; NULL when either score is NULL."""
    s, o = _col(s), _col(o)
    return (
        F.when(s.isNull() | o.isNull(), F.lit(None).cast("long"))
        .when(s > o, F.lit(rules.win_points).cast("long"))
        .when(s == o, F.lit(rules.draw_points).cast("long"))
        .otherwise(F.lit(rules.loss_points).cast("long"))
    )


def losing_bonus(s: Column | str, o: Column | str, rules: ScoringRules = DEFAULT_SCORING) -> Column:
    """1 for a loss by at most the margin, else 0; never NULL."""
    s, o = _col(s), _col(o)
    return F.when((s < o) & ((o - s) <= rules.losing_bonus_margin), F.lit(1)).otherwise(F.lit(0)).cast("long")


def total_tries(tries: Column | str, penalty_tries: Column | str, rules: ScoringRules = DEFAULT_SCORING) -> Column:
    """Tries that count for the try bonus, NULL as 0."""
    t = F.coalesce(_col(tries), F.lit(0.0))
    if rules.penalty_tries_in_bonus:
        t = t + F.coalesce(_col(penalty_tries), F.lit(0.0))
    return t


def try_bonus(tries_total: Column | str, rules: ScoringRules = DEFAULT_SCORING) -> Column:
    """1 for enough tries whatever the result, else 0; 0 without stats."""
    return F.when(_col(tries_total) >= rules.try_bonus_threshold, F.lit(1)).otherwise(F.lit(0)).cast("long")


def total_points(points: Column | str, losing: Column | str, tries_bonus: Column | str) -> Column:
    """Result points plus both bonuses; NULL when the result points are."""
    return (_col(points) + _col(losing) + _col(tries_bonus)).cast("long")


def resolve_home(
    override: Column | str, venue_team: Column | str, home: Column | str, away: Column | str
) -> Column:
    """The true home side: a confirmed override, else the venue's club when it
    is one of the two sides, else the side the source labels as home."""
    v = _col(venue_team)
    return F.coalesce(
        _col(override),
        F.when(v.isNotNull() & ((v == _col(home)) | (v == _col(away))), v),
        _col(home),
    )


def home_evidence(
    override: Column | str, venue_team: Column | str, home: Column | str, away: Column | str
) -> Column:
    """Which rule of :func:`resolve_home` decided: override, venue or label."""
    v = _col(venue_team)
    return (
        F.when(_col(override).isNotNull(), F.lit("override"))
        .when(v.isNotNull() & ((v == _col(home)) | (v == _col(away))), F.lit("venue"))
        .otherwise(F.lit("label"))
    )


# Readable kickoff texts of landed match files: date and time separated by a
# space or a "T", or a bare YYYYMMDD date (midnight).
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
BARE_DATE_TEXT = r"^(\d{4})(\d{2})(\d{2})$"


def parse_file_date(c: Column | str) -> Column:
    """Kickoff text of a landed match file as a timestamp without zone.

    Accepts ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` and bare
    ``YYYYMMDD`` (midnight); anything else, including impossible dates,
    gives NULL. The value is built from its parts, so no session time zone
    (and no daylight-saving gap) is involved."""
    t = _col(c)

    def parts(pattern: str, n: int) -> list[Column]:
        return [F.regexp_extract(t, pattern, i).try_cast("int") for i in range(1, n + 1)]

    zero = F.lit(0)
    full = F.try_make_timestamp_ntz(*parts(DATETIME_TEXT, 6))
    y, m, d = parts(BARE_DATE_TEXT, 3)
    bare = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)
    return F.when(t.rlike(DATETIME_TEXT), full).when(t.rlike(BARE_DATE_TEXT), bare)
