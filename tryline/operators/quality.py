"""Data-quality checks. Each returns its violations as a DataFrame; no rows
means the check passes. :func:`violation_counts` only counts them, for all checks
together in about one pass per table; a few lines are all that ever reaches the
Spark driver.

Checks aggregate by their key before comparing, and joins that would
multiply repeated rows are done on pre-counted distinct rows, so a key that
is repeated many times costs one row, not its square.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.operators.scoring import expand_copies

# Accepted values declared for the curated lookups and the derived tables.
POSITION_GROUPS = [
    "Front Row", "Second Row", "Back Row", "Half-Backs", "Centres", "Back Three",
    "Forwards Substitute", "Backs Substitute", "Unknown",
]
POSITION_UNITS = ["Forwards", "Backs", "Unknown"]
VENUE_TYPES = ["Primary Home", "Marquee Venue"]
ROUND_COMPETITIONS = ["League", "Cup"]
FLAGS = ["Y", "N"]
MATCH_POINTS = [0, 2, 4]
BONUS_POINTS = [0, 1]

# Checks that only warn; every other failing check is an error.
WARN_CHECKS = {"check_player_stats_pairs", "not_null_total_points"}


# Marts that contain or are built from the data of a table. Faults in any other
# table concern the fact.
BUILT_FROM = {
    "ref_position": {"dim_position", "dim_player"},
    "ref_stadium": {"dim_stadium", "dim_team"},
    "ref_rounds": {"dim_date"},
    "dim_player": {"dim_player"},
    "dim_team": {"dim_team"},
}


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("failures")


def season_match_keys(matches: DataFrame) -> DataFrame:
    """Repeated match ids, and NULLs in the key, date and team names."""
    repeated = (
        matches.where(F.col("match_id").isNotNull())
        .groupBy("match_id").agg(_count())
        .where(F.col("failures") > 1)
        .select(F.lit("unique_match_id").alias("check"), F.col("match_id").alias("value"), "failures")
    )
    columns = ["match_id", "date", "home_team", "away_team"]
    nulls = matches.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = nulls.select(
        F.inline(F.array(*[
            F.struct(F.lit(f"not_null_{c}").alias("check"), F.col(c).cast("long").alias("failures"))
            for c in columns
        ]))
    )
    missing = stacked.where(F.col("failures") > 0).select(
        "check", F.lit(None).cast("string").alias("value"), "failures"
    )
    return repeated.unionByName(missing)


def team_stats_keys(team_stats: DataFrame) -> DataFrame:
    """Repeated (match_id, team_id) pairs, and pairs holding a NULL."""
    counted = team_stats.groupBy("match_id", "team_id").agg(_count())
    return counted.where(
        (F.col("failures") > 1) | F.col("match_id").isNull() | F.col("team_id").isNull()
    )


def player_stats_pairs(stg: DataFrame) -> DataFrame:
    """Repeated (match_id, player_id) pairs (warning only)."""
    return stg.groupBy("match_id", "player_id").agg(_count()).where(F.col("failures") > 1)


def side_keys(side_rows: DataFrame) -> DataFrame:
    """Repeated (match_id, team_id) side rows, and sides with a NULL slug."""
    dup = (
        side_rows.groupBy("match_id", "team_id").agg(_count())
        .where(F.col("failures") > 1)
        .select(F.lit("duplicate_side").alias("check"), "match_id", "team_id", "failures")
    )
    null_slug = (
        side_rows.where(F.col("team_id").isNull())
        .groupBy("match_id").agg(_count())
        .select(F.lit("null_team_id").alias("check"), "match_id", F.lit(None).cast("string").alias("team_id"), "failures")
    )
    return dup.unionByName(null_slug)


def two_teams(fact: DataFrame) -> DataFrame:
    """Matches whose fact rows number other than two."""
    return fact.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") != 2)


def one_home(side_rows: DataFrame) -> DataFrame:
    """Matches without exactly one home side."""
    return (
        side_rows.groupBy("match_id")
        .agg(F.count_if(F.col("is_home") == "Y").cast("long").alias("home_rows"))
        .where(F.col("home_rows") != 1)
    )


def points_sum(points: DataFrame) -> DataFrame:
    """Matches whose known result points do not add up to four."""
    return (
        points.where(F.col("match_points").isNotNull())
        .groupBy("match_id").agg(F.sum("match_points").cast("long").alias("points_sum"))
        .where(F.col("points_sum") != 4)
    )


def points_match_scores(points: DataFrame, scores: DataFrame) -> DataFrame:
    """Joined points and scores rows whose result points disagree with the
    corrected scores; rows with NULL points or scores pass."""
    p = points.groupBy("match_id", "team_id", "match_points").agg(F.count(F.lit(1)).alias("_np"))
    s = scores.groupBy("match_id", "team_id", "team_score", "opponent_score").agg(
        F.count(F.lit(1)).alias("_ns")
    )
    joined = p.join(s, ["match_id", "team_id"], "inner")
    ts, os_, mp = F.col("team_score"), F.col("opponent_score"), F.col("match_points")
    implied = F.when(ts > os_, 4).when(ts == os_, 2).otherwise(0)
    bad = joined.where(mp.isNotNull() & ts.isNotNull() & os_.isNotNull() & (mp != implied))
    return expand_copies(bad.withColumn("copies", F.col("_np") * F.col("_ns"))).select(
        "match_id", "team_id", "team_score", "opponent_score", "match_points"
    )


def scores_points_keys(scores: DataFrame, points: DataFrame) -> DataFrame:
    """Repeated sides and NULL keys, swap flags or bonuses in the scores and
    points tables, one row per violation."""
    found = []
    for table, df, required in (
        ("team_match_scores", scores, ["match_id", "team_id", "is_score_swapped"]),
        ("team_match_points", points, ["match_id", "team_id", "try_bonus_point", "losing_bonus_point"]),
    ):
        none = F.lit(None).cast("string")
        repeated = df.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("failures")).where("failures > 1")
        found.append(repeated.select(F.lit(table).alias("table_name"), F.lit("unique_side").alias("check"), "match_id", "team_id", "failures"))
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        each = F.array(*[F.struct(F.lit(f"not_null_{c}").alias("check"), F.col(c).alias("failures")) for c in required])
        found.append(nulls.select(F.inline(each)).where("failures > 0").select(
            F.lit(table).alias("table_name"), "check", none.alias("match_id"), none.alias("team_id"), "failures"))
    return reduce(DataFrame.unionByName, found)


def bonus_points(points: DataFrame) -> DataFrame:
    """Rows with a losing bonus on a non-loss, a total unequal to its parts,
    or a total above five."""
    mp, lb, tb, tp = (F.col(c) for c in ("match_points", "losing_bonus_point", "try_bonus_point", "total_points"))
    bad = (lb == 1) & (mp != 0) | (tp != mp + lb + tb) | (tp > 5)
    return points.where(F.coalesce(bad, F.lit(False))).select(
        "match_id", "team_id", "match_points", "losing_bonus_point", "try_bonus_point", "total_points"
    )


def _tables(entries: list[tuple]) -> list[tuple[DataFrame, list[tuple]]]:
    """Entries (table, ...) by table, so that each table is read once."""
    found: dict[int, tuple[DataFrame, list[tuple]]] = {}
    for df, *rest in entries:
        found.setdefault(id(df), (df, []))[1].append(tuple(rest))
    return list(found.values())


def accepted_values(checks: list[tuple[str, DataFrame, str, list]]) -> DataFrame:
    """Distinct values outside their declared sets: ``(label, df, column,
    allowed)`` per check. NULL passes; matching is exact."""
    parts = []
    for df, columns in _tables([(df, label, column, allowed) for label, df, column, allowed in checks]):
        outside = F.array(*[
            F.when(~F.col(column).isin(allowed), F.struct(F.lit(label).alias("column"), F.col(column).cast("string").alias("value")))
            for label, column, allowed in columns
        ])
        parts.append(df.select(F.inline(F.array_compact(outside))))
    return reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(_count())


def relationships(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child keys without a parent: ``(relation, child, column,
    parent, parent_column)`` per check.

    Child and parent keys of all relations are stacked and grouped by value, so
    the relations share one shuffle and a value held by very many rows is counted
    before it."""
    children = [(child, relation, column, 1) for relation, child, column, _, _ in checks]
    parents = [(parent, relation, column, 0) for relation, _, _, parent, column in checks]
    parts = []
    for df, columns in _tables(children + parents):
        keys = F.array(*[
            F.struct(F.lit(relation).alias("relation"), F.col(column).cast("string").alias("value"), F.lit(child).alias("child"))
            for relation, column, child in columns
        ])
        parts.append(df.select(F.inline(keys)).where(F.col("value").isNotNull()))
    found = reduce(DataFrame.unionByName, parts).groupBy("relation", "value").agg(
        F.sum("child").cast("long").alias("failures"), F.min("child").alias("_orphan")
    )
    return found.where(F.col("_orphan") == 1).select("relation", "value", "failures")


def _lines(totals: DataFrame, lines: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Columns of a one-row table as lines (check_name, source, failures)."""
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(source).alias("source"), F.coalesce(count, F.lit(0)).cast("long").alias("failures"))
        for check, source, count in lines
    ])))


def _season_match_totals(matches: DataFrame) -> DataFrame:
    required = ("date", "home_team", "away_team")
    per_id = matches.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
    )
    key = F.col("match_id")
    return per_id.agg(
        (F.count_if(key.isNotNull() & (F.col("n") > 1)) + F.count_if(key.isNull())
         + sum(F.coalesce((F.sum(c) > 0).cast("int"), F.lit(0)) for c in required)).alias("failures")
    )


def _side_totals(results: DataFrame) -> DataFrame:
    """Violations of every rule on side rows, scores and points. Rows are counted by
    side, then by match, then in all."""
    points, scores = F.col("match_points"), (F.col("corrected_score"), F.col("opponent_score"))
    implied = F.when(scores[0] > scores[1], 4).when(scores[0] == scores[1], 2).when(scores[0] < scores[1], 0)
    losing, tries, total = F.col("losing_bonus_point"), F.col("try_bonus_point"), F.col("total_points")
    bonus = (losing == 1) & (points != 0) | (total != points + losing + tries) | (total > 5)
    sides = results.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_home") == "Y").alias("home"),
        F.sum(points).alias("points"),
        F.count_if(bonus).alias("bonus"),
        F.count_if(total.isNull()).alias("untotalled"),
        F.count(points).alias("known"),
        F.count(implied).alias("implied"),
        *[F.count_if(points == p).alias(f"points_{p}") for p in MATCH_POINTS],
        *[F.count_if(implied == p).alias(f"implied_{p}") for p in MATCH_POINTS],
    )
    # Each points row of a side is held against each of its scores rows.
    agreeing = sum(F.col(f"points_{p}") * F.col(f"implied_{p}") for p in MATCH_POINTS)
    matches = sides.groupBy("match_id").agg(
        F.sum("n").alias("n"), F.sum("home").alias("home"), F.sum("points").alias("points"),
        F.sum("bonus").alias("bonus"), F.sum("untotalled").alias("untotalled"),
        F.count_if(F.col("n") > 1).alias("repeated"), F.count_if(F.col("team_id").isNull()).alias("unmapped"),
        F.sum(F.when(F.col("team_id").isNotNull(), F.col("known") * F.col("implied") - agreeing)).alias("disagreeing"),
    )
    return matches.agg(
        (F.sum("repeated") + F.sum("unmapped")).alias("side_keys"),
        F.count_if(F.col("n") != 2).alias("two_teams"),
        F.count_if(F.col("home") != 1).alias("one_home"),
        F.count_if(F.col("points") != 4).alias("points_sum"),
        F.sum("disagreeing").alias("disagreeing"), F.sum("bonus").alias("bonus"), F.sum("untotalled").alias("untotalled"),
    )


def violation_counts(
    matches: DataFrame, team_stats: DataFrame, player_stats: DataFrame, results: DataFrame, accepted: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Violations of every check by the table that holds the faulty data:
    ``check_name``, ``source`` and ``failures``, with a line for each check.

    Takes the season tables, the side results, and what :func:`accepted_values` and
    :func:`relationships` find, and counts what the checks of this module list."""
    pairs = (F.count_if((F.col("n") > 1) | F.col("match_id").isNull() | F.col("team_id").isNull())).alias("failures")
    failures = F.col("failures")
    by_table = [
        _lines(_season_match_totals(matches), [("check_season_match_keys", "season_matches", failures)]),
        _lines(team_stats.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("n")).agg(pairs),
               [("check_team_stats_keys", "season_team_stats", failures)]),
        _lines(player_stats_pairs(player_stats).agg(_count()), [("check_player_stats_pairs", "stg_player_stats", failures)]),
        _lines(_side_totals(results), [(check, "side_results", F.col(count)) for check, count in (
            ("check_side_keys", "side_keys"), ("check_two_teams", "two_teams"), ("check_one_home", "one_home"),
            ("check_points_sum", "points_sum"), ("check_points_match_scores", "disagreeing"),
            ("check_bonus_points", "bonus"), ("not_null_total_points", "untotalled"),
        )]),
    ]
    for check, found, label in (("check_accepted_values", accepted, "column"), ("check_relationships", orphans, "relation")):
        table = F.substring_index(label, ".", 1)
        totals = found.agg(_count(), *[F.count_if(table == t).alias(t) for t in BUILT_FROM])
        others = failures - sum(F.col(t) for t in BUILT_FROM)
        by_table.append(_lines(totals, [(check, "side_results", others), *((check, t, F.col(t)) for t in BUILT_FROM)]))
    return reduce(DataFrame.unionByName, by_table)


def quality_report(counts: DataFrame) -> DataFrame:
    """One line per check: name, pass/warn/error and the violation count."""
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("check_name").isin(*sorted(WARN_CHECKS)), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return counts.groupBy("check_name").agg(F.sum("failures").alias("failures")).select("check_name", status.alias("status"), "failures")


def held_back(counts) -> set[str]:
    """Marts that error-level violations hold back, from rows of
    :func:`violation_counts`."""
    faulty = {row.source for row in counts if row.failures and row.check_name not in WARN_CHECKS}
    return set().union(*(BUILT_FROM.get(source, {"fact_team_match"}) for source in faulty))


def key_checks(
    table: str,
    df: DataFrame,
    not_null: list[str] = (),
    unique: list[str] = (),
    unique_together: list[list[str]] = (),
) -> DataFrame:
    """Declared key rules of one table as violation rows
    ``(check, column, value, failures)``.

    All not-null rules of the table share one aggregate pass; each unique
    rule is one grouped count (NULLs never repeat a single key, but group
    together in a combination)."""
    parts: list[DataFrame] = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in not_null])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("column"), F.col(c).alias("failures")) for c in not_null
        ])))
        parts.append(stacked.where(F.col("failures") > 0).select(
            F.lit("not_null").alias("check"), "column", F.lit(None).cast("string").alias("value"), "failures"))
    for c in unique:
        parts.append(
            df.where(F.col(c).isNotNull()).groupBy(c).agg(_count()).where(F.col("failures") > 1).select(
                F.lit("unique").alias("check"), F.lit(f"{table}.{c}").alias("column"),
                F.col(c).cast("string").alias("value"), "failures"))
    for cols in unique_together:
        parts.append(
            df.groupBy(*cols).agg(_count()).where(F.col("failures") > 1).select(
                F.lit("unique_combination").alias("check"), F.lit(f"{table}.{'+'.join(cols)}").alias("column"),
                F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]).alias("value"),
                "failures"))
    return reduce(DataFrame.unionByName, parts)


def missing_parents(label: str, child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    """Child keys without a parent, in the ``(check, column, value,
    failures)`` shape of :func:`key_checks`."""
    return relationships([(label, child, col, parent, pcol)]).select(
        F.lit("relationship").alias("check"), F.col("relation").alias("column"), "value", "failures")
