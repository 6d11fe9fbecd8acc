"""From season matches to side rows: aliases, the true home side, mirrored
duplicates and the two rows per match that carry the team measures.

A raw match names its sides by free text and may exist twice under two ids
with the sides exchanged. Names map to club slugs through an exact alias
table; the true home side comes from a manual override, else the venue's
club, else the source label. Rows that describe the same fixture (same
kickoff, same unordered slug pair, same unordered pair of rounded scores)
collapse to the one whose label agrees with the resolved home, then the
smallest id.

Duplicate groups are settled with an aggregate (the keeper is the minimum of
``(preference, match_id)``), which combines map-side, so a huge group never
has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.columns import (
    date_key,
    home_evidence,
    ordered_pair,
    resolve_home,
    round_half_away,
)
from tryline.schemas import TEAM_MEASURES

GROUP_COLUMNS = ["_g_date", "_g_slug_lo", "_g_slug_hi", "_g_score_lo", "_g_score_hi"]


def resolve_sides(
    matches: DataFrame, aliases: DataFrame, venues: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Adds ``home_slug``, ``away_slug``, ``venue_team``, ``override_team``,
    ``resolved_home`` and ``evidence`` to each match.

    Names map by exact, case-sensitive equality; an unmapped name gives a
    NULL slug. The lookups are keyed by their first column, so no join fans
    out; the planner broadcasts them while they stay small.
    """
    home_alias = aliases.select(
        F.col("source_team_name").alias("home_team"), F.col("team_id").alias("home_slug")
    )
    away_alias = aliases.select(
        F.col("source_team_name").alias("away_team"), F.col("team_id").alias("away_slug")
    )
    venue = venues.select("venue_id", F.col("team_id").alias("venue_team"))
    override = overrides.select("match_id", F.col("team_id").alias("override_team"))
    joined = (
        matches.join(home_alias, "home_team", "left")
        .join(away_alias, "away_team", "left")
        .join(venue, "venue_id", "left")
        .join(override, "match_id", "left")
    )
    args = ("override_team", "venue_team", "home_slug", "away_slug")
    return joined.select(
        *matches.columns,
        "home_slug",
        "away_slug",
        "venue_team",
        "override_team",
        resolve_home(*args).alias("resolved_home"),
        home_evidence(*args).alias("evidence"),
    )


def with_fixture_group(resolved: DataFrame) -> DataFrame:
    """Adds the duplicate-group columns and the keep preference.

    A pair holding a NULL is NULL as a whole, and NULLs group together.
    """
    slug_lo, slug_hi = ordered_pair("home_slug", "away_slug")
    h = round_half_away("home_score")
    a = round_half_away("away_score")
    score_lo, score_hi = ordered_pair(h, a)
    pref = F.when(F.col("home_slug") == F.col("resolved_home"), F.lit(0)).otherwise(F.lit(1))
    return resolved.select(
        "*",
        F.col("date").alias("_g_date"),
        slug_lo.alias("_g_slug_lo"),
        slug_hi.alias("_g_slug_hi"),
        score_lo.alias("_g_score_lo"),
        score_hi.alias("_g_score_hi"),
        pref.alias("_pref"),
    )


def fixture_keepers(grouped: DataFrame) -> DataFrame:
    """One row per duplicate group with the id of the row it keeps."""
    best = F.min(F.struct("_pref", "match_id"))
    return grouped.groupBy(*GROUP_COLUMNS).agg(best["match_id"].alias("kept_match_id"))


def dedup_fixtures(resolved: DataFrame) -> DataFrame:
    """Season matches with mirrored duplicates removed."""
    keepers = fixture_keepers(with_fixture_group(resolved)).select(
        F.col("kept_match_id").alias("match_id")
    )
    return resolved.join(keepers, "match_id", "left_semi")


def mirrored_duplicates(resolved: DataFrame) -> DataFrame:
    """Rows discarded as duplicates, with the id kept for their fixture."""
    grouped = with_fixture_group(resolved)
    keepers = fixture_keepers(grouped)
    cond = [grouped[c].eqNullSafe(keepers[c]) for c in GROUP_COLUMNS]
    joined = grouped.join(keepers, cond, "inner")
    return joined.where(grouped["match_id"] != keepers["kept_match_id"]).select(
        grouped["match_id"], keepers["kept_match_id"], grouped["date"]
    )


def unpivot_sides(kept: DataFrame) -> DataFrame:
    """Two rows per match, one per side, in a single pass over the matches.

    ``team_id`` is the side's slug and ``source_id`` its source team id; the
    side keeps the score reported for it. ``is_home`` is ``Y`` when the slug
    equals the resolved home (a NULL slug is ``N``), ``is_away`` the opposite.
    """
    def side(p: str):
        return F.struct(
            F.col(f"{p}_slug").alias("team_id"),
            F.col(f"{p}_team_id").alias("source_id"),
            F.col(f"{p}_score").alias("team_score"),
        )

    rows = kept.select(
        "match_id", "date", "kickoff_time", "resolved_home",
        F.inline(F.array(side("home"), side("away"))),
    )
    home = F.col("team_id") == F.col("resolved_home")
    return rows.select(
        "team_id",
        "source_id",
        "match_id",
        date_key("date").alias("date_key"),
        "kickoff_time",
        "team_score",
        F.when(home, F.lit("Y")).otherwise(F.lit("N")).alias("is_home"),
        F.when(home, F.lit("N")).otherwise(F.lit("Y")).alias("is_away"),
    )


def attach_team_stats(sides: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Adds the 36 measures of the side's team row (same match, same source
    id). Sides without stats keep NULLs; repeated stats rows repeat the side.
    ``source_id`` stays for auditing.

    Stats rows meet their side in an inner join, either side of which Spark can
    split when one match has very many rows; a left join would keep all stats of a
    match in one task. Sides without stats are added after it."""
    side = ["match_id", "source_id"]
    stats = team_stats.select("match_id", F.col("team_id").alias("source_id"), *TEAM_MEASURES)
    bare = sides.join(stats.select(*side).distinct(), side, "left_anti")
    return stats.join(sides, side).unionByName(bare, allowMissingColumns=True).select(
        "team_id", "match_id", "date_key", "kickoff_time", "team_score", "is_home",
        "is_away", *TEAM_MEASURES, "source_id",
    )


def team_match_stats(side_rows: DataFrame) -> DataFrame:
    """Published side rows (without the source id)."""
    return side_rows.drop("source_id")


def unmapped_team_names(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw side names with no exact alias, and how many sides carry them."""
    names = matches.select(F.explode(F.array("home_team", "away_team")).alias("team_name")).where(
        F.col("team_name").isNotNull()
    )
    unmapped = names.join(
        aliases.select(F.col("source_team_name").alias("team_name")), "team_name", "left_anti"
    )
    return unmapped.groupBy("team_name").agg(F.count(F.lit(1)).alias("occurrences"))


def orphaned_team_stats(team_stats: DataFrame, side_rows: DataFrame, mirrors: DataFrame) -> DataFrame:
    """Team rows that reach no side row, with the reason."""
    reached = side_rows.where(F.col("source_id").isNotNull()).select(
        "match_id", F.col("source_id").alias("team_id")
    ).distinct()
    orphans = team_stats.select("team_id", "match_id").join(reached, ["match_id", "team_id"], "left_anti")
    dropped = mirrors.select("match_id", F.lit(True).alias("_mirror")).distinct()
    return orphans.join(dropped, "match_id", "left").select(
        "team_id",
        "match_id",
        F.when(F.col("_mirror"), F.lit("mirror_dropped")).otherwise(F.lit("no_side")).alias("reason"),
    )
