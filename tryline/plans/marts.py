"""Side rows, scores, points and the star schema, as queries over a folder.

Each function takes ``(spark, base_dir)`` and returns a DataFrame. The fact, the
dimensions and the patched player table are written to the warehouse first, and
the stored rows returned; nothing else reads these copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tryline.operators import dimensions, matches, players, scoring
from tryline.plans.season import Season


def resolved_home_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both slugs of each season match and its true home side, with evidence."""
    return Season(spark, base_dir).resolved.select(
        "match_id", "home_slug", "away_slug", "venue_team", "override_team", "resolved_home", "evidence"
    )


def mirrored_fixture_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season matches discarded as mirrored duplicates, with the kept id."""
    return Season(spark, base_dir).mirrors


def unmapped_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw side names without an exact alias."""
    s = Season(spark, base_dir)
    return matches.unmapped_team_names(s.season_matches, s.tables.ref_team_name_mapping)


def team_match_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two side rows per deduplicated season match with the team measures."""
    return Season(spark, base_dir).team_match_stats


def orphaned_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season team rows that reach no side row."""
    s = Season(spark, base_dir)
    return matches.orphaned_team_stats(s.season_team_stats, s.side_rows, s.mirrors)


def opponent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each side with its opponent and both reported scores."""
    return scoring.opponent_pairs(Season(spark, base_dir).pairs)


def team_match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported, derived and corrected scores per side."""
    return Season(spark, base_dir).team_match_scores


def score_swaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches whose reported scores were exchanged."""
    return scoring.score_swaps(Season(spark, base_dir).results)


def score_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sides whose reported score differs from the derived one."""
    return scoring.score_discrepancies(Season(spark, base_dir).team_match_scores)


def team_match_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """League points per side row."""
    return Season(spark, base_dir).team_match_points


def fact_team_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team-match fact table."""
    s = Season(spark, base_dir)
    return s.store(s.fact_team_match, "fact_team_match")


def fact_player_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player-match fact table."""
    s = Season(spark, base_dir)
    return s.store(s.fact_player_match, "fact_player_match")


def dim_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player dimension."""
    s = Season(spark, base_dir)
    return s.store(s.dim_player, "dim_player")


def dim_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team dimension."""
    s = Season(spark, base_dir)
    return s.store(s.dim_team, "dim_team")


def dim_stadium(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stadium dimension."""
    s = Season(spark, base_dir)
    return s.store(s.dim_stadium, "dim_stadium")


def dim_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The position dimension."""
    s = Season(spark, base_dir)
    return s.store(s.dim_position, "dim_position")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension."""
    s = Season(spark, base_dir)
    return s.store(s.dim_date, "dim_date")


def round_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of every season round."""
    return dimensions.round_days(Season(spark, base_dir).tables.ref_rounds).select(
        "round_id", "season", "competition", "round_type", "date_day", "date_id"
    )


def team_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team key of every curated club with its source id."""
    return dimensions.team_key_lookup(Season(spark, base_dir).tables.ref_team)


def player_position_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appearances per player and position."""
    return players.position_counts(Season(spark, base_dir).positioned)


def player_top_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's three most played positions."""
    return players.top_positions(players.position_counts(Season(spark, base_dir).positioned), 3)


def player_modal_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each positioned player's modal name and club id."""
    return players.modal_attributes(Season(spark, base_dir).positioned)


def patch_player_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The season player table with the raw-table name patches applied."""
    s = Season(spark, base_dir)
    return s.store(players.patch_player_table(s.scoped_player_rows, s.player_rules.patches), "patched_player_stats")

