"""Data-quality queries over a folder, the quality report, and the two jobs
that publish tables: the season extract and the mart build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.operators import quality
from tryline.plans.season import Season
from tryline.session import warehouse_dir
from tryline.sources.files import publish_table


def _violation_counts(s: Season) -> DataFrame:
    return quality.violation_counts(
        s.season_matches, s.season_team_stats, s.stg_player_stats, s.results, _accepted(s), _relationships(s)
    )


def _accepted(s: Season) -> DataFrame:
    t, sides, points = s.tables, s.team_match_stats, s.team_match_points
    return quality.accepted_values([
        ("ref_position.position_group", t.ref_position, "position_group", quality.POSITION_GROUPS),
        ("ref_position.position_unit", t.ref_position, "position_unit", quality.POSITION_UNITS),
        ("ref_stadium.venue_type", t.ref_stadium, "venue_type", quality.VENUE_TYPES),
        ("ref_rounds.competition", t.ref_rounds, "competition", quality.ROUND_COMPETITIONS),
        ("team_match_stats.is_home", sides, "is_home", quality.FLAGS),
        ("team_match_stats.is_away", sides, "is_away", quality.FLAGS),
        ("team_match_points.match_points", points, "match_points", quality.MATCH_POINTS),
        ("team_match_points.try_bonus_point", points, "try_bonus_point", quality.BONUS_POINTS),
        ("team_match_points.losing_bonus_point", points, "losing_bonus_point", quality.BONUS_POINTS),
    ])


def _relationships(s: Season) -> DataFrame:
    return quality.relationships([
        ("fact_team_match.team_key->dim_team.team_key", s.fact_team_match, "team_key", s.dim_team, "team_key"),
        ("dim_player.team_key->dim_team.team_key", s.dim_player, "team_key", s.dim_team, "team_key"),
        ("dim_player.primary_position_key->dim_position.position_id", s.dim_player, "primary_position_key", s.dim_position, "position_id"),
        ("dim_player.secondary_position_key->dim_position.position_id", s.dim_player, "secondary_position_key", s.dim_position, "position_id"),
        ("dim_player.tertiary_position_key->dim_position.position_id", s.dim_player, "tertiary_position_key", s.dim_position, "position_id"),
        ("dim_team.home_stadium_key->dim_stadium.stadium_key", s.dim_team, "home_stadium_key", s.dim_stadium, "stadium_key"),
        ("team_match_stats.team_id->ref_team.team_id", s.team_match_stats, "team_id", s.tables.ref_team, "team_id"),
    ])


def check_season_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key violations of the season match table."""
    return quality.season_match_keys(Season(spark, base_dir).season_matches)


def check_team_stats_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated or NULL (match_id, team_id) pairs in season team stats."""
    return quality.team_stats_keys(Season(spark, base_dir).season_team_stats)


def check_player_stats_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (match_id, player_id) pairs in cleaned player stats."""
    return quality.player_stats_pairs(Season(spark, base_dir).stg_player_stats)


def check_side_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated side rows and sides with a NULL slug."""
    return quality.side_keys(Season(spark, base_dir).team_match_stats)


def check_two_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches whose fact rows number other than two."""
    return quality.two_teams(Season(spark, base_dir).fact_team_match)


def check_one_home(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches without exactly one home side."""
    return quality.one_home(Season(spark, base_dir).team_match_stats)


def check_points_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches whose known result points do not add up to four."""
    return quality.points_sum(Season(spark, base_dir).team_match_points)


def check_points_match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side rows whose result points disagree with the corrected scores."""
    s = Season(spark, base_dir)
    return quality.points_match_scores(s.team_match_points, s.team_match_scores)


def check_bonus_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side rows with impossible bonus points or totals."""
    return quality.bonus_points(Season(spark, base_dir).team_match_points)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside their declared sets."""
    return _accepted(Season(spark, base_dir))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child keys without a parent among the marts."""
    return _relationships(Season(spark, base_dir))


def check_lookup_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared key rules of the seven curated lookups: each first column is
    unique and not NULL, and the listed descriptive columns are not NULL."""
    t = Season(spark, base_dir).tables
    return reduce(DataFrame.unionByName, [
        quality.key_checks("ref_position", t.ref_position,
                           ["position_id", "position", "position_description", "position_group", "position_unit"],
                           ["position_id"]),
        quality.key_checks("ref_stadium", t.ref_stadium,
                           ["stadium_id", "club_name", "stadium_name", "venue_type"], ["stadium_id"]),
        quality.key_checks("ref_team", t.ref_team, ["team_id", "team_name"], ["team_id"]),
        quality.key_checks("ref_team_name_mapping", t.ref_team_name_mapping,
                           ["source_team_name", "team_id"], ["source_team_name"]),
        quality.key_checks("ref_venue_team_mapping", t.ref_venue_team_mapping, ["venue_id", "team_id"], ["venue_id"]),
        quality.key_checks("ref_match_home_team_override", t.ref_match_home_team_override,
                           ["match_id", "team_id"], ["match_id"]),
        quality.key_checks("ref_rounds", t.ref_rounds,
                           ["round_id", "season", "competition", "round_type", "start_date", "end_date"], ["round_id"]),
    ])


def check_mart_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared key rules of the published marts: dimension keys unique and
    not NULL, one fact row per (match_id, team_key), fact keys not NULL, and
    every fact date present in the date dimension."""
    s = Season(spark, base_dir)
    return reduce(DataFrame.unionByName, [
        quality.key_checks("dim_date", s.dim_date, ["date_id", "date_day"], ["date_id", "date_day"]),
        quality.key_checks("dim_position", s.dim_position, ["position_id"], ["position_id"]),
        quality.key_checks("dim_stadium", s.dim_stadium, ["stadium_key"], ["stadium_key"]),
        quality.key_checks("dim_team", s.dim_team, ["team_key", "team_id"], ["team_key", "team_id"]),
        quality.key_checks("dim_player", s.dim_player, ["player_key", "team_key", "primary_position_key"], ["player_key"]),
        quality.key_checks("fact_team_match", s.fact_team_match, ["team_key", "match_id", "date_key"], [],
                           [["match_id", "team_key"]]),
        quality.missing_parents("fact_team_match.date_key->dim_date.date_id",
                                s.fact_team_match, "date_key", s.dim_date, "date_id"),
    ])


def check_scores_points_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the key rules of the scores and points tables."""
    s = Season(spark, base_dir)
    return quality.scores_points_keys(s.team_match_scores, s.team_match_points)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per data check with its outcome."""
    return quality.quality_report(_violation_counts(Season(spark, base_dir)))


def _output_root(spark: SparkSession, output_root: str | None, leaf: str) -> str:
    return output_root or f"{warehouse_dir(spark).rstrip('/')}/tryline/{leaf}"


def extract_season(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Build the three raw season tables and publish each as a new version.

    A table whose new result is empty is not replaced. Returns one row per
    table with the rows written and whether it was replaced.
    """
    s = Season(spark, base_dir)
    root = _output_root(spark, output_root, "raw")
    results = []
    try:
        for name, df in (
            ("match_details", s.season_matches),
            ("team_stats", s.season_team_stats),
            ("player_stats", s.scoped_player_rows),
        ):
            rows = publish_table(df, root, name, keep_if_empty=True)
            results.append((name, rows, rows > 0))
    finally:
        s.release()
    return spark.createDataFrame(results, "table_name string, rows_written bigint, replaced boolean")


def build_marts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the data checks, then publish the fact and five dimensions.

    An error-level violation holds back the marts that contain or are built from
    the faulty data (see :data:`~tryline.operators.quality.BUILT_FROM`); these keep
    their old published contents. Returns one row per mart with the rows of its new
    result and whether it was published."""
    s = Season(spark, base_dir)
    root = _output_root(spark, output_root, "marts")
    try:
        held = quality.held_back(_violation_counts(s).collect())
        results = [
            (name, df.count() if name in held else publish_table(df, root, name), name not in held)
            for name, df in s.marts().items()
        ]
    finally:
        s.release()
    return spark.createDataFrame(results, "table_name string, rows bigint, published boolean")
