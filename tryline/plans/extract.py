"""Extract queries: scope the landed files to the season.

Each function takes ``(spark, base_dir)``, reads the landed tables of that
folder and returns a lazy DataFrame. The two stats tables are written to the
warehouse first, and the stored rows returned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.operators import ingest
from tryline.plans.season import Season
from tryline.schemas import SEASON_MATCH_COLUMNS
from tryline.sources.files import publish_table
from tryline.sources.files import union_by_name as stack_by_name

log = logging.getLogger(__name__)


def registry_season_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows whose kickoff lies in the season window, one per match."""
    return ingest.registry_season_window(Season(spark, base_dir).tables.match_registry)


def first_file_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first row of every landed match file."""
    return ingest.first_file_rows(Season(spark, base_dir).tables.match_details)


def labelled_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-window first file rows carrying the target competition id."""
    return Season(spark, base_dir).labelled.select(*SEASON_MATCH_COLUMNS)


def rescue_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-window unlabelled first file rows between two member clubs."""
    return Season(spark, base_dir).rescue_candidates.select(*SEASON_MATCH_COLUMNS)


def shadowed_rescues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescue candidates dropped because a labelled match holds their fixture."""
    s = Season(spark, base_dir)
    return ingest.shadowed_rescues(s.rescue_candidates, s.labelled)


def fixture_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-free fixture key of every in-window first file row."""
    return ingest.fixture_keys(Season(spark, base_dir).candidate_rows)


def season_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-league matches of the season, labelled and rescued."""
    return Season(spark, base_dir).season_matches


def repaired_match_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season matches whose file date disagrees with the registry date."""
    return ingest.repaired_match_dates(Season(spark, base_dir).season_rows)


def missing_match_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-window registry matches with no landed file."""
    t = Season(spark, base_dir).tables
    return ingest.missing_match_files(t.match_registry, t.match_details)


def season_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source team ids that play in a season match."""
    return Season(spark, base_dir).participants


def season_team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team rows of season matches, squad as JSON text, stored as a table."""
    s = Season(spark, base_dir)
    return s.store(s.season_team_stats, "season_team_stats")


def squad_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players in any squad of a participating team, over its whole history."""
    return Season(spark, base_dir).roster


def season_player_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season appearance rows of roster players, stored as a table.

    Roster players without a landed file are reported: their number in the log, their
    ids in the table ``missing_player_files`` beside it."""
    s = Season(spark, base_dir)
    missing = ingest.missing_player_files(s.roster, s.tables.player_history)
    absent = publish_table(missing, s.table_root, "missing_player_files")
    log.warning("%d roster players have no landed file", absent)
    return s.store(s.scoped_player_rows, "season_player_stats")


def missing_player_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster players with no landed player rows."""
    s = Season(spark, base_dir)
    return ingest.missing_player_files(s.roster, s.tables.player_history)


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the extract."""
    s = Season(spark, base_dir)
    return ingest.ingest_summary(
        s.tables.match_registry, s.season_rows, s.season_team_stats, s.season_player_stats, s.scope
    )


def squad_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team row's squad list as JSON text."""
    return ingest.squad_json(Season(spark, base_dir).tables.team_history)


def stg_player_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned season appearances."""
    return Season(spark, base_dir).stg_player_stats


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team and player files stacked by column name, gaps filled with NULL:
    one row per landed team row and per landed player row."""
    t = Season(spark, base_dir).tables
    team = t.team_history.withColumn("players", F.to_json("players")).withColumn("entity", F.lit("team"))
    player = t.player_history.withColumn("entity", F.lit("player"))
    return stack_by_name([team, player])
