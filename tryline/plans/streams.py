"""Streaming ingest queries over a folder of landed tables.

The landed table of each stream is read as a stream of appended Parquet
files; the other tables are read whole. Each query runs its stream over all
files available now (resuming its checkpoint if it ran before) and returns
the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tryline.operators import ingest
from tryline.plans.season import Season
from tryline.schemas import MATCH_DETAILS, PLAYER_HISTORY
from tryline.streaming.ingest import (
    landed_table_stream,
    match_stream,
    player_stream,
    run_to_sink,
    season_matches_from_landed,
    stream_root,
)


def _stored(spark: SparkSession, stream: DataFrame, base_dir: str, job: str) -> DataFrame:
    """Rows of the stream that have landed so far, read back from its sink."""
    sink = run_to_sink(stream, stream_root(spark, job, base_dir, stream.schema), job)
    return spark.read.schema(stream.schema).parquet(sink)


def stream_season_player_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season player rows kept current from arriving player files."""
    landed = landed_table_stream(spark, base_dir, "player_history", PLAYER_HISTORY)
    stored = _stored(spark, player_stream(landed), base_dir, "landed_players")
    s = Season(spark, base_dir)
    return ingest.season_player_stats(stored, s.roster, s.season_matches)


def stream_season_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season matches kept current from arriving match files."""
    landed = landed_table_stream(spark, base_dir, "match_details", MATCH_DETAILS)
    stored = _stored(spark, match_stream(landed), base_dir, "landed_matches")
    s = Season(spark, base_dir)
    return season_matches_from_landed(stored, s.tables.match_registry, ingest.member_ids(s.tables.ref_team), s.scope)
