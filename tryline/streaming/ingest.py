"""Structured Streaming versions of the season ingest.

Landed files arrive over time in a folder. The streams append the arriving
rows to a Parquet file sink, which is exactly-once with its checkpoint: a
stopped query restarts where it left off without losing or repeating rows.

Which rows belong to the season depends on tables that grow too: a match file,
a registry row or a squad may land after the rows that need it. Arriving rows
are therefore stored before any such filter, and the season's tables are
settled over the stored rows when they are read, whatever the arrival order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.config import DEFAULT_SCOPE, SeasonScope
from tryline.functions.columns import nan_to_null
from tryline.operators import ingest
from tryline.schemas import PLAYER_COLUMNS, PLAYER_MEASURES, SEASON_MATCH_COLUMNS
from tryline.session import checkpoint_dir, warehouse_dir


def stream_root(spark: SparkSession, job: str, source: str, schema=None) -> str:
    """Folder for a stream's sink and checkpoint: under the cluster's shared
    checkpoint folder when set, else under the warehouse. One folder per
    job, source and output schema, so a rerun resumes its own checkpoint
    and a changed output never lands in an old sink."""
    base = checkpoint_dir(spark) or f"{warehouse_dir(spark).rstrip('/')}/_streams"
    identity = source if schema is None else f"{source}|{schema.simpleString()}"
    tag = hashlib.sha1(identity.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/tryline/{job}-{tag}"


def read_landed_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files appended to ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def landed_table_stream(spark: SparkSession, base_dir: str, name: str, schema,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the landed table ``<base_dir>/<name>.parquet``: the files
    inside it when it is a folder of part files, else the single file of
    that name in ``base_dir``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return read_landed_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return read_landed_stream(spark, base_dir, schema, f"{name}.parquet", max_files_per_trigger)


def player_stream(landed: DataFrame) -> DataFrame:
    """Arriving player rows, NaN read as NULL."""
    return landed.select(*[nan_to_null(c).alias(c) if c in PLAYER_MEASURES else F.col(c) for c in PLAYER_COLUMNS])


def match_stream(landed: DataFrame) -> DataFrame:
    """Arriving first rows of match files."""
    return landed.where(F.col("file_row") == 0)


def season_matches_from_landed(
    stored: DataFrame, registry: DataFrame, members: DataFrame, scope: SeasonScope = DEFAULT_SCOPE
) -> DataFrame:
    """Season matches from the stored match rows: labelled rows, plus rescued
    rows that no labelled fixture shadows, with backfilled labels."""
    rows = ingest.candidate_rows(registry, stored, scope)
    found = ingest.combine_season_rows(ingest.labelled_matches(rows, scope), ingest.rescue_candidates(rows, members), scope)
    return found.select(*SEASON_MATCH_COLUMNS)


def start_to_sink(stream: DataFrame, root: str, query_name: str, processing_time: str | None = None):
    """Start a stream into a Parquet sink ``<root>/table`` with its
    checkpoint in ``<root>/checkpoint``. With ``processing_time`` (for
    example ``"5 minutes"``) it keeps running and picks up new files on
    that schedule; without it, it processes what is available and stops.
    Returns the running query."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .queryName(query_name)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_sink(stream: DataFrame, root: str, query_name: str) -> str:
    """Run a stream over everything available now into a Parquet sink under
    ``root``; returns the sink path. Rerunning resumes from the checkpoint."""
    start_to_sink(stream, root, query_name).awaitTermination()
    return f"{root}/table"
