"""Streams fed in several batches and in adverse orders end equal to the
batch tables, and a restart resumes without repeating rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tests.compare import bag
from tryline.operators import ingest
from tryline.plans.season import Season
from tryline.schemas import MATCH_DETAILS, PLAYER_HISTORY
from tryline.streaming.ingest import (
    match_stream,
    player_stream,
    read_landed_stream,
    run_to_sink,
    season_matches_from_landed,
)


def _split(df, folder, prefix, column, parts):
    """Land a table as several files, one folder each, written in order."""
    ordered = df.withColumn("_part", F.abs(F.hash(column)) % parts)
    for i in range(parts):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{prefix}-{i}")


def test_match_stream_equals_batch(spark, scratch, sf001):
    s = Season(spark, sf001)
    root = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    landed = f"{root}/landed"
    details = s.tables.match_details
    unlabelled = details.where(F.col("competition_id").isNull())
    labelled = details.where(F.col("competition_id").isNotNull())
    # rescue candidates land before the labelled rows that shadow them
    _split(unlabelled, landed, "a", "match_id", 3)
    _split(labelled, landed, "b", "match_id", 2)
    stream = match_stream(read_landed_stream(spark, landed + "/*", MATCH_DETAILS, max_files_per_trigger=1))
    sink = run_to_sink(stream, f"{root}/out", "test_matches")
    stored = spark.read.schema(stream.schema).parquet(sink)
    got = season_matches_from_landed(stored, s.tables.match_registry, ingest.member_ids(s.tables.ref_team), s.scope)
    assert bag(got.collect()) == bag(s.season_matches.collect())


def test_player_stream_restart_counts_rows_once(spark, scratch, sf001):
    s = Season(spark, sf001)
    root = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    landed = f"{root}/landed"
    history = s.tables.player_history
    history.where(F.col("game_date") % 2 == 0).coalesce(1).write.parquet(f"{landed}/first")

    def run():
        stream = player_stream(read_landed_stream(spark, landed + "/*", PLAYER_HISTORY))
        return run_to_sink(stream, f"{root}/out", "test_players")

    run()
    # more files land, including rows with a NULL game_date
    history.where((F.col("game_date") % 2 != 0) | F.col("game_date").isNull()).coalesce(1).write.parquet(f"{landed}/second")
    sink = run()
    got = ingest.season_player_stats(spark.read.parquet(sink), s.roster, s.season_matches)
    assert bag(got.collect()) == bag(s.season_player_stats.collect())


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch, sf001):
    from tryline.plans.streams import stream_season_matches

    s = Season(spark, sf001)
    folder = f"{scratch}/folder-tables-{uuid.uuid4().hex[:8]}"
    for name in ("match_registry", "match_details", "ref_team"):
        s.tables.table(name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = stream_season_matches(spark, folder)
    assert bag(got.collect()) == bag(s.season_matches.collect())


def test_rows_wait_for_the_tables_that_scope_them(spark, scratch, sf001):
    """Player and match rows land first; squads, registry and match files follow."""
    from tryline.plans.streams import stream_season_matches, stream_season_player_stats

    tables = Season(spark, sf001).tables
    folder = f"{scratch}/late-tables-{uuid.uuid4().hex[:8]}"

    def land(name, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    late = ("match_registry", "match_details", "team_history")
    for name in ("player_history", "ref_team"):
        land(name, tables.table(name))
    for name in late:
        land(name, tables.table(name).where(F.xxhash64("match_id") % 2 == 0))
    stream_season_player_stats(spark, folder).count()
    stream_season_matches(spark, folder).count()
    for name in late:
        land(name, tables.table(name).where(F.xxhash64("match_id") % 2 != 0))
    whole = Season(spark, sf001)
    players = stream_season_player_stats(spark, folder)
    assert bag(players.select(*whole.season_player_stats.columns).collect()) == bag(whole.season_player_stats.collect())
    assert bag(stream_season_matches(spark, folder).collect()) == bag(whole.season_matches.collect())
