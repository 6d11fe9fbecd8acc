"""Keyed landed files and versioned publishing: round trips with missing,
unreadable, drifting and empty inputs."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tryline.sources.files import (
    latest_version,
    missing_keyed_files,
    publish_table,
    read_published,
    scan_keyed_files,
    union_by_name,
)

SCHEMA = StructType([StructField("team", StringType()), StructField("score", DoubleType())])


def landed_files(scratch) -> str:
    folder = f"{scratch}/landed-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    pq.write_table(pa.table({"team": ["a", "b"], "score": [1.5, 2.0]}), f"{folder}/k1.parquet")
    pq.write_table(pa.table({"team": ["c"], "score": [3], "extra": [9]}), f"{folder}/k2.parquet")
    pq.write_table(pa.table({"team": ["d"], "score": ["4.5"]}), f"{folder}/k3.parquet")
    pq.write_table(pa.table({"team": ["e"], "score": ["four"]}), f"{folder}/k4.parquet")
    pq.write_table(pa.table({"team": pa.array([], pa.string())}), f"{folder}/k5.parquet")
    pq.write_table(pa.table({"team": ["f"]}), f"{folder}/K1 é+%.parquet")
    return folder


def damaged_files(folder: str) -> None:
    """Deliberately corrupted files, made up for the test."""
    rows = pa.table({"team": [f"team {i}" for i in range(9000)], "score": [float(i) for i in range(9000)]})
    pq.write_table(rows, f"{folder}/whole.parquet", row_group_size=3000, compression="gzip")
    with open(f"{folder}/whole.parquet", "rb") as file:
        content = file.read()
    last = pq.ParquetFile(f"{folder}/whole.parquet").metadata.row_group(2).column(0).data_page_offset
    broken = content[: last + 40] + b"x" * 60 + content[last + 100 :]
    for name, damaged in (("half", content[: len(content) // 2]), ("page", broken), ("text", b"not parquet"), ("none", b"")):
        with open(f"{folder}/{name}.parquet", "wb") as file:
            file.write(damaged)


def test_keyed_files_count_whole_or_not_at_all(spark, scratch):
    folder = landed_files(scratch)
    damaged_files(folder)
    found = scan_keyed_files(spark, folder, SCHEMA)
    rows = sorted(tuple(r) for r in found.where("key <> 'whole'").collect())
    assert rows == [("K1 é+%", 0, "f", None), ("k1", 0, "a", 1.5), ("k1", 1, "b", 2.0), ("k2", 0, "c", 3.0), ("k3", 0, "d", 4.5)]
    places = [r.file_row for r in found.where("key = 'whole'").orderBy("file_row").collect()]
    assert places == list(range(9000))
    keys = spark.createDataFrame([("k1",), ("k1",), ("k9",), (None,)], "key string")
    assert sorted((r.key, r.team) for r in scan_keyed_files(spark, folder, SCHEMA, keys).collect()) == [("k1", "a"), ("k1", "b")]


def test_missing_files_are_absent_or_unreadable(spark, scratch):
    folder = landed_files(scratch)
    damaged_files(folder)
    names = ["k1", "k5", "K1 é+%", "K2", "k9", "half", "page", "text", "none", "whole", "k9", None]
    keys = spark.createDataFrame([(k,) for k in names], "key string")
    assert sorted(tuple(r) for r in missing_keyed_files(spark, folder, keys).collect()) == [
        ("K2", "absent"), ("half", "unreadable"), ("k9", "absent"), ("none", "absent"), ("page", "unreadable"), ("text", "unreadable"),
    ]


def many_files(spark, scratch) -> tuple[str, int]:
    """A folder of small files, more than ``tasks``, the most tasks that should read them."""
    folder = f"{scratch}/many-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    tasks = 8 * spark.sparkContext.defaultParallelism
    for i in range(tasks + 9):
        pq.write_table(pa.table({"team": [f"team {i}"]}), f"{folder}/k{i}.parquet")
    return folder, tasks


def test_many_small_files_are_scanned_by_few_tasks(spark, scratch):
    folder, tasks = many_files(spark, scratch)
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file
    try:
        found = scan_keyed_files(spark, folder, SCHEMA)
        assert found.rdd.getNumPartitions() <= tasks
        assert sorted((r.key, r.team) for r in found.collect()) == sorted((f"k{i}", f"team {i}") for i in range(tasks + 9))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_many_small_files_are_checked_by_few_tasks(spark, scratch):
    folder, tasks = many_files(spark, scratch)
    keys = spark.createDataFrame([("k0",), ("k1",), ("gone",)], "key string")
    missing = missing_keyed_files(spark, folder, keys)
    assert f"Coalesce {tasks}" in missing._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in missing.collect()] == [("gone", "absent")]


def test_scan_partitioned_layout(spark, scratch):
    folder = f"{scratch}/parts-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("0001", "a", 1.0), ("0001", "b", 2.0), ("0002", "c", 3.0)], "key string, team string, score double")
    df.repartition("key").sortWithinPartitions("key", "team").write.partitionBy("key").parquet(folder)
    keys = spark.createDataFrame([("0001",)], "key string")
    got = sorted((r.key, r.file_row, r.team) for r in scan_keyed_files(spark, folder, SCHEMA, keys, layout="partitioned").collect())
    assert got == [("0001", 0, "a"), ("0001", 1, "b")]


def test_union_by_name_fills_gaps(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 2.5)], "id int, b double")
    rows = union_by_name([a, b]).collect()
    assert [tuple(r) for r in rows] == [(1, "x", None), (2, None, 2.5)]


def test_publish_skips_empty_and_keeps_previous(spark, scratch):
    root = f"{scratch}/published-{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1,), (2,)], StructType([StructField("n", LongType())]))
    assert publish_table(first, root, "t") == 2
    v1 = latest_version(spark, root, "t")
    assert publish_table(first.limit(0), root, "t", keep_if_empty=True) == 0
    assert latest_version(spark, root, "t") == v1
    assert sorted(r.n for r in read_published(spark, root, "t").collect()) == [1, 2]
    assert publish_table(first.where("n = 1"), root, "t") == 1
    assert [r.n for r in read_published(spark, root, "t").collect()] == [1]
    assert not [p for p in os.listdir(f"{root}/t") if p.startswith("_staging")]


def test_load_seed_keeps_text_columns_and_quoted_commas(spark, scratch):
    from tryline.sources.tables import load_seed

    path = f"{scratch}/seed-{uuid.uuid4().hex[:8]}.csv"
    with open(path, "w") as fh:
        fh.write("position_id,position,position_description,position_group,position_unit,shirt_number\n")
        fh.write('4,lock,"Lock, second row",Second Row,Forwards,4/5\n')
        fh.write("-1,unknown,Unknown,Unknown,Unknown,N/A\n")
    rows = sorted(tuple(r) for r in load_seed(spark, path, "ref_position").collect())
    assert rows == [(-1, "unknown", "Unknown", "Unknown", "Unknown", "N/A"),
                    (4, "lock", "Lock, second row", "Second Row", "Forwards", "4/5")]


def test_materialize_as_view_and_table(spark, scratch):
    from tryline.sources.files import materialize

    df = spark.createDataFrame([(1,), (2,)], "n long")
    assert materialize(df, "tiny_view").count() == 2
    root = f"{scratch}/mat-{uuid.uuid4().hex[:8]}"
    assert sorted(r.n for r in materialize(df, "tiny", "table", root).collect()) == [1, 2]


def test_stopped_publish_stays_invisible(spark, scratch):
    root = f"{scratch}/stopped-{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1,)], "n long")
    publish_table(df, root, "t")
    # a run that stopped mid-write leaves only a staging folder behind
    spark.createDataFrame([(9,), (9,)], "n long").write.parquet(f"{root}/t/_staging-stopped")
    assert [r.n for r in read_published(spark, root, "t").collect()] == [1]
    publish_table(spark.createDataFrame([(2,)], "n long"), root, "t")
    assert [r.n for r in read_published(spark, root, "t").collect()] == [2]


def test_an_unmarked_version_is_not_read_and_an_empty_one_replaces(spark, scratch):
    root = f"{scratch}/marked-{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(1,)], "n long")
    publish_table(rows, root, "t")
    rows.write.parquet(f"{root}/t/v99999999999999999999-stopped")  # a run that stopped before its marker
    assert read_published(spark, root, "t").count() == 1 and "stopped" not in latest_version(spark, root, "t")
    publish_table(rows.limit(0), root, "t")
    assert read_published(spark, root, "t").count() == 0
