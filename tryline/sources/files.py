"""Landed per-entity files and published tables.

Landed data arrives as one Parquet file per entity (``<dir>/<key>.parquet``, or a
folder ``<key column>=<key>`` each). :func:`scan_keyed_files` reads a whole
directory in one distributed pass: Spark lists the files and deals them to
tasks, and each file is decoded where it lands. A file counts only whole. One
that breaks off or has a broken page gives no rows at all, and
:func:`missing_keyed_files` names it.

Published tables are versioned: a job writes its result into a folder of its
own and then puts a marker file into it. Readers take the newest folder that
has the marker, so a stopped run never leaves a partial table visible, on file
systems without an atomic rename too, and a rerun simply adds a new version.
"""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType


#: Tasks for each core that read landed files. By itself, Spark deals about 32 small files to a task.
TASKS_PER_CORE = 8
#: Rows sent to Spark at a time, and a file's more.
ROWS = 1 << 13


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; columns a frame lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def keyed_files(spark: SparkSession, directory: str, key_column: str = "key", layout: str = "files") -> DataFrame:
    """Each landed file's key and bytes.

    ``layout="files"``: the key is the file name without extension.
    ``layout="partitioned"``: it is in the name of the folder,
    ``<key_column>=<key>``, as Spark's partitioned writer lays files out; a join
    with the wanted keys then leaves other folders unread. Keys are text as it
    stands, never read as numbers.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    if layout == "partitioned":
        return reader.schema(f"{schema}, {key_column} string").load(directory).select(key_column, "content")
    if layout != "files":
        raise ValueError(f"unknown layout {layout!r}")
    name = F.regexp_extract("path", r"([^/]*)\.parquet$", 1)
    files = reader.schema(schema).option("recursiveFileLookup", "true").load(directory)
    return files.select(name.alias(key_column), "content")


def in_few_tasks(files: DataFrame) -> DataFrame:
    """The files in a few tasks for each core, since a task costs more than reading the small files in it."""
    return files.coalesce(TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism)


def decoded_file(content: bytes, schema: pa.Schema, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The file's rows with the columns and types of ``schema``: missing columns
    are NULL, others are cast."""
    for batch in pq.ParquetFile(pa.BufferReader(content)).iter_batches(rows):
        found = [batch[f.name].cast(f.type) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema]
        yield pa.RecordBatch.from_arrays(found, schema=schema)


def is_whole(content: bytes, schema: pa.Schema = pa.schema([])) -> bool:
    """Whether every page of the file decodes, and its values fit ``schema``."""
    try:
        deque(decoded_file(content, schema), maxlen=0)
    except (pa.ArrowException, OSError):
        return False
    return True


def whole_rows(content: bytes, schema: pa.Schema) -> Iterable[pa.RecordBatch]:
    """The rows of :func:`decoded_file` if the file :func:`is_whole`, else none."""
    rows = decoded_file(content, schema)
    try:
        begin = list(islice(rows, 2))
        if len(begin) < 2:
            return begin
        deque(rows, maxlen=0)
    except (pa.ArrowException, OSError):
        return []
    return decoded_file(content, schema)


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of many small files in one batch, since small ones cost more to send than to fill."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def scan_keyed_files(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    keys: DataFrame | None = None,
    key_column: str = "key",
    layout: str = "files",
) -> DataFrame:
    """Rows of the per-key landed files under ``directory`` (see :func:`keyed_files`).

    Adds ``key_column`` and ``file_row`` (the row's position in its file, 0
    first). With ``keys``, a DataFrame with ``key_column``, only those keys' files
    are decoded. Columns whose type drifts from file to file are cast to
    ``schema``. Files that can't be read whole, or hold a value that doesn't fit,
    give no rows.

    A file is checked before its first row goes out. One of more than a few
    thousand rows is then decoded a second time, so a task holds its bytes and a
    few thousand rows, not the whole table.
    """
    columns = StructType([f for f in schema.fields if f.name not in (key_column, "file_row")])
    made = StructType([StructField(key_column, StringType()), StructField("file_row", LongType()), *columns.fields])
    files = keyed_files(spark, directory, key_column, layout)
    if keys is not None:
        files = files.join(keys.select(key_column), key_column, "left_semi")
    wanted = to_arrow_schema(columns)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch[key_column], batch["content"], strict=True):
                start = 0
                for rows in whole_rows(content.as_py(), wanted):
                    places = pa.array(range(start, start + len(rows)), pa.int64())
                    named = pa.array([key.as_py()] * len(rows), pa.string())
                    yield pa.RecordBatch.from_arrays([named, places, *rows.columns], names=made.names)
                    start += len(rows)

    return in_few_tasks(files.select(key_column, "content")).mapInArrow(lambda batches: gathered(decode(batches)), made)


def missing_keyed_files(
    spark: SparkSession, directory: str, keys: DataFrame, key_column: str = "key", layout: str = "files"
) -> DataFrame:
    """Distinct ``keys`` without a readable file, with a ``reason``: ``absent`` if none
    was landed, ``unreadable`` if one was but can't be read whole.

    A readable file is never missing, whatever it holds. Only requested keys'
    files are opened, each in the task it is dealt to. Spark's listing leaves out
    files without a single byte, so these count as absent."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [is_whole(content.as_py()) for content in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch[key_column], pa.array(whole, pa.bool_())], names=[key_column, "whole"])

    wanted = keys.select(key_column).where(F.col(key_column).isNotNull()).distinct()
    files = keyed_files(spark, directory, key_column, layout).join(wanted, key_column, "left_semi")
    checked = in_few_tasks(files.select(key_column, "content")).mapInArrow(check, f"{key_column} string, whole boolean")
    landed = checked.groupBy(key_column).agg(F.min("whole").alias("whole"))
    reason = F.when(F.col("whole").isNull(), "absent").otherwise("unreadable")
    return wanted.join(landed, key_column, "left").where(~F.coalesce("whole", F.lit(False))).select(key_column, reason.alias("reason"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


PUBLISHED = "_PUBLISHED"


def publish_table(df: DataFrame, root: str, name: str, keep_if_empty: bool = False) -> int:
    """Write ``df`` as the newest version of table ``name`` under ``root``.

    Returns the number of rows written. With ``keep_if_empty``, an empty
    result is not published and the previous version stays current.
    """
    return _publish(df, root, name, keep_if_empty)[1]


def _publish(df: DataFrame, root: str, name: str, keep_if_empty: bool = False) -> tuple[str, int]:
    """Folder and row count of the version that was written."""
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    counter = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version)
    rows = int(counter.get["rows"])
    fs, folder = _fs(spark, version)
    if rows == 0 and keep_if_empty:
        fs.delete(folder, True)
        return version, 0
    _, marker = _fs(spark, f"{version}/{PUBLISHED}")
    fs.create(marker).close()
    return version, rows


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Make a result available under ``name``: as a temporary view (staging
    and intermediate steps, nothing is stored) or as a published table
    version under ``root`` (marts). Returns a DataFrame reading it."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table needs a root folder")
        return spark.read.parquet(_publish(df, root, name)[0])
    raise ValueError(f"unknown kind {kind!r}")


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest published version of a table, if any."""
    table_dir = f"{root.rstrip('/')}/{name}"
    fs, path = _fs(spark, table_dir)
    if not fs.exists(path):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()), reverse=True)
    done = (n for n in names if n.startswith("v") and fs.exists(_fs(spark, f"{table_dir}/{n}/{PUBLISHED}")[1]))
    newest = next(done, None)
    return newest and f"{table_dir}/{newest}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of a table."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)
