"""Intermediate tables of multi-step operators.

A step that later steps read more than once is written as Parquet under the
folder the cluster names in ``spark.checkpoint.dir`` (else under the
warehouse, which executors share too). Reading it back cuts the lineage,
survives lost executors and gives the planner true sizes, so that it
broadcasts only what has turned out small and can split skewed join keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.session import checkpoint_dir, warehouse_dir


class Staging:
    """A folder of its own for the steps of one operator run."""

    def __init__(self, spark: SparkSession, name: str):
        root = checkpoint_dir(spark) or warehouse_dir(spark)
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._paths: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and return a DataFrame that reads the stored rows."""
        path = f"{self.folder}/step-{len(self._paths) + 1}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a step that :meth:`write` stored and nothing reads any more."""
        made = next(path for df, path in self._paths if df is stored)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(text_col: str) -> Column:
    """A text column as UTF-8 bytes, NULL read as the empty text."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def decoded(column: pa.Array) -> list[str]:
    """Texts of a binary Arrow column; broken UTF-8 becomes U+FFFD."""
    return [b.decode("utf-8", "replace") for b in column.to_pylist()]


def portions(batches: Iterator[pa.RecordBatch], column: str, together: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts fill about ``together`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            reached = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, reached + together, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
