"""Token totals for every context limit, from one histogram.

Documents are counted by their encoded length. Sums over the lengths above a
limit then tell how many documents it cuts and how many tokens are left,
without going back to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.staging import Staging, decoded, text_bytes

#: Neighbouring lengths summed together before the sums run over all of them.
BAND = 1024


def length_histogram(docs: DataFrame, count_tokens: Callable[[list[str]], list[int]], text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``documents``: how many texts have each length. NULL
    counts as the empty text, and repeated rows count each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, counts = np.unique(np.array(count_tokens(decoded(batch["text"])), dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts, pa.int64())], ["n_tokens", "documents"])

    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(run, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit:

    ``documents`` of just this length, ``longer`` (documents that the limit
    cuts), ``share_within`` (documents that fit, from 0 to 1), ``tokens_within``
    (tokens of those that fit) and ``tokens_kept`` (tokens left when longer
    documents are cut at the limit). An empty histogram gives no rows.
    """
    stage = Staging(histogram.sparkSession, "token-counts")
    counted = stage.write(histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND)))
    tokens = F.col("documents") * F.col("n_tokens")
    bands = counted.groupBy("band").agg(F.sum("documents").alias("band_documents"), F.sum(tokens).alias("band_tokens"))
    # A row for each band that occurs: a longest document of a billion tokens would make a million.
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = stage.write(bands.select(
        "band",
        F.coalesce(F.sum("band_documents").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("band_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("band_documents").over(every).alias("all_documents"),
        F.sum("band_tokens").over(every).alias("all_tokens"),
    ))
    longer_here = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("documents_above") + F.coalesce(F.sum("documents").over(longer_here), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer_here), F.lit(0))
    return (
        counted.join(sums, "band").withColumn("longer", longer).withColumn("tokens_within", F.col("all_tokens") - tokens_longer)
        .select(
            "n_tokens", "documents", "longer", (1 - F.col("longer") / F.col("all_documents")).alias("share_within"),
            "tokens_within", (F.col("tokens_within") + F.col("longer") * F.col("n_tokens")).alias("tokens_kept"),
        )
    )


def at_limit(limits: DataFrame, limit: int) -> dict[str, int]:
    """Totals for any ``limit``, also one that no document's length equals."""
    below = limits.filter(F.col("n_tokens") <= limit).agg(F.sum("documents").alias("n"), F.max("tokens_within").alias("tokens")).first()
    longer = limits.filter(F.col("n_tokens") > limit).agg(F.sum("documents").alias("n")).first().n or 0
    return {"within": below.n or 0, "longer": longer, "tokens_kept": (below.tokens or 0) + longer * limit}


def quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents keep within."""
    return limits.filter(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]
