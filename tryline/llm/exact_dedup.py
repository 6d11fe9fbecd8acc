"""Exact duplicates by progressive refinement.

Equal texts are equally long, start alike and hash alike. Three passes test
these in turn, each only on the rows that the pass before left in a group of
two or more: byte length, hash of the opening, SHA-256 of the whole text.
What survives a pass is handed to the next scan as a bitmap of fixed size, so
no text is ever shuffled. Rows that slip through because two keys share a bit
are told apart by the next, finer key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import Staging

#: 64-bit words of a bitmap: 2**20 bits, 128 KB whatever the input's size.
BITMAP_WORDS = 1 << 14


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    place = F.pmod(F.xxhash64(key), F.lit(BITMAP_WORDS * 64))
    return F.floor(place / 64).cast("int"), (place % 64).cast("int")


def _repeated_keys(stage: Staging, keys: DataFrame) -> Column:
    """Bitmap of the values of ``key`` that two or more rows have."""
    word, bit = _word_and_bit(F.col("key"))
    marked = keys.groupBy("key").count().filter("count > 1").select(
        word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits")
    )
    blank = stage.spark.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = blank.unionAll(marked).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bitmap"))
    return stage.write(bitmap).scalar()


def _is_in(bitmap: Column, key: Column) -> Column:
    word, bit = _word_and_bit(key)
    return F.call_function("getbit", bitmap[word], bit) == 1


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", opening_chars: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id`` (the largest id
    among equal texts), ``group_size`` and ``kept``.

    NULL counts as the empty text; texts are compared unchanged. Rows that
    repeat both id and text share one verdict, and each counts towards
    ``group_size``. A row without an id stands alone and is kept. An empty
    table gives an empty result. Other columns are not read, so their names
    do not matter.
    """
    stage = Staging(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length = F.octet_length("text").cast("long")
    opening = F.xxhash64(length, F.left(F.col("text"), F.lit(opening_chars)))

    length_shared = _is_in(_repeated_keys(stage, texts.select(length.alias("key"))), length)
    opening_shared = _is_in(_repeated_keys(stage, texts.filter(length_shared).select(opening.alias("key"))), opening)

    hashed = texts.select("id", F.when(opening_shared & F.col("id").isNotNull(), F.sha2("text", 256)).alias("digest"))
    suspects = stage.write(hashed.filter("digest is not null"))
    groups = stage.write(
        suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    )
    copies = stage.write(suspects.join(groups, "digest").distinct())
    return hashed.join(copies, ["id", "digest"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
