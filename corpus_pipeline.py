"""Cleans the documents of a folder and encodes what is left for training.

The stages read ``doc_id``, ``text`` and ``lang`` and pass all columns on, whatever
their names. An empty table stays empty. If ids are missing or repeated, a column
with row numbers joins them until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.llm import decontamination, exact_dedup, language_id, segmentation, simhash_dedup
from tryline.llm.staging import Staging
from tryline.sources.tables import read_table


#: Marks a column that tells the rows of a run apart, whatever its name; stored tables keep the mark.
MARK = {"tells_rows_apart": True}


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column in which every row has a value of its own.

    That is the id, unless it is missing or repeated anywhere. Then the rows are
    numbered in the order of their ids, rows without one first, and stored, so
    that they keep their numbers from stage to stage.
    """
    for field in docs.schema:
        if field.metadata == MARK:
            return docs, field.name
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs, "doc_id"
    name = "row_key"
    while name in docs.columns:
        name += "_"
    numbers = F.monotonically_increasing_id().alias(name, metadata=MARK)
    return Staging(docs.sparkSession, "rows").write(docs.orderBy("doc_id", F.xxhash64("text")).select("*", numbers)), name


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows in ``dropped``, whose keys are stored first, so
    that Spark knows their size and shuffles the texts only if they are many."""
    keys = Staging(docs.sparkSession, "dropped").write(dropped.select(key).distinct())
    return docs.join(keys, key, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told. Those without an id
    are judged too, but nothing is learned from them."""
    docs, key = keyed(docs)
    found = language_id.identify(docs, docs.filter(~language_id.is_held_out()), id_col=key)
    return _without(docs, key, found.filter(F.col("lang_pred") == language_id.UNDETERMINED))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, that with the largest id,
    whether ids are missing or repeated."""
    docs, key = keyed(docs)
    return _without(docs, key, exact_dedup.find_copies(docs, id_col=key).filter("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first row of each group of near duplicates, in the order of
    the ids; a row without an id comes before all others."""
    docs, key = keyed(docs)
    return _without(docs, key, simhash_dedup.near_duplicates(docs, id_col=key, shingle=4, distance=4).filter(F.col(key) != F.col("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops rows that repeat a benchmark item; others under the same id stay."""
    docs, key = keyed(docs)
    return _without(docs, key, decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), id_col=key))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every row, as piece ids, with the digest of
    the text read back from them. Rows that share an id each have their own."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sample_encodings(docs, model_file).select(
        "doc_id", "sample", "ids", "log_prob", "inclusion", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each reads what the one before stored."""
    stage, docs = Staging(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir))
    return docs
