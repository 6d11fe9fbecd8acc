"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.llm import (
    byte_pair_merges, chat_format, decontamination, exact_dedup, language_id, ranked_search, segmentation, simhash_dedup, tokenizers,
    whitening,
)
from tryline.llm import repeated_passages as passages
from tryline.llm import token_files as packed
from tryline.llm.staging import Staging, text_bytes
from tryline.llm.token_counts import context_limits, length_histogram
from tryline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that holds the public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of exact deduplication and text digest of every document."""
    docs = read_table(spark, sf_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_dedup.find_copies(docs).join(digests, "doc_id")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = language_id.is_held_out()
    found = language_id.identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded into packed id files, then read back from them."""
    path = tokenizer_file("word_bpe_49k.json")
    folder = Staging(spark, "packed-ids").folder
    files = packed.write_token_files(
        read_table(spark, sf_dir, "documents"), folder, lambda: tokenizers.word_encoder(path), vocabulary=49_408, end_id=2
    )
    return packed.read_token_files(files)


def merged_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = byte_pair_merges.encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding along the four widest principal components."""
    found = whitening.whiten(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")

    def count(texts: list[str]) -> list[int]:
        encode = tokenizers.byte_pairs(path).encode_ordinary
        return [len(encode(text)) for text in texts]

    return context_limits(length_histogram(read_table(spark, sf_dir, "documents"), count))


def segmentation_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with the digest of the text they decode to."""
    path = tokenizer_file("piece_bpe_32k.model")
    samples = segmentation.sample_encodings(read_table(spark, sf_dir, "documents"), path)
    return samples.select(
        "doc_id", "sample", F.size("ids").alias("n_tokens"), "ids", "log_prob", "inclusion", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    return decontamination.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")

    def count(texts: list[str]) -> list[int]:
        encode = tokenizers.byte_pairs(path).encode_ordinary
        return [len(encode(text)) for text in texts]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows come in order, so a conversation of any length is digested as it passes."""
        last, totals = None, None

        def finished() -> dict:
            return {"conv_id": last, "n_turns": totals[0], "turns_sha256": totals[1].hexdigest(), "loss_chars": totals[2],
                    "loss_sha256": totals[3].hexdigest(), "formatted_chars": totals[4]}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if totals is None or row["conv_id"] != last:
                    if totals is not None:
                        done.append(finished())
                    last, totals = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in chat_format.turns_of(text)[row["repeated"] :]:
                    totals[0] += 1
                    totals[1].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    learned = chat_format.unescape(text[span["begin"] : span["end"]])
                    totals[2] += len(learned)
                    totals[3].update(learned.encode())
                totals[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if totals is not None:
            yield pa.RecordBatch.from_pylist([finished()])

    windows = chat_format.format_windows(turns, count)
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = read_table(spark, sf_dir, "documents")
    spans = passages.repeated_spans(docs).withColumnRenamed("doc_id", "of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[c] for c in ("doc_id", "text", "spans")), strict=True):
                removed = passages.merged([(s["begin"], s["end"]) for s in found.as_py() or []])
                whole = text.as_py()
                kept = passages.cut(whole, removed)
                rows.append((doc_id.as_py(), len(whole), len(whole) - len(kept), len(removed), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select("doc_id", text_bytes("text").alias("text")).join(spans, F.col("doc_id") == F.col("of"), "left").drop("of")
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
