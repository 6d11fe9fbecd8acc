"""Ranked lexical search over whole corpora, exact, through ball trees.

A document is a sparse vector of term weights times damped term counts, a query
a vector of its own term counts, and the score their inner product in integers:

    w = floor(1000 ln((2N + 2) / (2 df + 1)))           weight of a term
    m = 25 + (75 n N) div L                             length of a document
    score = sum of w * ((10^9 tf) div (1000 tf + 8 m))  over the query's terms

N documents have a term, L terms in all; n terms are in one document.

Each task builds ball trees over its documents, a few thousand at a time. No
document in a ball scores above ``query . centre + |query| * radius``, rounded up,
so the search opens balls best first and stops at one that can't reach the tasks's
k-th best score. Leaves are scored exactly. Of equal vectors only the k smallest ids
can ever be among the best, so copies cost one entry.

Queries are taken in blocks of a bounded number of terms. Each block reads the
documents once; only terms of the block's queries are kept of them.

Odd input: NULL texts have no terms, and neither documents nor queries without
terms give rows. Whole copies of a query count once; queries that share an id
but not the text are ranked apart. Repeated documents each take a rank. NULL
document ids come last among equal scores. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tryline.llm.staging import Staging, text_bytes

#: Terms that the queries of one block may hold together, unless a single query has more.
BLOCK_TERMS = 1 << 20
#: Documents in one tree, and at most in one leaf.
TREE, LEAF = 4096, 64
#: Far above the relative rounding error of any sum made here.
SLACK = 1e-9
#: Stands for a missing document id: sorts behind all others.
NO_ID = np.iinfo(np.int64).max

#: Letters and digits stay, A to Z in lower case; other ASCII characters part the terms.
TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, repeats included."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Rows:
    """Sparse rows: ids, where each row starts and ends, its terms and values."""

    ids: list
    ends: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        begins, sizes = self.ends[rows], np.diff(self.ends)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])
        return Rows([self.ids[i] for i in rows.tolist()], ends, self.terms[places], self.values[places])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.terms], self.ends[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        made, here = np.zeros(width), slice(self.ends[row], self.ends[row + 1])
        made[self.terms[here]] = self.values[here]
        return made


class Queries:
    """Term counts of a block of queries, over the terms they use."""

    def __init__(self, counts: list[Counter]):
        self.numbers = {term: i for i, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
        self.rows = Rows(
            list(range(len(counts))),
            np.concatenate([[0], np.cumsum([len(c) for c in counts])]),
            np.array([self.numbers[t] for c in counts for t in c], dtype=np.int64),
            np.array([n for c in counts for n in c.values()], dtype=np.int64),
        )
        self.lengths = np.sqrt(np.add.reduceat(self.rows.values.astype(float) ** 2, self.rows.ends[:-1]))

    def __len__(self) -> int:
        return len(self.rows.ids)


@dataclass
class Ball:
    """Most that each query can score inside, and what lies inside."""

    bounds: np.ndarray
    inside: Rows | tuple[Ball, Ball]


def grow(rows: Rows, queries: Queries, leaf: int = LEAF) -> Ball:
    """Ball tree over ``rows``, halved between two far-off members."""
    width, squares = len(queries.numbers), np.add.reduceat(rows.values.astype(float) ** 2, rows.ends[:-1])
    centre = np.bincount(rows.terms, weights=rows.values, minlength=width) / len(rows.ids)
    length = centre @ centre
    apart = squares - 2 * rows.dot(centre) + length
    radius = math.sqrt(max(0.0, apart.max()) + SLACK * (squares.max() + length))
    bounds = (queries.rows.dot(centre) + queries.lengths * radius) * (1 + SLACK)
    if len(rows.ids) <= leaf:
        return Ball(bounds, rows)
    first = rows.dense(int(apart.argmax()), width)
    second = rows.dense(int((squares - 2 * rows.dot(first)).argmax()), width)
    order = np.argsort(rows.dot(second - first), kind="stable")
    halves = order[: len(order) // 2], order[len(order) // 2 :]
    return Ball(bounds, tuple(grow(rows.take(half), queries, leaf) for half in halves))


@dataclass
class Best:
    """The k best (score, -id) of each query so far, the worst of them first."""

    queries: Queries
    k: int
    found: list[list[tuple[int, int]]] = field(init=False)

    def __post_init__(self):
        self.found = [[] for _ in range(len(self.queries))]
        self.counts = np.zeros(len(self.queries.numbers), dtype=np.int64)

    def search(self, root: Ball) -> None:
        for query, best in enumerate(self.found):
            here = slice(self.queries.rows.ends[query], self.queries.rows.ends[query + 1])
            self.counts[self.queries.rows.terms[here]] = self.queries.rows.values[here]
            waiting, ties = [(-root.bounds[query], 0, root)], 1
            while waiting:
                bound, _, ball = heappop(waiting)
                if len(best) == self.k and -bound < best[0][0]:
                    break
                if isinstance(ball.inside, Rows):
                    self.score(ball.inside, best)
                    continue
                for half in ball.inside:
                    heappush(waiting, (-half.bounds[query], ties, half))
                    ties += 1
            self.counts[self.queries.rows.terms[here]] = 0

    def score(self, rows: Rows, best: list[tuple[int, int]]) -> None:
        scores = rows.dot(self.counts)
        for row in np.flatnonzero(scores >= (best[0][0] if len(best) == self.k else 1)).tolist():
            for doc_id in rows.ids[row]:
                entry = (int(scores[row]), -doc_id)
                if len(best) < self.k:
                    heappush(best, entry)
                elif entry > best[0]:
                    heapreplace(best, entry)


def distinct_vectors(ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, k: int) -> Rows:
    """Each vector once, with the ``k`` smallest ids that have it."""
    order = np.lexsort((terms, np.repeat(np.arange(len(ids)), np.diff(ends))))
    terms, values = terms[order], values[order]
    same: dict[bytes, list[int]] = {}
    for row in np.argsort(ids, kind="stable").tolist():
        here = slice(ends[row], ends[row + 1])
        same.setdefault(terms[here].tobytes() + values[here].tobytes(), []).append(row)
    kept = np.array([rows[0] for rows in same.values()])
    made = Rows(ids.tolist(), ends, terms, values).take(kept)
    made.ids = [ids[rows[:k]].tolist() for rows in same.values()]
    return made


def count_terms(docs: DataFrame, numbers, id_col: str, text_col: str) -> DataFrame:
    """Per document with any term: id, number of terms ``n``, and the ``terms`` among
    ``numbers`` with their ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                terms += map(known.__getitem__, found)
                counts += found.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(column, pa.int32())) for column in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def best_of_tasks(counted: DataFrame, queries, item_ids: list, id_type, k: int) -> DataFrame:
    """The ``k`` best documents of each query in every task."""
    total = counted.agg(F.count(F.lit(1)).alias("N"), F.sum("n").alias("L")).first()
    holding = dict(counted.select(F.explode("terms")).groupBy("col").count().collect())
    documents, all_terms = total.N, total.L
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(queries.value.numbers))],
        dtype=np.int64,
    )
    arrow_id = to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.value, k)
        for batch in batches:
            for start in range(0, len(batch), TREE):
                part = batch.slice(start, TREE)
                ends = part["terms"].offsets.to_numpy().astype(np.int64)
                terms = part["terms"].flatten().to_numpy().astype(np.int64)
                tf = part["counts"].flatten().to_numpy().astype(np.int64)
                m = 25 + 75 * part["n"].to_numpy() * documents // all_terms
                values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, np.diff(ends))))
                ids = part["doc_id"].fill_null(NO_ID).to_numpy()
                best.search(grow(distinct_vectors(ids, ends - ends[0], terms, values, k), queries.value))
        found = [(q, -minus, score) for q, entries in enumerate(best.found) for score, minus in entries]
        query, doc_id, score = (list(column) for column in zip(*found, strict=True)) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(query, pa.int64()), pa.array([item_ids[q] for q in query], arrow_id),
                pa.array([None if d == NO_ID else d for d in doc_id], pa.int64()), pa.array(score, pa.int64()),
            ],
            names=["query", "item_id", "doc_id", "score"],
        )

    held = counted.where(F.size("terms") > 0)
    return held.mapInArrow(run, f"query long, item_id {id_type.simpleString()}, doc_id long, score long")


def query_blocks(items: DataFrame, item_col: str, text_col: str, most: int = BLOCK_TERMS) -> Iterator[tuple[list, Queries]]:
    """Distinct queries with any term, a bounded number of terms at a time."""
    ids, counts, held = [], [], 0
    for item_id, text in items.select(item_col, text_bytes(text_col)).distinct().toLocalIterator():
        found = Counter(terms_of(bytes(text)))
        if ids and held + len(found) > most:
            yield ids, Queries(counts)
            ids, counts, held = [], [], 0
        if found:
            ids.append(item_id)
            counts.append(found)
            held += len(found)
    if ids:
        yield ids, Queries(counts)


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``item_id``, ``rank`` (1 is the best), ``doc_id`` and ``score`` of the ``k`` best
    documents of each query with a score above 0; equal scores go by id."""
    spark = docs.sparkSession
    staging, id_type = Staging(spark, "ranked-search"), items.schema[item_col].dataType
    found = []
    for block, (item_ids, queries) in enumerate(query_blocks(items, item_col, item_text_col, block_terms)):
        numbers, shared = (spark.sparkContext.broadcast(x) for x in (queries.numbers, queries))
        counted = staging.write(count_terms(docs, numbers, id_col, text_col))
        found.append(staging.write(best_of_tasks(counted, shared, item_ids, id_type, k).withColumn("block", F.lit(block))))
        staging.drop(counted)
        numbers.unpersist()
        shared.unpersist()
    if not found:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    # Tasks' lists meet in groups first, so that no query's lists all go to one task.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    merged = reduce(DataFrame.unionByName, found).withColumn("group", F.spark_partition_id() % 256)
    for keys in (["block", "query", "group"], ["block", "query"]):
        merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return merged.select("item_id", "rank", "doc_id", "score")
