"""Near duplicates by SimHash and a hierarchical index in Gray order.

Two fingerprints at most ``d`` bits apart, cut into ``d + 2`` blocks, agree on
at least two whole blocks. The upper nodes of the index are these masked bit
patterns: a fingerprint hangs under one node for each pair of blocks, and Spark
deals the nodes out to tasks. Below a node, fingerprints are sorted by Gray
rank, so that neighbours share many bits, and grouped level by level; each
inner node keeps the mask and the values of the bits that all its members
share. The search compares nodes with nodes and drops both groups as soon as
their shared bits alone differ in more than ``d`` places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.components import connected_components
from tryline.llm.staging import Staging, text_bytes

#: Members of an inner node.
FANOUT = 8
#: Fingerprints of a node that meet in one task; larger nodes are dealt out in
#: blocks of half as many, every two of which meet.
CELL = 1024
#: Shingles hashed at a time, so that a long text needs little memory.
CHUNK = 1 << 15
#: Pairs of nodes compared at a time.
PAIRS = 1 << 19


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, XXH64 (seed 42) of each run of ``shingle`` words. A bit is set if
    more than half the hashes have it. No words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at : at + CHUNK]], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _children(pairs: np.ndarray, first: np.ndarray, after: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of children of the given pairs of nodes, each unordered pair once."""
    wide = (after - first)[pairs]
    sizes = wide.prod(axis=1)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS, prepend=0))
    for part in np.split(np.arange(len(pairs)), cuts):
        if not len(part):
            continue
        owner = np.repeat(part, sizes[part])
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        made = first[pairs[owner]] + np.stack([place // wide[owner, 1], place % wide[owner, 1]], axis=1)
        yield made[made[:, 0] <= made[:, 1]]


def links_within(groups: np.ndarray, codes: np.ndarray, distance: int) -> np.ndarray:
    """Index pairs of codes of the same group that differ in 1 to ``distance``
    bits. ``groups`` is sorted, and so are the codes of a group, by Gray rank."""
    levels = [(groups, codes, np.full(len(codes), ~np.uint64(0)), None, None)]
    while len(group := levels[-1][0]) > len(np.unique(group)):
        _, ones, mask, _, _ = levels[-1]
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(begins, np.diff(begins, append=len(group)))
        first = np.flatnonzero(place % FANOUT == 0)
        every, some = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(ones, first)
        shared = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
        levels.append((group[first], every, shared, first, np.append(first[1:], len(group))))
    roots = np.arange(len(levels[-1][0]))
    found = []

    def descend(pairs: np.ndarray, level: int) -> None:
        if not level:
            found.append(pairs[pairs[:, 0] < pairs[:, 1]])
            return
        _, ones, mask, _, _ = levels[level - 1]
        for below in _children(pairs, *levels[level][3:]):
            a, b = below.T
            apart = np.bitwise_count((ones[a] ^ ones[b]) & mask[a] & mask[b])
            descend(below[apart <= distance], level - 1)

    descend(np.stack([roots, roots], axis=1), len(levels) - 1)
    return np.concatenate(found)


def _smallest_reachable(count: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest index it is linked to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        new = label.copy()
        for side in (0, 1):
            np.minimum.at(new, pairs[:, side], low)
            np.minimum.at(new, label[pairs[:, side]], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_nodes(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by node; a node that a batch cuts off waits for the rest."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            node = table["node"].to_numpy()
            last = int(np.searchsorted(node, node[-1]))
            rest = table.slice(last)
            if last:
                yield from links(table.slice(0, last))
        if rest is not None:
            yield from links(rest)

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        codes = table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        groups = np.cumsum(np.diff(table["node"].to_numpy(), prepend=0) != 0)
        order = np.lexsort([gray_rank(codes), groups])
        pairs = links_within(groups[order], codes[order], distance)
        label = _smallest_reachable(len(order), pairs)
        moved = np.flatnonzero(label != np.arange(len(order)))
        member = table["first_id"].take(pa.array(order[moved])).combine_chunks()
        linked = table["first_id"].take(pa.array(order[label[moved]])).combine_chunks()
        yield pa.RecordBatch.from_arrays([member, linked], ["a", "b"])

    return run


def _patterns(distance: int) -> list[int]:
    """Masks of all pairs of ``distance + 2`` blocks of the 64 bits."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(stage: Staging, prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between ids of ``prints`` (distinct ``fingerprint``,
    ``first_id``), enough of them to join all that differ in ``distance`` bits
    or fewer; within a node they form stars, never all pairs."""
    id_type = prints.schema["first_id"].dataType.simpleString()
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _patterns(distance)])
    hung = prints.select("fingerprint", "first_id", F.posexplode(masks).alias("place", "mask")).select(
        "fingerprint", "first_id", F.xxhash64("place", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("pattern")
    )
    half = CELL // 2
    large = stage.write(
        hung.groupBy("pattern").count().filter(F.col("count") > CELL).select("pattern", F.ceil(F.col("count") / half).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: i != F.col("own"))
    cells = F.transform(others, lambda i: F.xxhash64("pattern", F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
    dealt = (
        hung.join(large, "pattern", "left").withColumn("own", own)
        .withColumn("node", F.explode(F.when(F.col("blocks").isNull(), F.array("pattern")).otherwise(cells)))
        .select("node", "fingerprint", "first_id")
    )
    return dealt.repartition("node").sortWithinPartitions("node").mapInArrow(_link_nodes(distance), f"a {id_type}, b {id_type}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id that a chain of fingerprints at most
    ``distance`` bits apart leads to, the row's own included.

    NULL, empty and blank texts have fingerprint 0, which is linked like any
    other. Rows that repeat an id are linked like any other rows. A row
    without an id takes the component of its fingerprint. An empty table
    gives an empty result. Other columns are not read.
    """
    stage = Staging(docs.sparkSession, "simhash")
    found = stage.write(fingerprints(docs, id_col, text_col, shingle))
    prints = stage.write(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    named = prints.filter("first_id is not null")
    links = stage.write(near_links(stage, named, distance).distinct())
    components = stage.write(connected_components(stage, links))
    classes = stage.write(
        prints.join(components, F.col("first_id") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    )
    return found.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
