"""Removal of passages that an earlier document has already.

A passage is any string of ``size`` bytes. Comparing all of them would shuffle
many times the text, so passages are named by content: each has a landmark,
the k-gram in it with the smallest hash, and equal passages have equal
landmarks. Neighbouring passages with the same landmark form a stretch. Only
stretches that share their landmark and enough beside it with another document
are looked at further. They are sent once, to where all of their landmark meet. Equal ones are merged there; where
several are left, a suffix array over what they may share (:mod:`tryline.llm.suffix_array`) brings equal passages
together. Whole texts that an earlier document has are set aside first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import Staging, text_bytes
from tryline.llm.suffix_array import suffix_array

#: Odd, so that nothing is lost when hashes are taken modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes searched for landmarks at a time.
CHUNK = 1 << 20
#: Bits that tell which surroundings of landmarks are shared: 16 MB, whatever the input's size.
SHARED_BITS = 27
#: Hashes around landmarks travel in groups that share these first bits, with the next 32 each, not a row each.
GROUP_BITS = 12
#: Hashes dealt out at a time, and a document's more.
MARKS = 1 << 20
#: Bytes compared at a time, unless a single landmark has more.
BLOCK = 1 << 20
#: Stretches looked through for equals before they are sent, and a document's more.
ROWS = 1 << 17


def passage_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, put together from powers of two."""
    whole, done = None, 0
    part, reach, factor = data.astype(np.uint64) + np.uint64(1), 1, int(MULTIPLIER)
    while True:
        if size & reach:
            if whole is None:
                whole = part
            else:
                kept = len(data) - done - reach + 1
                whole = whole[:kept] * np.uint64(factor) + part[done : done + kept]
            done += reach
        if done == size:
            return whole
        part = part[:-reach] * np.uint64(factor) + part[reach:]
        reach, factor = 2 * reach, factor * factor % 2**64


def stretches(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Landmark hash, first passage and number of passages of each stretch, and two
    hashes of the landmark with ``half`` of the bytes that a passage has beside it.

    Any passage reaches that far to one side of its landmark at least, so equal passages
    have such a hash in common. If a stretch reaches far enough to one side only, both
    hashes are of that side."""
    gram = size // 2
    width = size - gram + 1
    half = width // 2
    data = np.frombuffer(text, dtype=np.uint8)
    found = []
    for begin in range(0, len(data) - size + 1, CHUNK):
        hashes = passage_hashes(data[begin : begin + CHUNK + size - 1], gram)
        hashes ^= hashes >> np.uint64(32)
        hashes *= MULTIPLIER
        # The place in the low bits makes the first of equals the smallest.
        least = (hashes & ~np.uint64(0x1FFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        place = (least & np.uint64(0x1FFFFF)).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(place)]])
        starts = cuts[:-1]
        at = place[starts]
        # Two overlapping k-grams stand for all bytes from the first to the end of the second.
        before, after = at - half >= starts, at + half + gram < cuts[1:] + size
        firsts = np.stack([np.where(before, at - half, at), np.where(after, at, at - half)])
        sides = hashes[firsts] * MULTIPLIER ^ hashes[firsts + half]
        found.append((hashes[at].view(np.int64), begin + starts, cuts[1:] - starts, sides.T))
    if not found:
        return (*(np.zeros(0, dtype=np.int64),) * 3, np.zeros((0, 2), dtype=np.uint64))
    return found[0] if len(found) == 1 else tuple(np.concatenate(column) for column in zip(*found, strict=True))


def settled_early(rows: pa.Table) -> pa.RecordBatch:
    """Stretches to send. One that equals a stretch of a smaller id among them is repeated
    as a whole: it goes without its content, and not to its landmark's other stretches,
    so that very common passages don't pile up in one place."""
    rows = rows.combine_chunks()
    codes = rows["content"].combine_chunks().dictionary_encode()
    kind, ids = codes.indices.to_numpy(), rows["id"].to_numpy()
    least = np.full(len(codes.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, ids)
    later = ids > least[kind]
    marks = np.where(later, (ids ^ rows["begin"].to_numpy()).astype(np.int32), rows["mark"].to_numpy())
    content = pc.if_else(pa.array(later), pa.scalar(None, pa.binary()), rows["content"].combine_chunks())
    return pa.RecordBatch.from_arrays([pa.array(marks), *(rows[c].combine_chunks() for c in ("id", "begin", "end")), content], rows.column_names)


def _surroundings(size: int):
    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        """The first bits of hashes by their group; two of a kind tell as much as many.
        If different hashes agree in them, both are only looked at further in vain."""
        marks, counts = np.unique(np.concatenate(held), return_counts=True)
        marks = np.repeat(marks, np.minimum(counts, 2))
        group = marks >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(group, prepend=~group[:1]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(marks)), pa.int32()), pa.array(marks.astype(np.uint32).view(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(group[cuts].astype(np.int32)), lists], ["group", "marks"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, marks = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(np.unique(stretches(text.as_py(), size)[3] >> np.uint64(32 - GROUP_BITS)))
                marks += len(held[-1])
                if marks >= MARKS:
                    yield dealt(held)
                    held, marks = [], 0
        if marks:
            yield dealt(held)

    return found


def _shared_stretches(size: int, bitmap):
    """Stretches whose landmark has the bit of either side set, with their place and content."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = bitmap.value
        held, rows = [], 0
        for batch in batches:
            for row, scalar in enumerate(batch["text"]):
                text = scalar.as_py()
                marks, starts, counts, sides = stretches(text, size)
                bit = sides >> np.uint64(64 - SHARED_BITS)
                hit = np.flatnonzero((shared[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).any(axis=1))
                begins, ends = starts[hit], starts[hit] + counts[hit] + size - 1
                content = [text[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                held.append(pa.RecordBatch.from_pydict({
                    # Half a landmark's hash is enough to bring its stretches together.
                    "mark": pa.array((marks[hit] >> 32).astype(np.int32)), "id": pa.repeat(batch["id"][row], len(hit)),
                    "begin": pa.array(begins.astype(np.int32)), "end": pa.array(ends.astype(np.int32)), "content": pa.array(content, pa.binary()),
                }))
                rows += len(hit)
                if rows >= ROWS:
                    yield settled_early(pa.Table.from_batches(held))
                    held, rows = [], 0
        if rows:
            yield settled_early(pa.Table.from_batches(held))

    return found


def shared_runs(joined: bytes, source: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and last place of each run of neighbouring passages that more than
    one content may have; ``starts`` are the places where passages begin."""
    hashes = passage_hashes(np.frombuffer(joined, dtype=np.uint8), size)[starts]
    order = np.argsort(hashes, kind="stable")  # keeps the contents of equals in order
    cuts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    ends = np.append(cuts[1:], len(order))
    of = source[starts[order]]
    several = np.repeat(of[cuts] != of[ends - 1], ends - cuts)
    places = np.sort(starts[order[several]])
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(source[places]) > 0))
    firsts, lasts = np.append(places[:1], places[breaks + 1]), np.append(places[breaks], places[-1:])
    return zip(firsts.tolist(), lasts.tolist(), strict=True)


def first_owners(contents: list[bytes], owners: np.ndarray, size: int) -> np.ndarray:
    """For all passages of all contents in order, the smallest owner of a content that has each.

    Hashes first tell which passages can be shared at all. Around a common
    passage the surroundings differ, so what is left is mostly the same few
    pieces; the suffix array compares each piece once."""
    joined = b"".join(contents)
    sizes = np.array([len(c) for c in contents])
    source = np.repeat(np.arange(len(contents)), sizes)
    ends = np.cumsum(sizes)
    found = owners[source]
    starts = np.flatnonzero(np.arange(len(joined)) <= (ends - size)[source])
    pieces: dict[bytes, list[int]] = {}
    for first, last in shared_runs(joined, source, starts, size):
        pieces.setdefault(joined[first : last + size], []).append(first)
    least = [int(found[places].min()) for places in pieces.values()]
    for places, firsts in zip(pieces.values(), compared(list(pieces), least, size), strict=True):
        for place in places:
            found[place : place + len(firsts)] = firsts
    return found[starts]


def compared(pieces: list[bytes], owners: list[int], size: int) -> list[list[int]]:
    """For each piece, the smallest owner of each of its passages, by a suffix array over all pieces."""
    joined = b"".join(pieces)
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    source = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]).tolist()
    last = (ends - size).tolist()
    found = [0] * len(joined)
    run: list[int] = []
    before = None

    def settle() -> None:
        least = min(owners[source[at]] for at in run)
        for at in run:
            found[at] = least

    for at in suffix_array(joined):
        if at <= last[source[at]]:
            passage = joined[at : at + size]
            if passage != before and run:
                settle()
                run = []
            before = passage
            run.append(at)
    if run:
        settle()
    return [found[end - len(p) : end - size + 1] for end, p in zip(ends.tolist(), pieces, strict=True)]


def _repeats(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by landmark; landmarks are gathered into blocks."""
        block: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(held.nbytes for held in block) >= BLOCK:
                others = np.flatnonzero(batch["mark"].to_numpy() != block[-1]["mark"][-1].as_py())
                if len(others):
                    yield settled([*block, batch.slice(0, others[0])])
                    block, batch = [], batch.slice(others[0])
            if batch.num_rows:
                block.append(batch)
        if block:
            yield settled(block)

    def settled(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(block)
        whole = rows.filter(pc.is_null(rows["content"]))
        rows = rows.filter(pc.is_valid(rows["content"])).combine_chunks()
        columns = [whole[c].to_numpy() for c in ("id", "begin", "end")]
        if len(rows):
            columns = [np.concatenate(pair) for pair in zip(columns, repeats(rows), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["id", "begin", "end"])

    def repeats(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, begin and end of what the stretches repeat from smaller ids."""
        codes = rows["content"].combine_chunks().dictionary_encode()
        kind, ids = codes.indices.to_numpy(), rows["id"].to_numpy()
        contents = codes.dictionary.to_pylist()
        least = np.full(len(contents), np.iinfo(np.int64).max)
        np.minimum.at(least, kind, ids)
        owners = first_owners(contents, least, size)
        counts = np.array([len(c) - size + 1 for c in contents])
        source = np.repeat(np.arange(len(contents)), counts)
        # Neighbouring passages of one content with one owner make a span.
        cuts = np.flatnonzero((np.diff(source, prepend=-1) != 0) | (np.diff(owners, prepend=0) != 0))
        at, n = cuts - (np.cumsum(counts) - counts)[source[cuts]], np.diff(cuts, append=len(owners))
        # Each stretch has the spans of its content.
        first = np.searchsorted(source[cuts], np.arange(len(contents) + 1))
        spans = np.diff(first)[kind]
        row = np.repeat(np.arange(len(kind)), spans)
        span = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans) + first[kind][row]
        later = owners[cuts][span] < ids[row]
        row, span = row[later], span[later]
        begins = rows["begin"].to_numpy()[row] + at[span]
        return ids[row], begins, begins + n[span] + size - 1

    return run


def later_copies(source: DataFrame, size: int) -> DataFrame:
    """Texts with a passage that equal the whole text of a smaller id."""
    texts = source.filter(F.length("text") >= size).select(
        "id", F.xxhash64("text").alias("hash"), F.length("text").cast("long").alias("bytes"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first"))
    return texts.join(firsts, "digest").filter("first < id").select("id", "hash", "bytes").distinct()


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``id_col`` and ``spans`` (``begin`` and ``end`` in bytes, possibly
    overlapping) of every document that repeats passages of ``size`` bytes from
    a document with a smaller id (a whole number).

    Texts are compared as UTF-8 bytes; passages never cross documents. NULL
    and texts shorter than ``size`` have no passages. Rows that repeat an id
    count as one document. Rows without an id are left alone. An empty table
    gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    stage = Staging(spark, "passages")
    source = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")).filter("id is not null")
    copies = stage.write(later_copies(source, size))
    source = source.join(
        copies.select(F.col("id").alias("copy"), "hash"), (F.col("id") == F.col("copy")) & (F.xxhash64("text") == F.col("hash")), "left_anti"
    )
    # Rows that repeat an id may count twice here; they are told apart by their owners below.
    surroundings = source.select("text").mapInArrow(_surroundings(size), "group int, marks array<int>").repartition("group")
    shared = stage.write(
        surroundings.select("group", F.explode("marks").alias("mark")).groupBy("group", "mark").count().filter("count > 1").select("group", "mark")
    )
    left = SHARED_BITS - GROUP_BITS
    bit = F.shiftleft("group", left).bitwiseOR(F.shiftrightunsigned("mark", 32 - left))
    words = shared.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (SHARED_BITS - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    sent = spark.sparkContext.broadcast(bitmap)

    found = source.mapInArrow(_shared_stretches(size, sent), "mark int, id long, begin int, end int, content binary")
    repeated = found.repartition("mark").sortWithinPartitions("mark").mapInArrow(_repeats(size), "id long, begin int, end int").select(
        "id", F.struct(F.col("begin").cast("long").alias("begin"), F.col("end").cast("long").alias("end")).alias("span")
    )
    whole = copies.select("id", F.struct(F.lit(0).cast("long").alias("begin"), F.col("bytes").alias("end")).alias("span"))
    # As many spans as the document is long, at most.
    return stage.write(repeated.unionAll(whole).groupBy("id").agg(F.collect_list("span").alias("spans"))).withColumnRenamed("id", id_col)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    found: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if found and begin <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((begin, end))
    return found


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given :func:`merged` spans."""
    ends = [0, *(end for _, end in spans)]
    begins = [*(begin for begin, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, begins, strict=True))
