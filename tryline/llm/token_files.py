"""Token ids in bit-packed files.

Each id takes the fewest bits that the vocabulary allows. A file holds, all
little-endian:

    blocks   of BLOCK ids, each packed from a byte boundary on
    index    document ids, then where each document's ids end (both int64)
    offsets  of the blocks in the file (int64)
    trailer  documents, ids, blocks, bits per id (int64), then MAGIC

so any document is read by unpacking only the blocks it lies in. Tasks write
the files of their partition to shared storage through Arrow's file systems,
under names of their own; a file belongs to the set only if its task succeeds
and reports it, so retried and speculative tasks do no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.llm.staging import Staging, decoded, text_bytes

MAGIC = b"IDBLOCKS"
TRAILER = struct.Struct("<4q8s")
BLOCK = 1 << 16
#: Documents encoded together.
TOGETHER = 1024


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after another."""
    whole = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return whole[:, : bits // 8].tobytes()
    each = np.unpackbits(whole, axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    if bits % 8 == 0:
        whole = np.zeros((count, 4), dtype=np.uint8)
        whole[:, : bits // 8] = np.frombuffer(packed, np.uint8).reshape(count, bits // 8)
        return whole.view("<u4").ravel()
    each = np.zeros((count, 32), dtype=np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class IdFileWriter:
    """Writes documents one after another; holds one block of ids in memory."""

    def __init__(self, out, vocabulary: int):
        self.out, self.bits = out, max(1, (vocabulary - 1).bit_length())
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = 0
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.offsets: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"document {doc_id} has an id outside the vocabulary")
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.ids)
        if self.held >= BLOCK:
            self._write_blocks(BLOCK)

    def _write_blocks(self, least: int) -> None:
        ids = np.concatenate([np.zeros(0, dtype=np.uint32), *self.waiting])
        done = 0
        while len(ids) - done >= least and done < len(ids):
            self.offsets.append(self.out.tell())
            self.out.write(pack(ids[done : done + BLOCK], self.bits))
            done = min(done + BLOCK, len(ids))
        self.waiting, self.held = [ids[done:]], len(ids) - done

    def close(self) -> None:
        self._write_blocks(1)
        for column in (self.doc_ids, self.ends, self.offsets):
            self.out.write(np.array(column, dtype="<i8").tobytes())
        self.out.write(TRAILER.pack(len(self.doc_ids), self.ids, len(self.offsets), self.bits, MAGIC))
        self.out.close()


class IdFile:
    """Random access to the documents of a file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        docs, self.ids, blocks, self.bits, magic = TRAILER.unpack(source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        tail = 8 * (2 * docs + blocks)
        self.data_end = size - TRAILER.size - tail
        index = np.frombuffer(source.read_at(tail, self.data_end), dtype="<i8")
        self.doc_ids, self.ends, self.offsets = np.split(index, [docs, 2 * docs])

    def read(self, first: int, after: int) -> np.ndarray:
        """Ids number ``first`` up to ``after``."""
        if after <= first:
            return np.zeros(0, dtype=np.uint32)
        begin, end = first // BLOCK, -(-after // BLOCK)
        stops = np.append(self.offsets, self.data_end)
        packed = self.source.read_at(int(stops[end] - stops[begin]), int(stops[begin]))
        cuts = stops[begin : end + 1] - stops[begin]
        found = [
            unpack(packed[cuts[i] : cuts[i + 1]], self.bits, min(BLOCK, self.ids - (begin + i) * BLOCK)) for i in range(end - begin)
        ]
        return np.concatenate(found)[first - begin * BLOCK : after - begin * BLOCK]

    def document(self, doc_id: int) -> np.ndarray:
        """Ids of one document; documents lie in ascending order."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.read(int(self.ends[at - 1]) if at else 0, int(self.ends[at]))

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Id, start and token ids of each document, unpacking block by block."""
        begin = at = 0
        while at < len(self.doc_ids):
            after = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK, side="right")))
            ids = self.read(begin, int(self.ends[after - 1]))
            start = begin
            for i in range(at, after):
                end = int(self.ends[i])
                yield int(self.doc_ids[i]), start, ids[start - begin : end - begin]
                start = end
            at, begin = after, start


def write_token_files(
    docs: DataFrame, folder: str, encoder: Callable[[], Callable[[list[str]], list[np.ndarray]]], vocabulary: int, end_id: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids to files
    under ``folder`` in ascending order of ``id_col`` (a whole number).

    ``encoder()`` gives, in each worker, the function from texts to ids.
    Returns the list of files: ``file``, ``first_id``, ``documents``, ``ids``
    and ``start``, the number of ids in the files before it. NULL counts as
    the empty text. Rows that repeat an id are all written, in any order.
    Rows without an id cannot be addressed, and fail the job. An empty table
    gives no files. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(), None
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                if writer is None:
                    system, path = fs.FileSystem.from_uri(folder)
                    system.create_dir(path, recursive=True)
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = IdFileWriter(system.open_output_stream(f"{path}/{name}"), vocabulary)
                for doc_id, ids in zip(part["id"].to_pylist(), encode(decoded(part["text"])), strict=True):
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            row = {"file": f"{folder}/{name}", "first_id": writer.doc_ids[0], "documents": len(writer.doc_ids), "ids": writer.ids}
            yield pa.RecordBatch.from_pylist([row])

    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit(f"a row has no {id_col}")).cast("long")).alias("id"),
        text_bytes(text_col).alias("text"),
    )
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    stage = Staging(docs.sparkSession, "token-files")
    files = stage.write(ordered.mapInArrow(run, "file string, first_id long, documents long, ids long"))
    # One row a file, so this window over all of them stays small.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document
    in the listed files (see :func:`write_token_files`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = fs.FileSystem.from_uri(row["file"])
            with system.open_input_file(path) as source:
                rows = [
                    (doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in IdFile(source).documents()
                ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    spread = files.repartition(max(1, files.count()), "file")
    return spread.select("file", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
