"""Benchmark passages in documents, found with the q-gram lemma.

An item of ``m`` characters that occurs in a text with at most ``e`` edits
shares at least ``m + 1 - q * (e + 1)`` of its q-grams with it, all of them
within a band of ``e + 1`` diagonals (place in the text less place in the
item). Each text is therefore scanned for q-grams of the items, and these are
counted in the overlapping bands that begin at each diagonal. Regions that
reach the bound are aligned within their band, which settles the number of
edits. Items longer than a piece are also looked for in overlapping pieces, by
the same bound and alignment, so that a text which quotes only a part is found too.
Items too short for a q-gram are matched exactly, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import decoded, text_bytes

#: Odd, so that no code is lost when hashes are taken modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Stands between texts that are scanned together; no item holds it.
BREAK = 0x110000
#: Texts scanned together, and the bits of the table that says which q-grams the items have.
TOGETHER, TABLE_BITS = 64, 22
#: Pieces aligned together.
ALIGNED = 1024
#: Cost of an edit in the alignment; lower bits carry where it began.
EDIT = 1 << 32


@lru_cache(maxsize=1)
def folding() -> np.ndarray:
    """Lower case of every code point; white space becomes a space."""
    fold = np.arange(BREAK + 1, dtype=np.uint32)
    for code in range(BREAK):
        char = chr(code)
        fold[code] = 32 if char.isspace() else ord(low) if len(low := char.lower()) == 1 else code
    return fold


def folded(text: str) -> np.ndarray:
    return folding()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]


@lru_cache(maxsize=1)
def in_words() -> np.ndarray:
    """Which code points are letters or digits."""
    return np.array([chr(code).isalnum() for code in range(BREAK)] + [False])


class Items:
    """Benchmark items, indexed by their q-grams."""

    def __init__(self, items: tuple[tuple[object, str], ...], q: int, error_rate: float, piece: int):
        self.q, self.ids = q, [i for i, text in items if len(text) >= q]
        self.texts = [folded(text) for _, text in items if len(text) >= q]
        self.sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        # No more edits than leave the lemma a q-gram to count.
        self.edits = np.minimum((self.sizes * error_rate).astype(np.int64), self.sizes // q - 1)
        self.least = self.sizes + 1 - q * (self.edits + 1)
        self.piece, self.piece_edits = piece, min(int(piece * error_rate), piece // q - 1)
        begins = [[*range(0, n - piece, piece // 2), n - piece] if n > piece else [] for n in self.sizes.tolist()]
        self.piece_at = np.array([at for own in begins for at in own], dtype=np.int64)
        self.pieces = np.array([t[at : at + piece] for t, own in zip(self.texts, begins, strict=True) for at in own], dtype=np.uint32).reshape(-1, piece)
        self.n_pieces = np.array([len(own) for own in begins], dtype=np.int64)
        self.short: dict[int, dict[int, list[object]]] = {}
        for i, text in items:
            if 0 < len(text) < q:
                same = self.short.setdefault(len(text), {})
                same.setdefault(int(self.grams(folded(text), len(text))[0]), []).append(i)
        grams = np.concatenate([self.grams(t, q) for t in self.texts] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(self.texts)), self.sizes - q + 1)
        place = np.concatenate([np.arange(n - q + 1) for n in self.sizes.tolist()] or [np.zeros(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.gram, self.first = np.unique(grams[order], return_index=True)
        self.after = np.append(self.first[1:], len(order))[: len(self.first)]
        self.item, self.place = item[order], place[order]
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.known[self.gram >> np.uint64(64 - TABLE_BITS)] = True

    @staticmethod
    def grams(text: np.ndarray, q: int) -> np.ndarray:
        found = np.zeros(max(0, len(text) - q + 1), dtype=np.uint64)
        for i in range(q):
            found += text[i : i + len(found)]
            found *= MULTIPLIER
        return found

    def regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and first diagonals of the regions in which they reach the
        bound: first for whole items, then for pieces. A region is three bands
        wide: the match may begin or end with edits, on diagonals below or
        above those of its q-grams."""
        grams = self.grams(text, self.q)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - TABLE_BITS)])
        gram = np.searchsorted(self.gram, grams[at])
        gram[gram == len(self.gram)] = 0
        hit = self.gram[gram] == grams[at]
        at, gram = at[hit], gram[hit]
        counts = self.after[gram] - self.first[gram]
        posting = np.repeat(self.first[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[posting]
        # Diagonals begin at -size; an item's keys lie apart from the next one's.
        keys = np.sort((item << 40) + np.repeat(at, counts) - self.place[posting] + self.sizes[item])
        item = keys >> 40
        in_band = np.searchsorted(keys, keys + self.edits[item], side="right") - np.arange(len(keys))
        whole = self.beginnings(keys[in_band >= self.least[item]], self.edits)
        others = self.piece - self.q * (self.piece_edits + 1)
        dense = np.flatnonzero(keys[others:] - keys[: max(0, len(keys) - others)] <= self.piece_edits)
        dense = dense[self.n_pieces[item[dense]] > 0]
        return whole, self.beginnings(keys[dense], np.full_like(self.edits, self.piece_edits))

    def beginnings(self, keys: np.ndarray, edits: np.ndarray) -> np.ndarray:
        item = keys >> 40
        step = edits[item] + 1
        diagonal = (keys & ((1 << 40) - 1)) // step * step - step - self.sizes[item]
        return np.unique(np.stack([item, diagonal]), axis=1)

    def align(self, text: np.ndarray, wanted: np.ndarray, allowed: int, diagonal: np.ndarray) -> np.ndarray:
        """Edits, begin and end of the best match of each row of ``wanted`` within its region."""
        size, width = wanted.shape[1], 3 * (allowed + 1)
        at = diagonal[:, None] + np.arange(size + width)
        inside = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], BREAK)
        steps = np.arange(width) * EDIT
        # best[:, k]: the cheapest way to end on the region's diagonal k; its low bits hold the diagonal it began on.
        best = np.tile(np.arange(width), (len(wanted), 1))
        for i in range(size):
            dropped = best[:, 1:] + EDIT  # the item's character is missing in the text
            best += (inside[:, i : i + width] != wanted[:, i : i + 1]) * EDIT
            np.minimum(best[:, :-1], dropped, out=best[:, :-1])
            best -= steps
            np.minimum.accumulate(best, axis=1, out=best)  # the text has characters more
            best += steps
        last = np.argmin(best, axis=1)
        edits, start = np.divmod(best[np.arange(len(best)), last], EDIT)
        return np.stack([edits, diagonal + start, diagonal + size + last], axis=1)

    def words(self, text: np.ndarray) -> Iterator[tuple[object, int, int]]:
        """Item, begin and end of every place of a short item that cuts no word in two."""
        for size, same in self.short.items():
            grams = self.grams(text, size)
            at = np.flatnonzero(np.isin(grams, np.array(list(same), dtype=np.uint64)))
            inside = in_words()[text]
            before, after = np.append(False, inside)[at], np.append(inside, False)[at + size]
            for place in at[~(before & inside[at]) & ~(after & inside[at + size - 1])].tolist():
                for item in same[int(grams[place])]:
                    yield item, place, place + size

    def passages(self, texts: list[str]) -> Iterator[tuple[int, object, int, int, int]]:
        """Text number, item id, begin, end and edits of every match."""
        parts = [part for text in texts for part in (folded(text), np.array([BREAK], dtype=np.uint32))]
        joined = np.concatenate(parts)
        starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
        for item, begin, end in self.words(joined):
            text = int(np.searchsorted(starts, begin, side="right")) - 1
            yield text, item, begin - int(starts[text]), end - int(starts[text]), 0
        whole, partial = self.regions(joined)
        taken: dict[int, list[tuple[int, int]]] = {}

        def settled(found: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, object, int, int, int]]:
            for item, edits, begin, end in sorted(found):
                # Neighbouring bands find the same place again; the fewest edits tell where it is.
                if all(end <= b or begin >= e for b, e in taken.setdefault(item, [])):
                    taken[item].append((begin, end))
                    text = int(np.searchsorted(starts, begin, side="right")) - 1
                    yield text, self.ids[item], begin - int(starts[text]), end - int(starts[text]), edits

        found = []
        for item, diagonal in whole.T.tolist():
            edits, begin, end = self.align(joined, self.texts[item][None], int(self.edits[item]), np.array([diagonal]))[0].tolist()
            if edits <= self.edits[item]:
                found.append((item, edits, begin, end))
        yield from settled(found)
        item, diagonal = partial
        count = self.n_pieces[item]
        piece = np.repeat((np.cumsum(self.n_pieces) - self.n_pieces)[item] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = np.repeat(item, count), np.repeat(diagonal, count) + self.piece_at[piece]
        middle = diagonal + self.piece // 2
        left = (middle >= 0) & (middle < len(joined))
        for known, places in taken.items():
            for begin, end in places:
                left &= (item != known) | (middle < begin) | (middle >= end)
        item, diagonal, piece = item[left], diagonal[left], piece[left]
        found = []
        for at in range(0, len(item), ALIGNED):
            part = slice(at, at + ALIGNED)
            places = self.align(joined, self.pieces[piece[part]], self.piece_edits, diagonal[part])
            close = places[:, 0] <= self.piece_edits
            found += zip(item[part][close].tolist(), *places[close].T.tolist(), strict=True)
        yield from settled(found)


@lru_cache(maxsize=1)
def indexed(items: tuple[tuple[object, str], ...], q: int, error_rate: float, piece: int) -> Items:
    return Items(items, q, error_rate, piece)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.1, q: int = 8, block_chars: int = 1 << 20,
    piece_chars: int = 80,
) -> DataFrame:
    """Where documents repeat benchmark items: ``id_col``, ``item_col``,
    ``begin`` and ``end`` (characters) and ``edits``, one row a place.

    Case and kind of white space do not count. An item matches with up to
    ``error_rate`` edits per character; items of fewer than ``2 * q``
    characters must match exactly, and those of fewer than ``q`` as whole words
    besides. Items longer than ``piece_chars`` also match by pieces of that length,
    each half over the one before, so any quote of one and a half pieces counts. Where a text has only
    a part of an item, every piece found that overlaps no other is a row. Items meet the documents in blocks of about
    ``block_chars`` characters, each with a scan of its own, so a benchmark
    may be of any size. NULL texts match nothing; repeated documents and items
    are each reported. No items or no documents give an empty result. Other
    columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    source = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    id_type, item_type = source.schema["id"].dataType, items.schema["item"].dataType

    def scan(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        known = tuple(sorted(((r.item, r.text) for r in own.collect()), key=repr))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, TOGETHER) if known else ():
                    part = batch.slice(at, TOGETHER)
                    if found := list(indexed(known, q, error_rate, piece_chars).passages(decoded(part["text"]))):
                        rows, names, *places = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [part["id"].take(pa.array(rows)), pa.array(names), *[pa.array(p, pa.int64()) for p in places]],
                            ["id", "item", "begin", "end", "edits"],
                        )

        schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, begin long, end long, edits long"
        return source.mapInArrow(run, schema)

    found = scan(0)
    for block in range(1, blocks):
        found = found.unionAll(scan(block))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
