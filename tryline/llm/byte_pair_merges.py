"""Byte-pair encoding by a queue of merges, and decoding from the vocabulary.

A word's symbols form a doubly linked list. Every neighbouring pair that the
vocabulary merges waits in a priority queue, by the rank of its merge and then
by place. The first pair is merged in place and its two new neighbours join the
queue; an entry whose pair has changed since is stale and skipped. A word of n
symbols so takes n log n steps, however long it is.

White space ends words in these vocabularies, so texts are cut there and only
distinct words are merged; recent ones are remembered.

Odd input: NULL texts count as empty and give no ids. Repeated rows each give a
row, an empty table an empty one. Ids that the vocabulary lacks fail to decode.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import decoded, portions, text_bytes
from tryline.llm.tokenizers import WordEncoder, packed

#: Bytes of text encoded together, unless a single text is longer.
TOGETHER = 4 << 20
#: Stands where a word has no symbol.
GONE = -1
#: Letters that stay one character when normalised, whatever their neighbours.
LETTERS = WordEncoder.LETTERS
#: Words that the split pattern leaves whole, but for a mark at the end.
PLAIN = WordEncoder.PLAIN


class MergeQueue:
    """Encodes and decodes texts with the vocabulary of one tokenizer file."""

    def __init__(self, path: str, remembered: int = 200_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        self.word_end: str = parts["model"]["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parts["model"]["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in self.special.items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.large_string())
        self.remembered = remembered
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): self.split(self.normalise(c))[0][0] for c in letters}

    def merge(self, symbols: list[int]) -> list[int]:
        """Ids of one word, given the ids of its single symbols."""
        rank_of, merged = self.ranks.get, self.merged
        # A mark at either end, and in the place of merged symbols, pairs with nothing.
        symbols = [GONE, *symbols, GONE]
        bits = len(symbols).bit_length()
        waiting = map(rank_of, zip(symbols, symbols[1:], strict=False))
        queue = [(rank << bits) + place for place, rank in enumerate(waiting) if rank is not None]
        heapify(queue)
        following, previous = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places = (1 << bits) - 1
        while queue:
            entry = heappop(queue)
            place, rank = entry & places, entry >> bits
            after = following[place]
            if rank_of((symbols[place], symbols[after])) != rank:
                continue
            made = symbols[place] = merged[rank]
            symbols[after] = GONE
            after = following[place] = following[after]
            previous[after] = place
            before = previous[place]
            if (rank := rank_of((made, symbols[after]))) is not None:
                heappush(queue, (rank << bits) + place)
            if (rank := rank_of((symbols[before], made))) is not None:
                heappush(queue, (rank << bits) + before)
        return [symbol for symbol in symbols if symbol != GONE]

    def merge_piece(self, piece: str) -> list[int]:
        """Ids of a piece that is normalised and split off already."""
        return self.merge([*map(self.ids.__getitem__, piece[:-1]), self.ids[piece[-1] + self.word_end]])

    def encode_word(self, word: str) -> bytes:
        """Ids of a text without blanks or line breaks, as 32-bit integers."""
        if plain := PLAIN.fullmatch(word):
            letters, mark = plain.groups()
            lower = letters.lower()
            if lower != word:
                return self.recall(lower) + (self.recall(mark) if mark else b"")
            return packed(self.merge_piece(word.translate(self.spelling)))
        found: list[int] = []
        for part in self.specials.split(word) if self.specials else [word]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalise(part)):
                    found += self.merge_piece(piece)
        return packed(found)

    def recall(self, word: str) -> bytes:
        """What the word encodes to, from memory where possible."""
        found = self.young.get(word)
        if found is None:
            found = self.old.get(word)
            self.young[word] = found = self.encode_word(word) if found is None else found
        return found

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Ids of each text."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_pylist()
        if len(self.young) + len(words) > self.remembered:
            self.old, self.young = self.young, {}
        encoded = [self.recall(word) for word in words]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        begins, at = np.cumsum(sizes) - sizes, numbered.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.repeat(begins[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)[places]
        return pa.LargeListArray.from_arrays(ends[split.offsets.to_numpy()], ids)

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """Each list's vocabulary strings, one after another with a blank between."""
        strings = self.strings.take(ids.flatten())
        if strings.null_count:
            raise ValueError("an id is outside the vocabulary")
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets_of(ids), strings), pa.scalar(" ", pa.large_string()))


def offsets_of(lists: pa.LargeListArray) -> pa.Array:
    return pc.subtract(lists.offsets, lists.offsets[0])


@lru_cache(maxsize=2)
def merge_queue(path: str) -> MergeQueue:
    return MergeQueue(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array of int) and ``decoded`` (string) of each row.

    ``decoded`` is read back from the ids alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = merge_queue(path)
        for rows in portions(batches, "text", TOGETHER):
            ids = coder.encode(decoded(rows["text"]))
            narrow = pa.ListArray.from_arrays(pc.cast(offsets_of(ids), pa.int32()), ids.flatten())
            yield pa.RecordBatch.from_arrays(
                [rows["id"], narrow, coder.decode(ids).cast(pa.string())], names=["id", "ids", "decoded"]
            )

    made = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return made.withColumnRenamed("id", id_col)
