"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur somewhere in a
language's sample. The better the sample predicts the text, the longer its
phrases, so the language that needs the fewest per letter wins. A suffix
automaton of the sample finds the longest matches; it is flattened to a table,
through which numpy steps many stretches of text at once. Each language has its
own alphabet, and one with thousands of letters a sparse table, so that memory
stays in proportion to the samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import decoded, text_bytes

UNDETERMINED = "und"
#: Symbols of a folded text besides the letters of the samples.
GAP, STRANGE, PAD = 0, 1, 2
#: Letters in a stretch; phrases end with their stretch, in every language alike.
STRETCH = 512
#: Documents stepped through together.
TOGETHER = 512
#: Entries of a table with room for every letter in every state; beyond them only real steps are kept.
FULL_TABLE = 1 << 23


def sample_languages(labelled: DataFrame, text_col: str, lang_col: str, sample_chars: int, rows: int = 100) -> dict[str, str]:
    """A sample of up to ``sample_chars`` characters for each language, from
    about ``rows`` of its texts, chosen by a hash of the text, so that copies
    count once. This bounded sample is all that is learned from."""
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        "lang is not null and text is not null"
    ).withColumn("pick", F.xxhash64("text"))
    counts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.approx_count_distinct("pick").alias("n")).collect()}
    if not counts:
        return {}
    scale = 1 << 30
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(scale, 2 * rows * scale // max(n, 1)))])
    picked = (
        texts.filter(F.pmod("pick", F.lit(scale)) < limits[F.col("lang")])
        .groupBy("lang", "pick").agg(F.min(F.left("text", F.lit(sample_chars))).alias("text")).collect()
    )
    samples = {lang: "" for lang in sorted(counts)}
    for row in sorted(picked, key=lambda r: r.pick):
        if len(samples[row.lang]) < sample_chars:
            samples[row.lang] += " " + row.text
    return {lang: text[:sample_chars] for lang, text in samples.items() if any(map(str.isalpha, text))}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every part of ``symbols``."""
    steps, link, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][symbol]
        if longest[target] == longest[state] + 1:
            link[new] = target
            continue
        twin = len(steps)
        steps.append(dict(steps[target]))
        link.append(link[target])
        longest.append(longest[state] + 1)
        link[target] = link[new] = twin
        while state >= 0 and steps[state].get(symbol) == target:
            steps[state][symbol] = twin
            state = link[state]
    return steps


class FullTable:
    """Steps of one automaton for every state and symbol."""

    def __init__(self, steps: list[dict[int, int]], width: int):
        # An entry holds the next state's row and, in its lowest bit, whether a phrase ended.
        root = np.ones(width, dtype=np.int32)
        for symbol, target in steps[0].items():
            root[symbol] = target * width * 2 + 1
        table = np.tile(root, (len(steps), 1))
        for state, out in enumerate(steps):
            table[state, list(out)] = [target * width * 2 for target in out.values()]
        table[:, PAD] = np.arange(len(steps)) * width * 2
        self.table = table.ravel()

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        state = np.zeros(columns.shape[1], dtype=np.int32)
        count = np.zeros(len(state), dtype=np.int32)
        for symbols in columns:
            entry = self.table[state + symbols]
            count += entry & 1
            state = entry >> 1
        return count


class SparseTable:
    """Only the steps that an automaton has, sorted by state and symbol."""

    def __init__(self, steps: list[dict[int, int]], width: int):
        self.width = width
        found = sorted((state * width + symbol, target) for state, out in enumerate(steps) for symbol, target in out.items())
        self.keys, self.targets = np.array(found, dtype=np.int64).reshape(-1, 2).T.copy()
        self.root = np.zeros(width, dtype=np.int64)
        self.root[list(steps[0])] = list(steps[0].values())

    def phrases(self, columns: np.ndarray) -> np.ndarray:
        state = np.zeros(columns.shape[1], dtype=np.int64)
        count = np.zeros(len(state), dtype=np.int32)
        for symbols in columns:
            key = state * self.width + symbols
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known, pad = self.keys[at] == key, symbols == PAD
            count += ~(known | pad)
            state = np.where(pad, state, np.where(known, self.targets[at], self.root[symbols]))
        return count


class Parser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.symbol = np.zeros(0x110000, dtype=np.min_scalar_type(PAD + len(letters)))
        self.symbol[[ord(c) for c in letters]] = np.arange(PAD + 1, PAD + 1 + len(letters))
        self.alphabets, self.tables, self.bits = [], [], []
        for _, text in samples:
            folded = self.fold(text)
            # The language's own symbols; letters that its sample lacks are strange to it.
            own = np.setdiff1d(folded, [GAP, STRANGE, PAD])
            alphabet = np.full(PAD + 1 + len(letters), STRANGE, dtype=np.int32)
            alphabet[[GAP, PAD]] = GAP, PAD
            alphabet[own] = np.arange(PAD + 1, PAD + 1 + len(own))
            steps, width = suffix_automaton(alphabet[folded].tolist()), PAD + 1 + len(own)
            self.alphabets.append(alphabet)
            self.tables.append((FullTable if len(steps) * width <= FULL_TABLE else SparseTable)(steps, width))
            self.bits.append(math.log2(len(folded) + 1))

    def fold(self, text: str) -> np.ndarray:
        """Lower-cased letters as symbols; whatever lies between words is one gap."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        symbols = self.symbol[codes]
        unknown = np.flatnonzero(symbols == GAP)
        if len(unknown):
            found, back = np.unique(codes[unknown], return_inverse=True)
            symbols[unknown] = np.array([STRANGE if chr(c).isalpha() else GAP for c in found], dtype=symbols.dtype)[back]
        return symbols[(symbols != GAP) | (np.concatenate([[STRANGE], symbols[:-1]]) != GAP)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each folded text in each language."""
        stretches = np.array([-(-len(t) // STRETCH) for t in texts])
        padded = np.full(int(stretches.sum()) * STRETCH, PAD, dtype=self.symbol.dtype)
        begins = np.cumsum(stretches) - stretches
        for text, begin in zip(texts, begins.tolist(), strict=True):
            padded[begin * STRETCH : begin * STRETCH + len(text)] = text
        columns = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
        count = np.stack([table.phrases(alphabet[columns]) for table, alphabet in zip(self.tables, self.alphabets, strict=True)])
        totals = np.concatenate([np.zeros((len(count), 1), dtype=np.int64), np.cumsum(count, axis=1)], axis=1)
        return (totals[:, begins + stretches] - totals[:, begins]).T

    def best(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        folded = [self.fold(t) for t in texts]
        some = [i for i, f in enumerate(folded) if (f != GAP).any()]
        if not some or not self.languages:
            return found
        # Bits per letter: a phrase costs a pointer into the sample.
        cost = (self.phrases([folded[i] for i in some]) + 1) * np.array(self.bits)
        order = np.argsort(cost, axis=1, kind="stable")
        for i, row, ranks in zip(some, cost.tolist(), order.tolist(), strict=True):
            rival = row[ranks[1]] if len(ranks) > 1 else math.inf
            found[i] = (self.languages[ranks[0]], 1 - row[ranks[0]] / rival)
        return found


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def identify(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_chars: int = 40_000,
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``,
    learned from ``labelled`` (``text_col``, ``lang_col``).

    ``score`` runs from 0 (the two best languages cost the same) to 1. NULL,
    and texts without a letter, give ``und`` with score 0, and so does every
    text if nothing is labelled. A tie goes to the language first in
    alphabetical order. Repeated rows are predicted each, to the same result.
    Other columns are not read. ``sample_chars`` bounds what is learned from
    each language; the sample travels to the tasks, where it is indexed once.
    """
    samples = tuple(sample_languages(labelled, text_col, lang_col, sample_chars).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = parser(samples)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                found = learned.best(decoded(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["id", "lang_pred", "score"],
                )

    source = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, which :func:`identify` is never shown with their labels."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
