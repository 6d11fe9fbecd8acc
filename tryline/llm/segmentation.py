"""Sampled SentencePiece segmentations, without replacement.

All ways to cut a text into vocabulary pieces form a lattice. A sample of
``k`` distinct segmentations is the top ``k`` by log-probability plus Gumbel
noise (Gumbel top-k). The search for them is best-first: an entry of the queue
is a set of segmentations with the same beginning and the largest noisy value
in it, drawn directly. Popping an entry samples the segmentation that has this
value, and splits what is left of the set at every piece of it, each part with
a value drawn below the popped one. No piece spans the start of a word, so the
lattice is kept word by word, and numpy walks all words of many texts at once.

The vocabulary's merge ranks stand in for piece frequencies by Zipf's law: a
piece of rank ``r`` has a weight in proportion to ``1 / (r + 1)``.
"""

from __future__ import annotations

import ctypes
import heapq
import math
import sys
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import decoded, portions, text_bytes

SPACE = "▁"
#: Edges held in memory before the lattices of earlier words are forgotten.
MOST_EDGES = 500_000
#: Bytes of text encoded together, unless a single text is longer.
TOGETHER = 400_000
#: Characters of new words whose lattices are built together, unless a single word is longer. Building takes many times the memory of what is kept.
BUILT = 50_000
#: Log-weight of a character that only bytes can spell; no other way competes with it.
BYTES_WEIGHT = -12.0
#: Odd, so that no code is lost when hashes are taken modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lattices:
    """The lattices of all words met so far, as flat tables of nodes and edges.

    Nodes stand before each character of a word. The edges of node ``n`` are
    ``edges_at[n]`` to ``edges_at[n + 1]``, longest first. An edge has its
    ``share`` of all segmentations from the node on, that share ``up_to`` and
    with the edge, its ``target`` node (-1: the word's end) and its ``piece``.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        known = [i for i in range(model.vocab_size()) if not any(test(i) for test in special)]
        pieces = [model.id_to_piece(i) for i in known]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(model.vocab_size()) if model.is_byte(i)}
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for i, piece in zip(known, pieces, strict=True):
            hashed = 0
            for char in piece:
                hashed = (hashed + ord(char)) * int(MULTIPLIER) % 2**64
            by_length.setdefault(len(piece), []).append((hashed, i, -math.log(1 - model.get_score(i))))
        self.vocabulary = {size: PiecesOfSize(found) for size, found in by_length.items()}
        # The bytes that each id stands for in a text.
        said = dict(zip(known, (p.replace(SPACE, " ").encode() for p in pieces), strict=True)) | {i: bytes([b]) for b, i in self.bytes.items()}
        self.said = pa.array([said.get(i, b"") for i in range(model.vocab_size())], pa.binary())
        self.forget()

    def forget(self) -> None:
        """Give the memory of all lattices back."""
        self.clear()
        self.edges_at, self.target, self.piece = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.share, self.up_to = np.zeros(0), np.zeros(0)
        # The C library keeps freed memory for itself unless told otherwise.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None:
            trim(0)

    def clear(self) -> None:
        """Start again with no words, in the memory held so far."""
        self.first: dict[str, int] = {}
        self.nodes = self.edges = 0

    def roots(self, words: list[str]) -> np.ndarray:
        """The first node of each of the distinct ``words``."""
        nodes = np.fromiter(map(self.first.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(nodes < 0)
        filled = np.cumsum([len(words[i]) for i in new.tolist()]) // BUILT
        for part in np.split(new, np.flatnonzero(np.diff(filled)) + 1):
            if len(part):
                nodes[part] = self.add([words[i] for i in part.tolist()])
        return nodes

    def add(self, words: list[str]) -> np.ndarray:
        """Build the lattices of new words together, and give their first nodes. Nodes are numbered by their distance
        from the word's end, so that all nodes with room for a piece lie together."""
        sizes = np.array([len(w) for w in words])
        text = codes("".join(words))
        text[text == ord(" ")] = ord(SPACE)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))  # characters to the word's end
        place = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        number = np.empty_like(place)
        number[place] = np.arange(len(place))
        levels = np.concatenate([[0], np.cumsum(np.bincount(left)[1:])])  # where nodes with more than so many characters left begin
        parts = []
        counts = np.zeros(len(text), dtype=np.int64)
        found = np.zeros(len(text), dtype=np.uint64)  # hash of the characters that a piece would have
        for size in range(1, min(max(self.vocabulary), len(levels) - 1) + 1):
            room = levels[size - 1]
            found = (found[len(found) - len(text) + room :] + text[place[room:] + (size - 1)]) * MULTIPLIER
            if size not in self.vocabulary:
                continue
            hit, ids, weights = self.vocabulary[size].find(found)
            if size == 1 and len(hit) < len(found):
                bare = np.delete(np.arange(len(found)), hit)
                hit, ids = np.append(hit, bare), np.append(ids, self.bare(text[place[bare]].astype(np.int64)))
                weights = np.append(weights, np.full(len(bare), BYTES_WEIGHT))
            node = hit + room
            parts.append((node, np.full(len(node), size), ids, weights, counts[node]))
            counts[node] += 1
        ends = np.cumsum(counts)
        node, size, piece, weight, shorter = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.empty_like(node)
        order[ends[node] - 1 - shorter] = np.arange(len(node))
        node, size, piece, weight = node[order], size[order], piece[order], weight[order]
        onwards = place[node] + size
        target = np.where(size == left[place[node]], -1, number[np.minimum(onwards, len(text) - 1)])
        # From the words' ends backwards: the log-weight of all ways from a node to the end.
        ways = np.zeros(len(text) + 1)  # the last is that of the end itself
        starts = ends - counts
        for first, after in pairs_of(levels):
            begin, end = starts[first], ends[after - 1]
            weight[begin:end] += ways[target[begin:end]]
            at = starts[first:after] - begin
            most = np.maximum.reduceat(weight[begin:end], at)
            spread = np.repeat(most, counts[first:after])
            ways[first:after] = most + np.log(np.add.reduceat(np.exp(weight[begin:end] - spread), at))
        share = np.exp(weight - ways[node])
        sums = np.cumsum(share)
        up_to = sums - np.repeat(sums[starts] - share[starts], counts)
        up_to[ends - 1] = 2  # never passed, whatever the rounding
        roots = self.nodes + number[np.cumsum(sizes) - sizes]
        self.first.update(zip(words, roots.tolist(), strict=True))
        target[target >= 0] += self.nodes
        self.edges_at = extended(self.edges_at, self.nodes + 1, self.edges + ends)
        for name, more in (("share", share), ("up_to", up_to), ("target", target), ("piece", piece)):
            setattr(self, name, extended(getattr(self, name), self.edges, more))
        self.nodes += len(text)
        self.edges += len(node)
        return roots

    def bare(self, chars: np.ndarray) -> np.ndarray:
        """What stands for characters outside the vocabulary: their byte if they have only one, else a number below 0."""
        single = np.array([self.bytes.get(c, -1 - c) for c in range(128)])
        return np.where(chars < 128, single[np.minimum(chars, 127)], -1 - chars)

    def walk(self, rngs: list[np.random.Generator], starts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Free walks to the words' ends from all nodes in ``starts``, each text's with its own
        random numbers. For each text, the edges taken by one walk after another, and how many each took."""
        nodes = np.concatenate(starts)
        walks, lengths, steps = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64), []
        texts = np.cumsum([0, *map(len, starts)])
        bounds = np.stack([texts[:-1], texts[1:]])
        while len(nodes):
            drawn = np.empty(len(nodes))
            cuts = np.searchsorted(walks, bounds)
            going = cuts[0] < cuts[1]
            if not going.all():
                bounds, cuts, rngs = bounds[:, going], cuts[:, going], list(compress(rngs, going))
            for rng, begin, end in zip(rngs, *cuts.tolist(), strict=True):
                rng.random(out=drawn[begin:end])
            edge = self.edges_at.take(nodes)
            late = np.flatnonzero(self.up_to.take(edge) <= drawn)
            while len(late):
                edge[late] += 1
                late = late[self.up_to.take(edge.take(late)) <= drawn.take(late)]
            steps.append((walks, edge))
            lengths[walks] += 1
            nodes = self.target.take(edge)
            on = np.flatnonzero(nodes >= 0)
            walks, nodes = walks.take(on), nodes.take(on)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.empty(ends[-1], dtype=np.int64)
        for step, (walks, edge) in enumerate(steps):
            edges[ends.take(walks) + step] = edge
        return [(edges[ends[begin] : ends[end]], lengths[begin:end]) for begin, end in pairs_of(texts)]


class PiecesOfSize:
    """The vocabulary's pieces of one size, found by their hashes."""

    def __init__(self, pieces: list[tuple[int, int, float]]):
        hashed, ids, weights = zip(*sorted(pieces), strict=True)
        self.hashed = np.array([*hashed, 2**64 - 1], dtype=np.uint64)
        self.ids, self.weights = np.array([*ids, -1]), np.array([*weights, 0.0])
        # The first bits of a hash tell where to look, but for a few pieces that share them.
        first = self.hashed[:-1] >> np.uint64(48)
        self.begins = np.searchsorted(first, np.arange(1 << 16, dtype=np.uint64))
        self.most = int(np.bincount(first.astype(np.int64)).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, with their ids and log-weights."""
        at = self.begins.take((hashes >> np.uint64(48)).view(np.int64))
        for _ in range(self.most - 1):
            at += self.hashed.take(at) < hashes
        hit = np.flatnonzero((self.hashed.take(at) == hashes) & (at < len(self.ids) - 1))
        at = at.take(hit)
        return hit, self.ids.take(at), self.weights.take(at)


def extended(table: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``table`` with ``more`` behind its first ``used`` rows, with room to grow, so that adding words copies only theirs."""
    size = used + len(more)
    if size > len(table):
        table = np.concatenate([table[:used], np.empty(2 * size - used, dtype=table.dtype)])
    table[used:size] = more
    return table


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)


def words_of(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and where each text's begin and end. A run of spaces
    lies with the word behind it; a line break stands alone. Each text gets a space in front."""
    encoded = [f" {text.replace(SPACE, ' ')}".encode() if text else b"" for text in texts]
    joined = b"".join(encoded)
    data, bounds = np.frombuffer(joined, dtype=np.uint8), np.cumsum([0, *map(len, encoded)])
    space, begins = data == ord(" "), data == ord("\n")
    begins[1:] |= begins[:-1] | (space[1:] & ~space[:-1])
    begins[bounds[bounds < len(data)]] = True
    offsets = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return words.dictionary_encode(), np.searchsorted(offsets, bounds)


def pairs_of(cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    return zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


class TextSampler:
    """Samples segmentations of one text."""

    def __init__(self, lattices: Lattices, roots: np.ndarray, rng: np.random.Generator):
        self.lattices, self.roots, self.rng = lattices, roots, rng

    def below(self, expected: np.ndarray, top: float) -> np.ndarray:
        """Gumbel values around ``expected``, given that they are below ``top``."""
        noise = np.exp(-expected) * self.rng.exponential(size=len(expected))
        return -np.log(math.exp(-top) + noise)

    def sample(self, k: int) -> Generator[np.ndarray, tuple[np.ndarray, np.ndarray], list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations: pieces, log-probability and inclusion score.

        Yields the nodes to walk from and is sent the walks (see :meth:`Lattices.walk`),
        so that those of many texts can be made together."""
        lattices = self.lattices
        start = self.rng.gumbel()
        # (-value, tie, path, place where it branches off, edges taken there before)
        queue, made, ties = [(-start, 0, None, 0, ())], [], 1
        while queue and len(made) < k:
            top, _, path, place, taken = heapq.heappop(queue)
            if path is None:
                edges, lengths = yield self.roots
                path = np.repeat(np.arange(len(self.roots)), lengths), edges
            else:
                path = yield from self.branch(path, place, taken)
            _, edges = path
            share = lattices.share.take(edges)
            logs = np.log(share)
            made.append((lattices.piece.take(edges), float(logs.sum()), -top))
            left = 1 - share[place:]
            if taken:
                left[0] -= lattices.share[list(taken)].sum()
            expected = np.cumsum(logs)[place:] - logs[place:] + np.log(np.where(left > 1e-12, left, 0))
            values = self.below(expected, -top)
            wanted = k + 1 - len(made)
            best = np.argpartition(-values, wanted)[:wanted] if wanted < len(values) else np.arange(len(values))
            for i in best[np.argsort(-values[best])].tolist():
                if values[i] > -math.inf:
                    again = (*taken, int(edges[place])) if i == 0 else (int(edges[place + i]),)
                    heapq.heappush(queue, (-values[i], ties, path, place + i, again))
                    ties += 1
        limit = -queue[0][0] if queue else -math.inf
        return [(pieces, log_p, -math.expm1(-math.exp(min(700, log_p - limit)))) for pieces, log_p, _ in made]

    def branch(self, path, place: int, taken: tuple[int, ...]):
        """A segmentation that follows ``path`` up to ``place`` and takes none of the edges ``taken`` there."""
        lattices, (words, edges) = self.lattices, path
        word = int(words[place])
        node = int(np.searchsorted(lattices.edges_at[: lattices.nodes + 1], edges[place], side="right")) - 1
        others = np.array([e for e in range(lattices.edges_at[node], lattices.edges_at[node + 1]) if e not in taken])
        upto = np.cumsum(lattices.share[others])
        edge = int(others[min(np.searchsorted(upto, self.rng.random() * upto[-1], side="right"), len(others) - 1)])
        rest_words, rest_nodes = np.arange(word + 1, len(self.roots)), self.roots[word + 1 :]
        if (after := int(lattices.target[edge])) >= 0:
            rest_words, rest_nodes = np.append(word, rest_words), np.append(after, rest_nodes)
        more, lengths = yield rest_nodes
        return np.concatenate([words[:place], [word], np.repeat(rest_words, lengths)]), np.concatenate([edges[:place], [edge], more])


class Sampler:
    """Samples encodings of texts and decodes them again."""

    def __init__(self, model_file: str):
        self.lattices = Lattices(model_file)

    def encode(self, keys: list[object], texts: list[str], k: int, seed: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct encodings of each text, the same for the same key, text and seed."""
        lattices = self.lattices
        if lattices.edges > MOST_EDGES:
            lattices.clear()
        words, bounds = words_of(texts)
        rngs = [np.random.Generator(np.random.PCG64(xxhash.xxh64_intdigest(repr(key).encode(), seed))) for key in keys]
        nodes = lattices.roots(words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices)
        roots = [nodes[begin:end] for begin, end in pairs_of(bounds)]
        searches = [TextSampler(lattices, *of).sample(k) for of in zip(roots, rngs, strict=True)]
        made: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in searches]
        walks: dict[int, tuple[np.ndarray, np.ndarray] | None] = dict.fromkeys(range(len(searches)))
        with np.errstate(divide="ignore", over="ignore"):
            while walks:
                asked = {}
                for i, walk in walks.items():
                    try:
                        asked[i] = searches[i].send(walk)
                    except StopIteration as finished:
                        made[i] = finished.value
                walks = dict(zip(asked, lattices.walk([rngs[i] for i in asked], list(asked.values())), strict=True)) if asked else {}
        for found in made:
            yield [(self.spelled(pieces), log_p, score) for pieces, log_p, score in found]

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Pieces with characters outside the vocabulary spelled in bytes."""
        spell = self.lattices.bytes
        bare = np.flatnonzero(pieces < 0)
        if not len(bare):
            return pieces
        spelled = [[spell[b] for b in chr(-1 - p).encode()] for p in pieces[bare].tolist()]
        repeated = np.repeat(bare, [len(s) for s in spelled])
        return np.insert(np.delete(pieces, bare), repeated - np.searchsorted(bare, repeated), [i for s in spelled for i in s])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids give back, without the space that each begins with."""
        said = pa.ListArray.from_arrays(ids.offsets, self.lattices.said.take(ids.values))
        return pc.utf8_slice_codeunits(pc.binary_join(said, b"").cast(pa.string()), 1)


@lru_cache(maxsize=1)
def sampler(model_file: str) -> Sampler:
    return Sampler(model_file)


def sample_encodings(
    docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``k`` rows for every row of ``docs``: ``id_col``, ``sample`` (1 is
    the first drawn), ``ids``, ``log_prob``, ``inclusion``, the chance that a sample of
    this size holds the segmentation, given the values of the others, and ``decoded``.

    A text with fewer than ``k`` segmentations gives them all, with inclusion 1.
    NULL and empty texts have one, without ids. Samples depend on id, text and
    ``seed`` alone, so repeated rows get equal samples. An empty table gives an
    empty result. Other columns are not read.

    ``decoded`` is the text that the ids alone give back. It is as it was, but for
    U+2581, which the vocabulary reads as a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sampler(model_file)
        for part in portions(batches, "text", TOGETHER):
            texts = decoded(part["text"])
            rows = [
                (row, n, *made)
                for row, encodings in enumerate(encoder.encode(part["id"].to_pylist(), texts, k, seed))
                for n, made in enumerate(encodings, 1)
            ]
            source, number, ids, log_p, score = zip(*rows, strict=True)
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(source)), pa.array(number, pa.int32()),
                 lists, pa.array(log_p, pa.float64()), pa.array(score, pa.float64()), encoder.decode(lists)],
                ["id", "sample", "ids", "log_prob", "inclusion", "decoded"],
            )
        encoder.lattices.forget()  # the worker may idle, or go on with other work

    source = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = (
        f"id {source.schema['id'].dataType.simpleString()}, sample int, ids array<int>, log_prob double, inclusion double, decoded string"
    )
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
