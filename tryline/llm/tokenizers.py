"""Public tokenizers, loaded once in each Python worker from a given file.

On a cluster the file must lie under the same path on every machine.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Split pattern that belongs to the rank files of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_pairs(path: str):
    """Byte-level encoder of a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids: Iterable[int]) -> bytes:
    """Ids as bytes, which take less memory than a list and none of the garbage collector's time."""
    return array("I", ids).tobytes()


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never span white space.

    Arrow splits the texts of a call into words and finds the distinct ones;
    only those are looked at singly. Most words of a corpus recur, so what a
    word encodes to is remembered. The memory holds two generations of
    ``generation`` words: when the young one is full, words not used since the
    last change are forgotten.
    """

    #: Letters that stay one character when normalised, whatever their neighbours.
    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    #: Words that the vocabulary's split pattern leaves whole, but for a mark at the end.
    PLAIN = re.compile(f"([{LETTERS}]+)([.,]?)")

    def __init__(self, path: str, generation: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.generation = generation
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        # How the tokenizer itself spells each letter for its merges.
        prepare, normalise = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        letters = re.findall(f"[{self.LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = {ord(c): prepare(normalise(c))[0][0] for c in letters}
        self.marks = {"": b"", **{c: packed(self.tokenizer.encode(c, add_special_tokens=False).ids) for c in ".,"}}

    def _remember(self, words: list[str]) -> None:
        """Encode new words: plain ones by the merges alone, others by the whole tokenizer."""
        others, plain, ids, ends = [], [], array("I"), [0]
        match, spelling, marks, tokenize = self.PLAIN.fullmatch, self.spelling, self.marks, self.model.tokenize
        for word in words:
            if found := match(word):
                letters, mark = found.groups()
                ids.extend([t.id for t in tokenize(letters.translate(spelling))])
                if mark:
                    ids.frombytes(marks[mark])
                plain.append(word)
                ends.append(4 * len(ids))
            else:
                others.append(word)
        encoded = ids.tobytes()
        self.young.update(zip(plain, [encoded[a:b] for a, b in pairwise(ends)], strict=True))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.young.update((word, packed(e.ids)) for word, e in zip(others, encoded, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        split = pc.split_pattern(lines, " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in words if w not in self.young]
        if len(self.young) + len(missing) > self.generation:
            self.old, self.young, missing = self.young, {}, words
        self.young |= {w: self.old[w] for w in missing if w in self.old}
        self._remember([w for w in missing if w not in self.old])

        encoded = [self.young[w] for w in words]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), dtype=np.uint32)
        begins = np.cumsum(sizes) - sizes
        at = numbered.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        found = ids[np.repeat(begins[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
        return np.split(found, ends[split.offsets.to_numpy()[1:-1]]) if texts else []


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    return WordEncoder(path).encode
