import random

import numpy as np
import xxhash

from tryline.llm.simhash_dedup import fingerprint, links_within, gray_rank, near_duplicates
from tryline.llm.components import connected_components
from tryline.llm.staging import Staging


def components(nodes, links):
    """Smallest reachable node by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition():
    texts = ["", " \n\t", "one", "One TWO three", "a b c d", "É é\x1fx y z W w", "x " * 3000, "q\x0bw e\x0cr t y"]
    assert [fingerprint(t.encode(), 4) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_search_finds_every_close_pair():
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        code = rng.choice(codes)
        for _ in range(rng.randint(0, 3)):
            code ^= 1 << rng.randrange(64)
        codes.append(code)
    codes = np.unique(np.array(codes, dtype=np.uint64))
    codes = codes[np.argsort(gray_rank(codes))]
    found = {tuple(p) for p in links_within(np.zeros(len(codes), dtype=np.int64), codes, 4).tolist()}
    ints = codes.tolist()
    assert found == {(i, j) for j in range(len(ints)) for i in range(j) if (ints[i] ^ ints[j]).bit_count() <= 4}


def test_components_match_brute_force(spark, monkeypatch):
    import tryline.llm.simhash_dedup as module

    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows, base = [(i, t) for i, t in enumerate([None, "", " ", "x"])], [" ".join(rng.choices(words, k=150)) for _ in range(20)]
    for i in range(4, 400):
        text = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    prints = {i: plain_fingerprint(t or "") for i, t in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for cell in (module.CELL, 8):  # few fingerprints to a cell: large nodes are dealt out in blocks
        monkeypatch.setattr(module, "CELL", cell)
        found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
        expected = components(prints, links)
        assert found == {i: (prints[i], expected[i]) for i in prints}


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, node int")).collect() == []
    rows = near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert [r.component_id for r in rows] == [1, 1, 1]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5000, 5000)], "a long, b long")
    found = dict(map(tuple, connected_components(Staging(spark, "chain"), links).collect()))
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}
