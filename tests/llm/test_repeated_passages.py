import random

import numpy as np
import pyarrow as pa

from tryline.llm.repeated_passages import cut, first_owners, merged, repeated_spans, settled_early, stretches
from tryline.llm.suffix_array import suffix_array


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for n in range(600):
        text = bytes(rng.choices(b"ab" if n % 2 else b"a\x00\xff", k=rng.randint(0, 30))) * rng.randint(1, 4)
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_owners_of_overlapping_contents():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.choice([1, 2, 5, 7, 8, 10])
        parts = [bytes(rng.choices(b"ab", k=rng.randint(3, 14))) for _ in range(4)]
        contents = [b"".join(rng.choices(parts, k=rng.randint(1, 4))) + b"x" * size for _ in range(rng.randint(1, 6))]
        owners = [rng.randint(0, 9) for _ in contents]
        passages = [[c[i : i + size] for i in range(len(c) - size + 1)] for c in contents]
        least = {}
        for owner, found in sorted(zip(owners, passages, strict=True), reverse=True):
            least |= dict.fromkeys(found, owner)
        assert first_owners(contents, np.array(owners), size).tolist() == [least[p] for found in passages for p in found]


def test_equal_stretches_send_their_content_once():
    rows = pa.table({
        "mark": pa.array([7, 7, 7, 8], pa.int32()), "id": [5, 3, 9, 9], "begin": pa.array([0, 4, 1, 60], pa.int32()),
        "end": pa.array([2, 6, 3, 62], pa.int32()), "content": pa.array([b"ab", b"ab", b"ab", b"cd"]),
    })
    sent = settled_early(rows).to_pylist()
    assert [(r["id"], r["begin"], r["end"], r["content"]) for r in sent] == [(5, 0, 2, None), (3, 4, 6, b"ab"), (9, 1, 3, None), (9, 60, 62, b"cd")]
    assert (sent[1]["mark"], sent[3]["mark"]) == (7, 8)


def test_equal_passages_agree_beside_their_landmark():
    rng = random.Random(6)
    for size in (50, 50, 50, 51, 20, 9):
        shared = bytes(rng.choices(range(97, 123), k=size))
        for _ in range(100):
            a, b = (bytes(rng.choices(range(97, 123), k=rng.randint(0, 90))) + shared + bytes(rng.choices(range(97, 123), k=rng.randint(0, 90))) for _ in "ab")
            assert set(stretches(a, size)[3].ravel().tolist()) & set(stretches(b, size)[3].ravel().tolist())
    # The landmark alone is not enough.
    landmark = bytes(rng.choices(range(97, 123), k=30))
    texts = [bytes(rng.choices(range(97, 123), k=40)) + landmark + bytes(rng.choices(range(97, 123), k=40)) for _ in range(200)]
    marks, sides = ([set(stretches(t, 50)[part].ravel().tolist()) for t in texts] for part in (0, 3))
    assert any(x & y for x, y in zip(marks, marks[1:])) and not any(x & y for x, y in zip(sides, sides[1:]))


def test_spans_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choices("abcdeé ", k=rng.randint(30, 140))) for _ in range(12)] + ["a" * 90, "é" * 60]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 5))) if i % 9 else None) for i in range(80)]
    rows += [(100 + i, parts[0] * 3) for i in range(20)]
    expected, seen = {}, set()
    for doc_id, text in rows:
        data = (text or "").encode()
        passages = [data[i : i + 50] for i in range(len(data) - 49)]
        expected[doc_id] = merged([(i, i + 50) for i, p in enumerate(passages) if p in seen])
        seen.update(passages)
    found = repeated_spans(spark.createDataFrame(rows[::-1], "doc_id long, text string")).collect()
    assert {r.doc_id: merged([tuple(s) for s in r.spans]) for r in found} == {i: s for i, s in expected.items() if s}


def test_cutting_and_empty_tables(spark):
    assert cut(b"0123456789", merged([(5, 7), (0, 2), (1, 3), (7, 8)])) == b"3489" and cut(b"ab", []) == b"ab"
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert repeated_spans(spark.createDataFrame([(None, "x" * 60), (1, "x" * 49)], "doc_id long, text string")).collect() == []
