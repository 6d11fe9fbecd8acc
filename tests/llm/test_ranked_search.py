import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tryline.llm.ranked_search import Best, Queries, Rows, best_documents, distinct_vectors, grow, terms_of
from tryline.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return TERM.findall(lower)


def plain_search(docs, items, k=10):
    """Every document scored for every item."""
    terms = {i: plain_terms(text) for i, text in docs}
    held = {i: Counter(t) for i, t in terms.items() if t}
    documents, total = len(held), sum(len(terms[i]) for i in held)
    df = Counter(t for c in held.values() for t in c)
    rows = set()
    for item, text in items:
        scores = defaultdict(int)
        for term in plain_terms(text):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[term] + 1)))
            for i, counts in held.items():
                if tf := counts[term]:
                    m = 100 - 75 + (75 * len(terms[i]) * documents) // total
                    scores[i] += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
        rows |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return rows


def test_terms():
    text = "It's  A-Ünit\x00 42nd\n中文 ÀB c_d"
    assert [t.decode() for t in terms_of(text.encode())] == plain_terms(text)


def test_ranks_match_plain_search(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(60)], k=rng.randrange(40))) for _ in range(300)]
    texts += [texts[5]] * 40 + [None, "", "...", "W1 w1 " * 3000]  # made up: copies, texts without terms, a long one
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)] + [(90, texts[5]), (91, "unseen"), (92, None)]
    found = best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, items[0]], "item_id int, text string"), block_terms=50,
    )
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items)


def test_balls_hold_their_bounds():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 500)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    terms = np.concatenate([rng.choice(30, n, replace=False) for n in sizes])
    rows = distinct_vectors(np.arange(500), ends, terms, rng.integers(1, 10**10, ends[-1]), 5)
    queries = Queries([Counter({b"%d" % t: int(rng.integers(1, 4)) for t in range(30)}) for _ in range(4)])
    tree = grow(rows, queries, leaf=8)

    def scores(ball):
        inside = ball.inside
        if isinstance(inside, Rows):
            counts = np.stack([queries.rows.values[a:b] for a, b in zip(queries.rows.ends, queries.rows.ends[1:])])
            each = np.stack([inside.dot(c) for c in counts])
        else:
            each = np.concatenate([scores(half) for half in inside], axis=1)
        assert (each.max(axis=1) <= ball.bounds).all()
        return each

    everything = scores(tree)
    best = Best(queries, 5)
    best.search(tree)
    for query, found in enumerate(best.found):
        assert sorted(s for s, _ in found) == sorted(everything[query])[-5:]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(7, "a b", "x"), (7, "a b", "y"), (None, "a b", "z"), (3, "c", None)], "doc_id long, text string, score string")
    items = spark.createDataFrame([("q", "b", 1), ("q", "c", 2)], "item_id string, text string, rank int")
    rows = sorted(((r.item_id, r.rank, r.doc_id) for r in best_documents(docs, items).collect()), key=str)
    assert rows == [("q", 1, 3), ("q", 1, 7), ("q", 2, 7), ("q", 3, None)]
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []


def test_documents_of_benchmark_items(spark, sf001):
    from tryline.llm.queries import ranked_documents

    docs, items = ([tuple(r) for r in read_table(spark, sf001, t).select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in ranked_documents(spark, sf001).collect()} == plain_search(docs, items)
