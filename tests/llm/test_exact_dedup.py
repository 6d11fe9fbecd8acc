import hashlib
from collections import defaultdict

from tryline.llm.exact_dedup import find_copies


def verdicts(spark, rows, schema="doc_id long, text string"):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(spark.createDataFrame(rows, schema)).collect()}


def test_matches_brute_force(spark):
    openings = ["a" * 80, "b" * 80, "a" * 79 + "é"]
    texts = [o + tail for o in openings for tail in ("x", "y", "xy", " ")] + ["", " ", "x" * 50_000, "same"]
    rows = [(i, texts[i * i % len(texts)]) for i in range(120)] + [(500, None), (501, None)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256((text or "").encode()).digest()].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert verdicts(spark, rows) == expected


def test_empty_table_and_missing_ids(spark):
    assert verdicts(spark, []) == {}
    found = find_copies(spark.createDataFrame([(None, "t"), (None, "t"), (1, "t")], "doc_id long, text string")).collect()
    assert len(found) == 3 and all(r.kept for r in found)


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "t", "k", "d"), (1, "t", "k", "d"), (2, "t", "k", "d"), (2, "other", "k", "d")]
    found = find_copies(spark.createDataFrame(rows, "doc_id long, text string, keep_id string, digest string"))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, False), (1, 2, 3, False), (2, 2, 1, True), (2, 2, 3, True)]


def test_hot_group_and_text_ids(spark):
    rows = [(f"d{i:04}", "hot" if i % 3 else f"own {i}") for i in range(900)]
    found = verdicts(spark, rows, "doc_id string, text string")
    assert found["d0001"] == ("d0899", 600, False) and found["d0000"] == ("d0000", 1, True)
