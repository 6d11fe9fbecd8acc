import hashlib
import random

from corpus_pipeline import STAGES, encoded
from tryline.sources.tables import read_table


def test_missing_and_repeated_ids(spark, sf001):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    # Invented texts, far from each other.
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(9)]
    leak = read_table(spark, sf001, "benchmark").first().text
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[2]), (4, texts[3]),
            (5, texts[4]), (5, texts[4]),  # one row, landed twice
            (6, texts[5]), (6, leak),  # two texts under one id
            (None, texts[6]), (None, texts[6]), (None, texts[0]), (None, leak), (None, "12 !")]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string").repartition(3)
    for name, step in STAGES:
        if name != "encoding":
            docs = step(spark, docs, sf001)
    kept = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(kept, key=str) == sorted([*enumerate(texts[:6], 1), (None, texts[6])], key=str)


def test_encoded_texts_are_read_back(spark, sf001):
    rows = [(1, "A text to read back."), (None, "Another one,  with spaces."), (2, None)]
    found = encoded(spark, spark.createDataFrame(rows, "doc_id long, text string"), sf001).collect()
    digests = {(i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows}
    assert {(r.doc_id, r.decoded_sha256) for r in found} == digests and len(found) == 5


def test_columns_with_clashing_names_pass_through(spark, sf001):
    # Made up: columns named like those that the stages need for themselves.
    schema = "doc_id long, text string, lang string, row_key long, dropped_key long, component_id long, kept boolean, id long"
    texts = ["the house and the garden by the sea", "the house and the garden by the sea", "a boat on the river, far from any town"]
    for ids in ([1, 2, 3], [1, 2, None]):
        rows = [(i, text, "en", 7, 1, 3, False, None) for i, text in zip(ids, texts, strict=True)]
        docs = spark.createDataFrame(rows, schema)
        for _, step in STAGES[:-1]:
            docs = step(spark, docs, sf001)
        assert sorted((r[:8] for r in docs.collect()), key=str) == sorted(rows[1:], key=str)
        assert docs.columns[:8] == schema.replace(" long", "").replace(" string", "").replace(" boolean", "").split(", ")
    empty = spark.createDataFrame([], schema)
    for _, step in STAGES:
        empty = step(spark, empty, sf001)
    assert empty.collect() == []
