import hashlib
import os
import random

import pytest

from tryline.llm.byte_pair_merges import MergeQueue, encode_texts
from tryline.llm.staging import portions

WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
#: Made up: blanks of many kinds, accents, control strings, a very long word.
ODD = [
    "", " ", "a", "It's  well, well.\n\nDone.", "É́ 中文\U0001F600 \x00\x1f", "<|endoftext|> </s>", "x" * 5000,
    "a. b, c.,d ΣΑΣ.", "a<|endoftext|>b<|startoftext|><|endof", "a b\tc\r\nd ́x y", "İstanbul", "ab" * 3000 + ".",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_same_ids_and_text_as_the_tokenizers_library(library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("abcdeéß THE.,'-3 \n", k=rng.randrange(200))) for _ in range(400)]
    coder = MergeQueue(WORDS, remembered=500)
    for part in (texts[:200], texts[200:], texts[:50]):  # the memory turns over in between
        ids = coder.encode(part)
        expected = [library.encode(text, add_special_tokens=False).ids for text in part]
        assert ids.to_pylist() == expected
        assert coder.decode(ids).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_merges_happen_by_rank_then_place():
    coder = MergeQueue.__new__(MergeQueue)
    # a b -> 10 (first), b b -> 11, 10 b -> 12
    coder.ranks, coder.merged = {(1, 2): 0, (2, 2): 1, (10, 2): 2}, [10, 11, 12]
    assert coder.merge([1, 2, 2, 2, 2, 2]) == [10, 11, 11]
    assert coder.merge([1, 2, 2]) == [12]
    assert coder.merge([3]) == [3] and coder.merge([]) == []


def test_rows_of_odd_tables(spark, library):
    rows = [(1, text, "kept") for text in ODD] + [(2, None, None), (None, "the end", "x"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_texts(docs, WORDS).collect()
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
    assert encode_texts(docs.limit(0), WORDS).collect() == []


def test_ids_outside_the_vocabulary_fail():
    import pyarrow as pa

    with pytest.raises((ValueError, IndexError)):
        MergeQueue(WORDS).decode(pa.array([[49_500]], pa.large_list(pa.int32())))


def test_portions_keep_every_row():
    import pyarrow as pa

    texts = [b"", b"x" * 50, b"y" * 3, b"", b"z" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = [p["text"].to_pylist() for p in portions(iter([batch]), "text", together=10)]
    assert [t for part in parts for t in part] == texts and all(len(p) == 1 or sum(map(len, p)) <= 10 for p in parts)


def test_digests_of_documents(spark, sf001, library):
    from tryline.llm.queries import merged_tokens
    from tryline.sources.tables import read_table

    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    rows = merged_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows[::25]:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
