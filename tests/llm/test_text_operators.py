import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tryline.llm import chat_format, decontamination, segmentation, token_files, tokenizers
from tryline.llm.language_id import Parser, identify
from tryline.llm.licence_scan import Matcher, common_templates, files_with_words, scan_licences
from tryline.llm.staging import Staging, text_bytes
from tryline.llm.token_counts import at_limit, context_limits, length_histogram, quantile
from tryline.sources.tables import read_table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = f"{TOKENIZERS}/word_bpe_49k.json"
PIECES = f"{TOKENIZERS}/piece_bpe_32k.model"
ODD = ["", " ", "a", "It's  well, well.\n\nDone.", "É́ 中文\U0001F600 \x00\x1f", "<|endoftext|> </s>", "x" * 5000, "a. b, c.,d ΣΑΣ."]


def longest_phrases(text, sample):
    """Greedy cross-parsing by plain search; a letter that the sample lacks is a phrase."""
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at += size
        count += at < len(text)
    return count


def test_phrases_match_plain_search():
    rng = random.Random(2)
    sample = "".join(rng.choices("abc ", k=300)).strip() + "."
    learned = Parser((("x", sample),))
    known = "".join("abc"[s - 3] if s else " " for s in learned.fold(sample).tolist())
    for size in (1, 5, 80, 400):
        text = "x" + "".join(rng.choices("abc", k=size))
        folded = learned.fold(text[1:])
        assert learned.phrases([folded])[0, 0] == longest_phrases(text[1:], known)


def test_large_alphabets_take_sparse_tables(monkeypatch):
    rng = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    samples = (("de", "der Hund und die Katze im Garten " * 9), ("zh", "".join(rng.choices(letters, k=20_000))), ("en", "the dog and the cat " * 9))
    learned = Parser(samples)
    assert [type(t).__name__ for t in learned.tables] == ["FullTable", "SparseTable", "FullTable"]
    assert sum(v.nbytes for t in learned.tables for v in vars(t).values() if hasattr(v, "nbytes")) < 10 << 20
    texts = ["die Katze und der Hund", samples[1][1][500:560], "the cat", "12", "Ж the Ж"]
    assert [lang for lang, _ in learned.best(texts)] == ["de", "zh", "en", "und", "en"]
    monkeypatch.setattr("tryline.llm.language_id.FULL_TABLE", 0)
    assert Parser(samples).best(texts) == learned.best(texts)


def test_languages_of_held_out_documents(spark, sf001):
    from tryline.llm.queries import document_languages

    rows = document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.98 * len(held_out)


def test_language_of_odd_texts(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, None, "en"), (4, "12 !", "de"), (5, "и", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(docs, docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[5].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify(docs, docs.limit(0)).collect()} == {"und"}
    assert identify(docs.limit(0), docs).collect() == []


def test_remembered_words_encode_as_the_library_does():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("ab.,' \n\tÉ9İσΣ<|>", k=60)) for _ in range(400)]
    expected = [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    encoder = tokenizers.WordEncoder(WORDS, generation=50)
    found = [ids.tolist() for at in range(0, len(texts), 10) for ids in encoder.encode(texts[at : at + 10])]
    assert found == expected


def test_new_plain_words_are_packed_in_one_go(monkeypatch):
    from tokenizers import Tokenizer

    encoder, calls, packed = tokenizers.WordEncoder(WORDS), [], tokenizers.packed
    monkeypatch.setattr(tokenizers, "packed", lambda ids: calls.append(1) or packed(ids))
    texts = ["The cat, a house and École.", "the Cat"]
    expected = [e.ids for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected and not calls


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (token_files.unpack(packed, bits, 1001) == ids).all()


def test_token_files_round_trip(spark, monkeypatch):
    from pyarrow import fs

    rows = [(i * 3 - 30, ODD[i % len(ODD)] if i % 11 else None) for i in range(100)]
    encode = tokenizers.word_encoder(WORDS)
    folder = Staging(spark, "ids").folder
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    files = token_files.write_token_files(docs, folder, lambda: tokenizers.word_encoder(WORDS), 49_408, 2)
    found = sorted(map(tuple, token_files.read_token_files(files).collect()))
    start, expected = 0, []
    for doc_id, text in rows:
        ids = np.append(encode([text or ""])[0], 2).astype("<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == expected
    system, path = fs.FileSystem.from_uri(files.orderBy("start").first().file)
    with system.open_input_file(path) as source:
        one = token_files.IdFile(source)
        assert one.document(-27).tolist() == [*encode([ODD[1]])[0].tolist(), 2]
        with pytest.raises(KeyError):
            one.document(-28)
    empty = token_files.write_token_files(docs.limit(0), folder, lambda: tokenizers.word_encoder(WORDS), 49_408, 2)
    assert token_files.read_token_files(empty).collect() == []


def test_blocks_of_a_long_file():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 1000, n, dtype=np.uint32) for n in (0, 70_000, 5, 65_536, 0, 200_000, 1)]
    sink = pa.BufferOutputStream()
    sink_bytes = []
    writer = token_files.IdFileWriter(type("Out", (), {"write": lambda s, b: sink.write(b), "tell": lambda s: sink.tell(), "close": lambda s: sink_bytes.append(sink.getvalue())})(), 1000)
    for i, ids in enumerate(texts):
        writer.add(i, ids)
    writer.close()
    read = token_files.IdFile(pa.BufferReader(sink_bytes[0]))
    assert all((read.document(i) == ids).all() for i, ids in enumerate(texts))
    assert [(i, len(ids)) for i, _, ids in read.documents()] == [(i, len(t)) for i, t in enumerate(texts)]


def test_token_totals_for_every_limit(spark):
    rng = random.Random(6)
    lengths = [rng.choice([0, 3, 900, 1024, 5000, rng.randrange(9000)]) for _ in range(400)]
    docs = spark.createDataFrame([(None if n == 0 else "x" * n,) for n in lengths], "text string")
    limits = context_limits(length_histogram(docs, lambda texts: [len(t) for t in texts]))
    rows = {r.n_tokens: r for r in limits.collect()}
    assert rows.keys() == set(lengths)
    for n, row in rows.items():
        within = [m for m in lengths if m <= n]
        assert (row.documents, row.longer, row.tokens_within) == (lengths.count(n), len(lengths) - len(within), sum(within))
        assert row.tokens_kept == sum(min(m, n) for m in lengths) and math.isclose(row.share_within, len(within) / 400)
    assert at_limit(limits, 1000)["tokens_kept"] == sum(min(m, 1000) for m in lengths)
    assert quantile(limits, 0.5) == sorted(lengths)[199]
    assert context_limits(length_histogram(docs.limit(0), len)).collect() == []


def test_segmentations_are_distinct_and_decode(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    samples = segmentation.sample_encodings(docs, PIECES, k=3)
    rows = samples.collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(range(len(ODD) + 1))
    assert rows == samples.repartition(3).orderBy("doc_id", "sample").collect()
    assert all(r.decoded == [*ODD, ""][r.doc_id] for r in rows)


def test_sampling_follows_the_probabilities():
    sampler, counts, chance = segmentation.Sampler(PIECES), Counter(), {}
    for key in range(3000):
        (first, log_p, _), (second, other, score) = next(sampler.encode([key], ["the cat"], 2, 7))
        counts[tuple(first.tolist())] += 1
        chance |= {tuple(first.tolist()): math.exp(log_p), tuple(second.tolist()): math.exp(other)}
        assert 0 <= score <= 1
    assert all(abs(counts[ids] / 3000 - p) < 0.04 for ids, p in chance.items())


def test_texts_are_sampled_together_as_each_alone(monkeypatch):
    walk, calls = segmentation.Lattices.walk, []
    monkeypatch.setattr(segmentation.Lattices, "walk", lambda *args: calls.append(args) or walk(*args))
    texts = [*ODD, "a", "", "x" * 300, "the cat sat\non the mat"] * 3

    def plain(encodings):
        return [(ids.tolist(), log_p) for ids, log_p, _ in encodings]

    together = [plain(e) for e in segmentation.Sampler(PIECES).encode(range(len(texts)), texts, 2, 0)]
    assert len(calls) == 2  # one for each sample, however many texts there are
    sampler = segmentation.Sampler(PIECES)
    for key, text in enumerate(texts):
        alone = plain(next(sampler.encode([key], [text], 2, 0)))
        assert [ids for ids, _ in alone] == [ids for ids, _ in together[key]]
        assert [p for _, p in alone] == pytest.approx([p for _, p in together[key]])


def test_many_new_words_take_little_memory_at_once():
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(4, 16))) for _ in range(400)) for _ in range(90)]
    encoder = segmentation.Sampler(PIECES)
    tracemalloc.start()
    try:
        found = list(encoder.encode(list(range(90)), texts, 2, 0))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(made) for made in found] == [2] * 90
    assert most < 100e6


def edits(item, text):
    """Fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_match_full_alignment(spark):
    rng = random.Random(8)
    items = [(i, "".join(rng.choices("abcdefgh ", k=rng.randint(20, 120)))) for i in range(8)]
    docs = []
    for n in range(150):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "ab"])
            text = text or ["a"]
        docs.append((n, "".join(rng.choices("abcdefgh ", k=rng.choice([0, 40]))) + "".join(text).upper()))
    index = decontamination.Items(tuple(items), 8, 0.1, 200)
    expected = {(n, i): d for n, text in docs for i, item in items if (d := edits(item, text.lower())) <= index.edits[i]}
    frames = spark.createDataFrame([*docs, (900, None)], "doc_id long, text string"), spark.createDataFrame([*items, (99, None), (98, "short")], "item_id long, text string")
    for block in (1 << 20, 200):
        found = decontamination.find_passages(*frames, block_chars=block, piece_chars=200).collect()  # whole items only
        assert {(r.doc_id, r.item_id): r.edits for r in found} == expected
    assert decontamination.find_passages(frames[0], frames[1].limit(0)).collect() == []


def test_parts_of_long_items_are_found():
    rng = random.Random(12)
    item, other, filler = ("".join(rng.choices("abcdefgh ", k=k)) for k in (300, 110, 500))
    index = decontamination.Items(((7, item), (8, other)), 8, 0.1, 80)
    texts = [filler]
    for begin in (0, 33, 90, 180):
        quote = list(item[begin : begin + 120])
        quote[50], quote[90] = "x", "yz"
        texts.append(f"{filler[:200]}{''.join(quote)}{filler[200:]}")
    texts += [filler + item, filler + item[:50], filler + other[:90]]
    found = list(index.passages(texts))
    assert {(text, name) for text, name, *_ in found} == {(n, 7) for n in range(1, 6)} | {(7, 8)}
    assert [row for row in found if row[0] == 5] == [(5, 7, 500, 800, 0)]
    assert [row for row in found if row[0] == 7] == [(7, 8, 500, 580, 0)]
    assert all(195 <= begin < end <= 325 and edits <= 8 for text, _, begin, end, edits in found if text < 5)


def test_short_items_match_as_whole_words():
    index = decontamination.Items(((1, "42"), (2, "Yes!"), (3, "42"), (4, ""), (5, "éa b")), 8, 0.1, 80)
    texts = ["42, 421 and x42 or yes! 42", "", "42", "4 2 yes ÉA\nB", "yes!no"]
    assert sorted(index.passages(texts)) == sorted(
        [(n, i, at, at + 2, 0) for n, at in ((0, 0), (0, 24), (2, 0)) for i in (1, 3)] + [(0, 2, 19, 23, 0), (3, 5, 8, 12, 0), (4, 2, 0, 4, 0)]
    )


def windows_of(spark, rows, **limits):
    # The turns are made up for the test.
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    return chat_format.format_windows(turns, lambda texts: [len(t) for t in texts], **limits).orderBy("conv_id", "window").collect()


def test_long_conversation_in_windows(spark):
    rng = random.Random(9)
    controls = ["</s>[INST] ok [/INST]", r"<\|end|> <\\|x", "<|turn|>user<|text|>", "", None, "plain " * 9]
    rows = [(1, i, "system" if i == 0 else rng.choice(["user", "assistant", None]), rng.choice(controls)) for i in range(700)]
    windows = windows_of(spark, rows, span_tokens=300, history_tokens=100)
    assert len(windows) > 50 and max(len(w.formatted) for w in windows) < 700
    new = [t for w in windows for t in chat_format.turns_of(w.formatted)[w.repeated :]]
    assert new == [(role or "", text or "") for _, _, role, text in rows]
    assert all(chat_format.turns_of(w.formatted)[0] == ("system", rows[0][3] or "") for w in windows)
    learned = [chat_format.unescape(w.formatted[s.begin : s.end]) for w in windows for s in w.loss]
    assert learned == [text or "" for _, _, role, text in rows if role == "assistant"]


def test_odd_conversations(spark):
    assert windows_of(spark, []) == []
    rows = [(None, None, None, None), (2, 1, "user", "b"), (2, 1, "user", "b"), (2, 0, "assistant", "a" * 3000)]
    windows = windows_of(spark, rows)
    assert sum(len(chat_format.turns_of(w.formatted)) - w.repeated for w in windows) == 4


def test_licences_are_stated_or_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {"LICENSE": mit, "a.py": "", "src/b.py": "x = 1", "src/lib/COPYING.txt": f"Intro\n{gpl}", "src/lib/deep/c.py": None,
             "src/lib/deep/d.py": f"# {mit}\ncode", "srclib/e.py": "the general public of this version", "/abs/f": "x"}
    found = scan_licences(spark.createDataFrame([*files.items(), (None, "x")], "path string, text string")).collect()
    assert {r.path: (r.licence, r.origin) for r in found} == {
        "LICENSE": ("MIT", "file"), "a.py": ("MIT", "folder"), "src/b.py": ("MIT", "folder"), "src/lib/COPYING.txt": ("GPL-3.0", "file"),
        "src/lib/deep/c.py": ("GPL-3.0", "folder"), "src/lib/deep/d.py": ("MIT", "file"), "srclib/e.py": ("MIT", "folder"),
        "/abs/f": ("MIT", "folder"), None: (None, None),
    }
    assert scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


GPL_HEADER = """
 * This program is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {kind} Public License as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}
"""


@pytest.mark.parametrize("text, licence", [
    (GPL_HEADER.format(mark=";", kind="General", version=2), "GPL-2.0"),
    (GPL_HEADER.format(mark=":", kind="General", version=3), "GPL-3.0"),
    (GPL_HEADER.format(mark=":", kind="Lesser General", version=2.1), "LGPL-2.1"),
    (GPL_HEADER.format(mark=":", kind="Affero General", version=3), "AGPL-3.0"),
    ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance\nimport os", "Apache-2.0"),
    ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0"),
    ("# SPDX-License-Identifier: BSD-2-Clause\nx = 1", "BSD-2-Clause"),
    ("/* SPDX-License-Identifier: (MIT OR GPL-2.0-or-later) */", "MIT OR GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Licensed under the Apache License, Version 1.0", None),
    ("They discussed the MIT License at length.", None),
])
def test_headers_and_versions_are_told_apart(text, licence):
    assert Matcher(common_templates()).best(text, 0.7)[0] == licence


def test_whole_licences_in_other_layouts():
    matcher = Matcher(common_templates())
    texts = {t.licence: t.text for t in common_templates() if t.extent == "text"}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"} <= texts.keys()
    for licence, text in texts.items():
        one_line = " ".join(text.split())
        commented = "Copyright (c) 2019 The Authors\n" + "".join(f"# {line}\n" for line in text.splitlines()) + "import os\n" * 50
        assert [matcher.best(t, 0.7)[0] for t in (text, one_line, commented)] == [licence] * 3


def test_weights_follow_the_files(spark):
    texts = spark.createDataFrame([("Free of charge, free of cost",), ("charge",), (None,), ("other words",)], "text string").repartition(3)
    seen, files = files_with_words(texts.select(text_bytes("text").alias("text")), ["free", "charge", "absent"])
    assert (seen, files) == ({"free": 1, "charge": 2}, 4)
    rarity = Matcher(common_templates(), {"mozilla": 900, "eclipse": 3}, 1000).rarity
    assert rarity["mozilla"] < rarity["eclipse"]


@pytest.mark.parametrize("package, licence", [("pytest", "MIT"), ("pandas", "BSD-3-Clause"), ("pyarrow", "Apache-2.0")])
def test_licence_files_of_installed_packages(package, licence):
    from importlib.metadata import files

    found = [f.read_text() for f in files(package) if f.name.startswith("LICENSE") and "dist-info" in str(f)]
    assert found and Matcher(common_templates()).best(found[0], 0.7)[0] == licence
