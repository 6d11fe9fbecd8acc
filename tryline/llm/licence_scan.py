"""Licences of files, from their own statements or from the folders above.

Files are compared with the full texts of common licences, with their usual
headers and with short statements, by the cosine of TF-IDF vectors. Where a
file has a rare word of a template, as many words around it as the template
has are compared, so line breaks, comment marks and the rest of the file do
not matter. A licence file (``LICENSE``, ``COPYING``) speaks for its folder:
files that state nothing themselves inherit from the nearest folder above that
has one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from importlib import resources
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import Staging, decoded, text_bytes

#: Ways to name each licence and version; all words of a name but "version" have to be there.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License, Version 2.0"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0", "CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for _short, _kind, _versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    for _v in _versions:
        NAMES.setdefault(f"{_short}-{float(_v)}", []).extend(
            name for v in dict.fromkeys([_v, str(float(_v))])
            for name in (f"GNU {_kind} Public License, version {v}", f"GNU {_kind} Public License v{v}", f"GNU {_short} version {v}", f"{_short} v{v}", f"{_short}v{v}", f"{_short}-{v}")
        )
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v, _where in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons {_long} {_v}", f"Creative Commons {_long} {_v} {_where} License"]

#: Statements around a name, each with the word that makes it one.
STATEMENTS = [
    ("Licensed under {}.", "licensed"), ("Licensed under the {}.", "licensed"), ("This work is licensed under a {}.", "licensed"),
    ("This work is licensed under the {}.", "licensed"), ("Licensed under the terms of the {}.", "licensed"),
    ("Released under the {}.", "released"), ("Released under the terms of the {}.", "released"), ("Distributed under the {}.", "distributed"),
    ("Distributed under the terms of the {}.", "distributed"), ("Available under the {}.", "available"), ("Published under the {}.", "published"),
    ("Use of this source code is governed by the {}.", "governed"), ("Subject to the terms of the {}.", "subject"),
]
#: Usual headers of source files: the words around the name, the licences they are of, and the name in them.
HEADERS = [
    ("Licensed under the {} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     {"Apache-2.0": "Apache License, Version 2.0"}),
    ("The contents of this file are subject to the {} (the \"License\"); you may not use this file except in compliance with the License.",
     {"MPL-1.1": "Mozilla Public License Version 1.1"}),
    ("This Source Code Form is subject to the terms of the {}. If a copy of the MPL was not distributed with this file, You can obtain one at",
     {"MPL-2.0": "Mozilla Public License, v. 2.0"}),
    ("This program and the accompanying materials are made available under the terms of the {} which accompanies this distribution, and is available at",
     {"EPL-1.0": "Eclipse Public License v1.0", "EPL-2.0": "Eclipse Public License v2.0"}),
    ("Permission is granted to copy, distribute and/or modify this document under the terms of the {} or any later version published by the Free Software Foundation;",
     {"GFDL-1.2": "GNU Free Documentation License, Version 1.2", "GFDL-1.3": "GNU Free Documentation License, Version 1.3"}),
    *((f"This program is free software: you can redistribute it and/or modify it under the terms of the {{}}{rest}", {
        f"{short}-{float(v)}": f"GNU {kind} Public License{by.format(v)}"
        for short, kind, v in (("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
                               ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"))})
      for by, rest in ((" as published by the Free Software Foundation, either version {}", " of the License, or (at your option) any later version."),
                       (" version {}", " as published by the Free Software Foundation."))),
]
WORD = re.compile(r"[^\W\d]*\d+(?:\.\d+)+|\w+")
#: A tag names its licence exactly; it may combine several.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*\(?((?:[\w.+-]+)(?:\)?[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+)*\)?)", re.IGNORECASE)
LICENCE_FILE = r"(?i)^(((un)?licen[cs]e|copying)([.-].*)?)$"


class Template(NamedTuple):
    """A text that shows a licence; ``needs`` are words it must not lack.
    ``extent`` is ``text`` for a whole licence, ``part`` for a passage
    anywhere, ``line`` for a line with two more words at most."""

    licence: str
    text: str
    needs: str = ""
    extent: str = "part"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


@lru_cache(maxsize=1)
def common_templates() -> tuple[Template, ...]:
    """Full texts, headers and statements of the common licences."""
    folder = resources.files("tryline.llm").joinpath("licences")
    found = [Template(f.name.removesuffix(".txt"), f.read_text("utf-8"), extent="text") for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    found += [Template(licence, around.format(name), name) for around, names in HEADERS for licence, name in names.items()]
    for licence, names in NAMES.items():
        for name in (*names, licence):
            found += [Template(licence, around.format(name), f"{name} {verb}") for around, verb in STATEMENTS
                      if len(words_of(name)) > 1 or verb in ("licensed", "released")]
            found.append(Template(licence, f"License: {name}", f"{name} license", "line"))
            if len(words_of(name)) > 1:
                found.append(Template(licence, name, name, "line"))
    return tuple(found)


class Matcher:
    """TF-IDF vectors of the templates, and their cosine with passages.

    The vectors have the words of the templates. Others, such as the names of
    projects and holders, do not count against a passage. ``seen`` says in how
    many of ``files`` files each word is. The whole licences among the
    templates count as files too, so that few files do not make all words alike.
    """

    def __init__(self, templates: Iterable[Template], seen: Mapping[str, int] = MappingProxyType({}), files: int = 0):
        self.templates = sorted(set(templates))
        split = [words_of(t.text) for t in self.templates]
        whole = [set(words) for t, words in zip(self.templates, split) if t.extent == "text"]
        known = Counter(word for words in whole for word in words)
        self.rarity = {word: 1 + math.log((1 + files + len(whole)) / (1 + seen.get(word, 0) + known[word])) for word in set().union(*split)}
        self.vectors = [self.vector(words) for words in split]
        self.sizes = [len(words) for words in split]
        self.needs = [frozenset(words_of(t.needs)) - {"version", "v", "of", "by", "the"} for t in self.templates]
        #: Templates by their rare words, with the place of the word in them.
        self.index: dict[str, list[tuple[int, int]]] = {}
        for i, words in enumerate(split):
            once = [w for w, n in Counter(words).items() if n == 1]
            rare = sorted(self.needs[i] or once or set(words), key=lambda w: (w[-1].isdigit(), -self.rarity[w], -len(w), w))
            for word in rare[: 1 if self.needs[i] else 4]:
                self.index.setdefault(word, []).append((i, words.index(word)))

    def vector(self, words: Iterable[str]) -> dict[str, float]:
        weights = {w: n * self.rarity[w] for w, n in Counter(words).items() if w in self.rarity}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    def best(self, text: str, least: float = 0.0) -> tuple[str | None, float]:
        """Licence that ``text`` states, and how like its template it is.

        A whole licence goes before tags and statements, as it may speak of
        other licences; if several follow each other, the first counts. A tag
        goes before other statements. Of equals the first name is taken.
        """
        words = words_of(text)
        there, stated, whole = set(words), [], []
        passages: dict[tuple[str, ...], dict[str, float]] = {}
        lines = None
        for rare in there & self.index.keys():
            near = [(i, at) for i, at in self.index[rare] if self.needs[i] <= there]
            places = [p for p, word in enumerate(words) if word == rare] if near else []
            for i, at in near:
                template, size = self.templates[i], self.sizes[i]
                if template.extent == "line":
                    lines = lines or {tuple(words_of(line)) for line in text.splitlines()}
                    tried = dict.fromkeys((line for line in lines if rare in line and len(line) <= size + 2), 0)
                else:
                    tried = {tuple(words[max(0, p - at) : max(0, p - at + size)]): max(0, p - at) for p in reversed(places)}
                for passage, start in tried.items():
                    if not self.needs[i].issubset(passage):
                        continue
                    if passage not in passages:
                        passages[passage] = self.vector(passage)
                    ours, theirs = passages[passage], self.vectors[i]
                    score = min(1.0, round(sum(x * theirs.get(w, 0.0) for w, x in ours.items()), 9))
                    if score >= least and template.extent == "text":
                        whole.append((start, start + size, -score, template.licence))
                    elif score >= least:
                        stated.append((-score, template.licence))
        if whole:
            _, end, *_ = min(whole)
            score, licence = min(found for start, _, *found in whole if start < end)
        elif "spdx" in there and (tag := TAG.search(text)):
            return re.sub(r"(?i)(-only|-or-later|\+)(?![\w.-])", "", tag[1]).strip("()"), 1.0
        elif stated:
            score, licence = min(stated)
        else:
            return None, 0.0
        return licence, -score


def files_with_words(texts: DataFrame, words: Iterable[str]) -> tuple[dict[str, int], int]:
    """In how many rows of ``text`` each of ``words`` is, and the number of rows."""
    wanted = frozenset(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str | None] = Counter()
        for batch in batches:
            seen[None] += len(batch)
            for text in decoded(batch["text"]):
                seen.update(wanted.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "files"])

    counts = texts.mapInArrow(run, "word string, files long").groupBy("word").agg(F.sum("files").alias("files"))
    found = {r.word: r.files for r in counts.collect()}
    return found, found.pop(None, 0)


def scan_licences(
    files: DataFrame, path_col: str = "path", text_col: str = "text", templates: Iterable[Template] | None = None, least: float = 0.7
) -> DataFrame:
    """One row per row of ``files``: ``path``, ``licence``, ``score`` and
    ``origin``: ``file`` if the file states the licence itself, ``folder`` if
    it inherits it, NULL (as the licence) if there is none.

    The files are read twice, first for how many have each word.
    ``templates`` are those of the common licences unless given. A statement
    counts from cosine ``least`` on. If a folder has several
    licence files, the best score decides, then the name. NULL and empty
    texts state nothing; a NULL path has no folder. Repeated rows are each
    answered. An empty table gives an empty result. Other columns are not read.
    """
    stage = Staging(files.sparkSession, "licences")
    templates = common_templates() if templates is None else list(templates)

    source = files.select(F.col(path_col).cast("string").alias("path"), text_bytes(text_col).alias("text"))
    matcher = Matcher(templates, *files_with_words(source.select("text"), {word for t in templates for word in words_of(t.text)}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stated = [found if (found := matcher.best(text, least))[0] else (None, None) for text in decoded(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["path"], pa.array([s[0] for s in stated], pa.string()), pa.array([s[1] for s in stated], pa.float64())],
                ["path", "own", "own_score"],
            )

    name = F.substring_index("path", "/", -1)
    folder = F.when(F.contains("path", F.lit("/")), F.regexp_replace("path", "/[^/]*$", "")).otherwise(F.when(F.col("path").isNotNull(), ""))
    stated = stage.write(source.mapInArrow(run, "path string, own string, own_score double").withColumn("folder", folder))
    best = F.max(F.struct("own_score", "own"))
    granted = stage.write(
        stated.filter(name.rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy("folder").agg(best.alias("best"))
        .select(F.col("folder").alias("above"), "best")
    )
    # Folders look upwards, not files: a folder with very many files is one row here.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(
        depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("above")))
    inherited = stage.write(
        stated.filter("own is null and folder is not null").select("folder").distinct()
        .select("folder", F.inline(above)).join(granted, "above")
        .groupBy("folder").agg(F.max_by("best", "depth").alias("best"))
    )
    return stated.join(inherited, "folder", "left").select(
        F.col("path").alias(path_col), F.coalesce("own", "best.own").alias("licence"), F.coalesce("own_score", "best.own_score").alias("score"),
        F.when(F.col("own").isNotNull(), "file").when(F.col("best").isNotNull(), "folder").alias("origin"),
    )
