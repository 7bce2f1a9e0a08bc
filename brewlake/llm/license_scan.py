"""Find licence notices by an exact set-similarity join with licence templates.

A text is read as blocks, stretches of consecutive words. A block matches a
template if it holds at least ``threshold`` of the template's different words
(containment). For a template of up to ``step`` words, a power of two, blocks of
``2 * step`` words begin every ``step`` words, so every stretch as long as the
template lies in one block as a whole.

The join is exact and looks at few blocks. All words that occur in templates are
ordered by how often they occur in the whole corpus, rarest first:

* prefix: a block that shares ``need`` of a template's ``n`` words holds one of
  its first ``n - need + 1``, so only blocks around those rare words are read;
* length: the block must hold ``need`` different template words at all;
* position: the words before and after the shared one must suffice, given its
  place in both orders.

Besides, fixed phrases are found word for word. Templates are a list of the
caller's and go to every task; documents are never gathered.

Odd input: a null text is empty; rows with null or repeated keys are each
scanned; texts of any length are read whole; a template without words matches
nothing; other columns pass through, those named as the ones added here are
replaced; an empty table stays empty.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.decontamination import folded_words

# Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of common licences, with their labels.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
}

MATCH = "struct<label:string,start:bigint,end:bigint,containment:double>"
PLACE = "struct<label:string,start:bigint>"


class TemplateIndex:
    """Templates as ascending word ranks, found by the ranks of their prefixes."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        sets = {label: folded_words(text) for label, text in templates.items()}
        ordered = sorted({w for words in sets.values() for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(ordered)}
        self.prefix: dict[bytes, list] = defaultdict(list)
        for label, words in sets.items():
            own = sorted({self.rank[w] for w in words})
            need = math.ceil(threshold * len(own) - 1e-9)
            step = 1 << max(0, len(words) - 1).bit_length()
            for at, r in enumerate(own[: len(own) - need + 1]):
                self.prefix[ordered[r]].append((label, step, at, need, frozenset(own)))

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """``(label, first word, end, containment)`` of every matching block."""
        if self.prefix.keys().isdisjoint(words):
            return []
        blocks: dict[tuple[int, int], list[int]] = {}
        found: dict[tuple[str, int], tuple[str, int, int, float]] = {}
        for i, w in enumerate(words):
            for label, step, at, need, own in self.prefix.get(w, ()):
                for k in {max(0, i // step - 1), i // step}:
                    if (label, k) in found:
                        continue
                    start, end = k * step, min(len(words), (k + 2) * step)
                    if (step, k) not in blocks:
                        ranks = {self.rank[x] for x in words[start:end] if x in self.rank}
                        blocks[step, k] = sorted(ranks)
                    block = blocks[step, k]
                    if len(block) < need:
                        continue
                    place = block.index(self.rank[w])
                    if min(at, place) + min(len(own) - at, len(block) - place) < need:
                        continue
                    shared = len(own.intersection(block))
                    if shared >= need:
                        found[label, k] = (label, start, end, shared / len(own))
        return sorted(found.values(), key=lambda m: (m[1], m[0]))


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[str, int]]:
    """``(label, first word)`` of every place where a phrase stands."""
    text = b" " + b" ".join(words) + b" "
    out = []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        at, done, word = text.find(sought), 0, 0
        while at >= 0:
            word += text.count(b" ", done, at)
            out.append((label, word))
            at, done = text.find(sought, at + 1), at
    return sorted(out, key=lambda p: p[1])


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            n: Counter = Counter()
            for t in b["text"]:
                n.update(filter(vocabulary.__contains__, folded_words(t)))
            yield pd.DataFrame({"word": list(n), "n": list(n.values())})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.95,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``phrases`` (places of fixed phrases) and ``licenses``
    (matching blocks) to every row."""
    vocabulary = frozenset(w for t in templates.values() for w in folded_words(t))
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text), threshold)
    phrases = dict(phrases)

    @F.pandas_udf(f"struct<n_words:bigint,phrases:array<{PLACE}>,licenses:array<{MATCH}>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = folded_words(t)
            places = [{"label": p, "start": i} for p, i in phrase_places(words, phrases)]
            blocks = [dict(zip(("label", "start", "end", "containment"), m)) for m in index.matches(words)]
            rows.append((len(words), places, blocks))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "licenses"])

    added = ["n_words", "phrases", "licenses"]
    out = docs.withColumn("__found", scan(F.col(text)))
    return out.withColumns({c: F.col(f"__found.{c}") for c in added}).drop("__found")
