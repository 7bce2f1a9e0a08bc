"""Licence notices against a brute-force reading of all blocks and templates, on
rows made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from brewlake.llm import license_scan
from brewlake.llm.license_scan import PHRASES, TEMPLATES, find_licenses

RNG = random.Random(3)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def mixed_text(n: int) -> str:
    """Words of notices among others, so that blocks come close to the threshold."""
    notice = words_of(RNG.choice(list(TEMPLATES.values())))
    filler = [RNG.choice(["the", "of", "license", "Straße", "7", "mit", f"x{RNG.randrange(50)}"]) for _ in range(n)]
    kept = [w for w in notice if RNG.random() > 0.04]
    at = RNG.randrange(n)
    return " ".join(filler[:at] + kept + filler[at:])


def test_blocks_and_phrases_match_brute_force(spark):
    texts = [mixed_text(RNG.choice([5, 60, 300])) for _ in range(150)]
    texts += [None, "", " \n", "CC-by cc by CC BY-NC", "All RIGHTS\n reserved. all rights", "Ü" * 5000, mixed_text(20_000)]
    rows = [(i if i % 9 else None, t, 1) for i, t in enumerate(texts)] + [(1, texts[1], 1)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), threshold=0.9).collect()
    assert len(got) == len(rows)
    hits = 0
    for r in got:
        words = words_of(r.text)
        places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        blocks = set()
        for label, template in TEMPLATES.items():
            own, step = set(words_of(template)), 1
            while step < len(words_of(template)):
                step *= 2
            for k in range(max(1, -(-len(words) // step))):
                block = words[k * step : (k + 2) * step]
                if len(own & set(block)) >= 0.9 * len(own) - 1e-9:
                    blocks.add((label, k * step, k * step + len(block), len(own & set(block)) / len(own)))
        assert r.n_words == len(words)
        assert sorted((p["start"], p["label"]) for p in r.phrases) == sorted(places)
        assert {tuple(m) for m in r.licenses} == blocks
        hits += len(blocks)
    assert hits > 100


def test_versions_are_told_apart(spark):
    rows = [(1, TEMPLATES["gpl-3.0"]), (2, TEMPLATES["gpl-2.0"]), (3, "Mit der Lizenz under the license")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.l for r in found.select("doc_id", F.col("licenses.label").alias("l")).collect()} == {
        1: ["gpl-3.0"],
        2: ["gpl-2.0"],
        3: [],
    }


def test_no_documents_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License")], "doc_id long, text string")
    assert find_licenses(docs.limit(0)).count() == 0
    assert find_licenses(docs, templates={}).first().licenses == []
    assert find_licenses(docs, templates={"none": " . "}).first().licenses == []
    assert license_scan.phrase_places([], PHRASES) == []
