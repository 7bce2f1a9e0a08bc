"""The corpus operators against brute-force readings of their rules, on small
rows made up for the tests: odd values, ties, repeats, long texts and clashing
column names."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brewlake.llm import (
    backoff_lm,
    decontamination,
    language_id,
    line_templates,
    quality_rules,
    secret_ledger,
    simhash,
    source_mix,
    suffix_dedup,
    url_aliases,
)
from brewlake.llm.common import global_rank
from brewlake.llm.components import component_roots
from brewlake.llm.suffix_groups import suffix_array

RNG = random.Random(5)
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{RNG.randrange(vocabulary)}" for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and non-ASCII texts."""
    base = words(120)
    return [None, "", " \t\n ", "One", base, base, base + " end", words(40) + "\n" + base, "é🍺 " * 60, "a" * 900, words(30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i) for i, t in enumerate(odd_texts())]
    rows += [rows[4], (None, "no key here", "en", "s1", 0)]
    return spark.createDataFrame(rows, DOCS)


def test_every_operator_accepts_an_empty_table(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    stats = quality_rules.text_statistics(none)
    assert quality_rules.apply_cutoffs(stats, quality_rules.risk_cutoffs(stats, labels)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeated(none).count() == 0
    assert backoff_lm.score_texts(none).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert decontamination.find_benchmark(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    sized = none.select("source", source_mix.draw("doc_id", "text", 1).alias("draw"), F.lit(1).alias("size"))
    assert source_mix.plan_mix(sized, source_mix.cyclic_weights(none, [1.0])).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_aliases.judge_urls(pages, []).count() == 0
    assert language_id.identify_languages(language_id.page_evidence(pages), none, ["page_id"]).count() == 0


def test_suffix_array_sorts_suffixes():
    for _ in range(3000):
        x = [RNG.randrange(RNG.choice([1, 2, 4])) for _ in range(RNG.randrange(16))]
        assert suffix_array(x) == sorted(range(len(x)), key=lambda i: x[i:])


@pytest.mark.parametrize("busy", [20_000, 1])
def test_repeated_passages_match_brute_force(spark, docs, monkeypatch, busy):
    monkeypatch.setattr(suffix_dedup, "BUSY", busy)
    shared = words(60)
    more = [(100 + i, words(15) + shared[i:] + words(15), "en", "s", 0) for i in range(12)]
    rows = docs.union(spark.createDataFrame(more, DOCS)).withColumn("kept", F.lit("clash"))
    data = [(r.text or "").encode() for r in rows.select("text").collect()]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    got = suffix_dedup.remove_repeated(rows).select("kept").collect()
    assert Counter(bytes(r.kept) for r in got) == Counter(expected)


def test_fingerprint_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 40)
    centres = [RNG.getrandbits(64) for _ in range(30)]
    fps = {c ^ sum(1 << b for b in RNG.sample(range(64), RNG.randrange(7))) for c in centres for _ in range(25)}
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), 4)
    roots = {r.node: r.root for r in component_roots(links, "a", "b").collect()}
    expected = {f: f for f in signed}
    for f in signed:
        todo = [f] if expected[f] == f else []
        for g in todo:
            near = [h for h in signed if (h ^ g) & ((1 << 64) - 1) and ((h ^ g) & ((1 << 64) - 1)).bit_count() <= 4]
            todo += [h for h in near if h not in todo]
        for g in todo:
            expected[g] = min(todo)
    assert {f: roots.get(f, f) for f in signed} == expected


def test_near_duplicates_of_odd_texts(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[0].fingerprint == got[1].fingerprint == "0" * 16
    assert got[0].component_id == got[2].component_id == 0
    assert got[5].component_id == 4


def test_one_row_of_each_near_duplicate_group_stays(spark):
    copied, other, last = words(80), words(80), words(80)
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (None, last), (None, last)]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, copied), (2, other), (None, last), (None, last)])


def test_benchmark_passages_match_brute_force(spark, docs):
    base = docs.where("doc_id = 4").first().text
    items = [(1, " ".join(base.split()[10:40]).upper()), (2, "ONE"), (3, None), (None, words(20)), (1, words(14))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench).collect()}
    assert (once[4].n_words, once[4].n_hit, once[4].items) == (120, 30, ["1"])
    assert (once[3].n_hit, once[3].items, once[0].n_words) == (1, ["2"], 0)
    passes = {r.doc_id: r for r in decontamination.find_benchmark(docs, bench, max_words=40).collect()}
    assert {k: (v.n_words, v.n_hit, v.items) for k, v in once.items()} == {
        k: (v.n_words, v.n_hit, v.items) for k, v in passes.items()
    }


def test_secrets_are_scanned_once_per_content_and_version(spark, docs, tmp_path):
    # Made-up credentials.
    rows = [(1, "Token: 'abcdef12' x", "", "", 0), (2, "AKIA" + "Q" * 16, "", "", 0), (3, "secret=abc " + "0f" * 12, "", "", 0)]
    made = docs.union(spark.createDataFrame(rows * 2, DOCS))
    ledger = secret_ledger.SecretLedger(spark, str(tmp_path / "ledger"))
    got = ledger.scan(made).where("size(spans) > 0").select(secret_ledger.span_list(F.col("spans")).alias("s")).collect()
    assert Counter(r.s for r in got) == {"assign:0:16": 2, "access:0:20": 2, "hex:11:35": 2, "hex:0:900": 1}
    scanned = ledger.entries().count()
    assert scanned == made.select(F.coalesce("text", F.lit(""))).distinct().count()
    ledger.scan(made)
    assert ledger.entries().count() == scanned
    newer = secret_ledger.SecretLedger(spark, ledger.path, version="next")
    newer.scan(made)
    assert newer.entries().count() == scanned


def test_statistics_and_cutoffs(spark, docs):
    for r in quality_rules.text_statistics(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    junk = " ".join(["###"] * 5 + [f"x{i}" for i in range(40)])
    rows = [(i, junk if i % 5 == 0 else words(45), "en", "s", 0) for i in range(4000)]
    many = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(4000)], "doc_id long, quality int")
    stats = quality_rules.text_statistics(many)
    cutoffs = quality_rules.risk_cutoffs(stats, labels)
    assert [(r.stratum, r.lost, r.caught) for r in cutoffs.collect()] == [("en", 0, 800)]
    kept = quality_rules.apply_cutoffs(stats, cutoffs).groupBy((F.col("doc_id") % 5 == 0).alias("junk"), "kept").count()
    assert {(r.junk, r.kept): r["count"] for r in kept.collect()} == {(True, False): 800, (False, True): 3200}


def test_small_strata_lose_their_junk_too(spark):
    junk = " ".join(["###"] * 5 + [f"x{i}" for i in range(40)])
    rows = [(i, junk if i < 100 else words(45), "de", "s", 0) for i in range(500)]
    rows += [(1000 + i, junk if i < 500 else words(45), "en", "s", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(t != junk)) for i, t, *_ in rows], "doc_id long, quality int")
    stats = quality_rules.text_statistics(docs)
    kept = quality_rules.apply_cutoffs(stats, quality_rules.risk_cutoffs(stats, labels)).where("kept")
    assert {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()} == {"de": 400, "en": 2500}


def test_statistics_of_symbols_and_lines_and_the_base_check(spark, docs):
    made = ["a #b# $1 <c|d> 100%\n\n a #b# \n a #b# \n a #b#\n", words(19), words(20), "one two three four " * 9, "x\n\t\nx\ny\ny\nx"]
    rows = docs.union(spark.createDataFrame([(50 + i, t, "en", "s", 0) for i, t in enumerate(made)], DOCS))
    for r in quality_rules.text_statistics(rows).collect():
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in r.text or "")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_binomial_tail(spark):
    from math import comb

    rows = [(k, n) for n in (5, 60, 400) for k in range(0, 8, 2) if k < 0.05 * n]
    df = spark.createDataFrame(rows, "k long, n long").withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05))
    for r in df.collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1)))


def test_mix_meets_targets(spark):
    rows = [(i, words(RNG.choice([20, 50, 400])), "en", [None, "a", "b"][min(2, i % 8)], 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("draw", source_mix.draw("doc_id", "text", 3))
    sized = docs.withColumn("size", source_mix.word_count(F.col("text")))
    plan = source_mix.plan_mix(sized, source_mix.cyclic_weights(sized, [5.0, 2.0, 1.0]))
    got = source_mix.apply_mix(sized, plan).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("size"),
        F.max("copies").alias("most"),
    ).collect()
    assert sum(r.target for r in got) == pytest.approx(sum(r["size"] for r in got))
    for r in got:
        assert r.target <= 3 * r["size"] + 1e-6 and r.most <= 3
        assert abs(r.taken - r.target) <= 30


def test_aliases_inherit_decisions(spark):
    pages = [
        (1, "http://Bad.org/x#top", '<link rel="canonical" href="/main">'),
        (2, "http://bad.org/main", None),
        (3, "http://other.org/a", "<meta http-equiv=refresh content='0; url=http://blocked.net/p'>"),
        (4, "http://third.org/", '<link href="http://blocked.net/p" rel=canonical>'),
        (5, "http://free.org", '<link rel=canonical href="http://good.com/">'),
        (6, None, "<p>"),
        (7, "no address", ""),
    ]
    rules = [url_aliases.Rule("block", "blocked.net"), url_aliases.Rule("block", "bad.org", "/main"), url_aliases.Rule("allow", "good.com")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    known = spark.createDataFrame([("http://free.org", "http://blocked.net/p2")], "source string, target string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_aliases.judge_urls(df, rules, known).collect()}
    assert got == {
        1: (None, "block"), 2: ("bad.org/main", "block"), 3: (None, "block"), 4: (None, "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_links_are_resolved_like_a_browser_does(spark):
    links = {
        "next?a=1&amp;b=2": "http://a.org/x/next?a=1&b=2", "?id=1": "http://a.org/x/page?id=1", "../up/./b": "http://a.org/up/b",
        "../../../c/..": "http://a.org/", "#top": "http://a.org/x/page?q=/../", "//B.org": "http://b.org/", "/d/": "http://a.org/d/",
    }
    rows = [("http://A.org/x/page?q=/../#f", f'<link rel=canonical href="{link}">') for link in links]
    found = url_aliases.page_links(spark.createDataFrame(rows, "url string, html string"))
    got = found.select(*[url_aliases.address(F.col(c)).alias(c) for c in ("source", "target")]).collect()
    assert {r.source for r in got} == {"http://a.org/x/page?q=/../"} and sorted(r.target for r in got) == sorted(links.values())


def test_components_match_union_find(spark):
    edges = [(RNG.randrange(300), RNG.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    root = {n: n for e in edges for n in e}
    for _ in range(len(root)):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = component_roots(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in edges)}


def test_language_model_scores_by_words_before(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["red", "Red", "fish", "blue", "sea", f"w{i % 9}"]) for _ in range(i % 13)) for i in range(300)]
    rows = [(i, t or None) for i, t in enumerate(texts)] + [(None, "red sea"), (7, texts[7]), (8, "never seen")]
    tokens = [["\n", *(t or "").lower().split(), "\n"] for _, t in rows]
    train = [t for t, (i, _) in zip(tokens, rows) if i is not None and zlib.crc32(str(i).encode()) % 10]
    words, pairs = Counter(w for t in train for w in t[1:]), Counter(p for t in train for p in zip(t, t[1:]))
    arcs = {p: n for p, n in pairs.items() if n > 1}
    below = words.total() + 0.1 * (len(words) + 1)

    def share(before, word):
        fail = 1 - sum(n for (b, _), n in arcs.items() if b == before) / (words[before] + 1)
        return arcs.get((before, word), 0) / (words[before] + 1) + fail * (words[word] + 0.1) / below

    for before in ("red", "w3", "\n", "never"):
        assert sum(share(before, w) for w in [*words, "unknown"]) == pytest.approx(1)
    got = backoff_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    wanted = Counter((i, round(sum(math.log10(share(*p)) for p in zip(t, t[1:])), 6)) for (i, _), t in zip(rows, tokens))
    assert Counter((r.doc_id, round(r.score, 6)) for r in got) == wanted


def test_language_model_counts_in_parts_of_even_size(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["the", f"w{rng.randrange(40)}"]) for _ in range(i % 30))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = backoff_lm.score_texts(docs).collect()
    monkeypatch.setattr(backoff_lm, "BLOCK", 1000)
    parts = {r.doc_id: r for r in backoff_lm.score_texts(docs).collect()}
    assert len(parts) == len(whole) == 300
    for r in whole:
        assert parts[r.doc_id][:5] == r[:5] and parts[r.doc_id][5:] == pytest.approx(r[5:])
    # The followers of one frequent word are not counted in one place.
    codes, _ = backoff_lm.token_codes(pa.chunked_array([[" ".join(f"the w{i}" for i in range(8000))]]))
    sizes = [len(part) for (part,) in backoff_lm.split(np.unique(backoff_lm.pairs_of(codes)[1::2]), 8)]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)


def test_language_model_beats_single_words_on_new_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = backoff_lm.score_texts(docs).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert held[0] > 0.98 * held[1]


def test_templates_recur_across_documents(spark):
    rows = [(i, f"{words(12)}\nserver {i} restarted after failure code {i * 7}\n{words(9)}", "en", "s", 0) for i in range(30)]
    rows += [(100, None, "en", "s", 0), (101, "short line", "en", "s", 0)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[i].n_dropped for i in (0, 1, 29, 100, 101)] == [0, 1, 1, 0, 0]
    assert got[1].text == "\n".join(rows[1][1].split("\n")[::2]) and got[100].text is None


def dropped_lines(spark, lines: list[str], **options) -> list[int]:
    """``n_dropped`` of documents that hold one of the lines and a line of their own."""
    rows = [(i, f"{line}\n{words(9)}", "en", "s", 0) for i, line in enumerate(lines)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS), **options)
    return [r.n_dropped for r in out.orderBy("doc_id").collect()]


def test_lines_that_only_begin_alike_stay(spark):
    assert sum(dropped_lines(spark, [f"This is a {chr(97 + i)}x {chr(97 + i)}y." for i in range(20)])) == 0
    assert sum(dropped_lines(spark, [f"This is a {chr(97 + i)}x" for i in range(20)])) == 0


def test_sentences_that_share_function_words_stay(spark):
    # Made-up sentences.
    things = ["picture", "map", "story", "photo", "name", "song", "part", "view", "plan", "model", "copy", "list"]
    places = ["sea", "town", "king", "house", "river", "valley", "moon", "north", "road", "forest", "island", "bridge"]
    seasons = ["spring", "summer", "autumn", "winter"]
    assert sum(dropped_lines(spark, [f"This is a {t} of the {p}" for t, p in zip(things, places)])) == 0
    assert sum(dropped_lines(spark, [f"He was born in {p.title()} in the {seasons[i % 4]}" for i, p in enumerate(places)])) == 0


def test_long_lines_recur_from_the_second_text_on(spark):
    assert dropped_lines(spark, [words(51)] * 3) == [0, 1, 1]
    assert dropped_lines(spark, [words(50)] * 3) == [0, 0, 0]


def test_short_and_numeric_lines_recur_by_their_exact_words(spark):
    lines = ["All rights reserved."] * 12 + ["10 20 30 40 50"] * 12 + [f"{i} {i + 1} {i + 2} {i + 3} 7" for i in range(12)] + [" "] * 12
    assert dropped_lines(spark, lines) == [0, *[1] * 11, 0, *[1] * 11, *[0] * 24]


def test_templates_are_found_among_other_lines_of_their_leaf(spark):
    # Made-up names and sentences.
    names = [f"This is a post by {chr(97 + i)}nna {chr(97 + i)}mith" for i in range(12)]
    photos = [f"This is a photo from {chr(97 + i)}ome {chr(97 + i)}treet" for i in range(12)]
    others = [f"This is a {' '.join(chr(97 + i % 26) + chr(97 + i // 26) + c for c in 'wxyz')}" for i in range(60)]
    assert dropped_lines(spark, names + photos + others) == [0, *[1] * 11, 0, *[1] * 11, *[0] * 60]


def test_languages_by_text_and_surroundings(spark):
    # Made-up languages with their own letters.
    def say(letters, n):
        return " ".join("".join(RNG.choices(letters, k=5)) for _ in range(n))

    labelled = [(say("abcdef", 40), "xx") for _ in range(60)] + [(say("uvwxyz", 40), "yy") for _ in range(60)]
    pages = [(i, f"http://a{i % 5}.{'xx' if i % 2 else 'yy'}/", f"<html lang={'xx' if i % 2 else 'yy'}><p>{say('abcdef' if i % 2 else 'uvwxyz', 20)}") for i in range(60)]
    pages += [(60, "http://new.xx/", "<html lang=xx>"), (61, None, None)]
    evidence = language_id.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r.lang for r in language_id.identify_languages(evidence, spark.createDataFrame(labelled, "text string, lang string"), ["page_id"]).collect()}
    assert all(got[i] == ("xx" if i % 2 else "yy") for i in range(60)) and got[60] == "xx" and got[61] is not None


def test_texts_without_evidence_do_not_vote(spark):
    # A made-up host of which nearly all pages are empty.
    labelled = spark.createDataFrame([("abc abd acb", "aa"), ("xyz xzy yxz", "zz")] * 30, "text string, lang string")
    pages = [(i, "http://a.org/", "<html lang=zz>" if i % 2 else "") for i in range(3000)] + [(9000, "http://a.org/x", "<html lang=zz><p>xyz yxz xzy</p>")]
    evidence = language_id.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = language_id.identify_languages(evidence, labelled, ["page_id"]).where("page_id in (1, 9000)").collect()
    assert {r.page_id: r.lang for r in got} == {1: "zz", 9000: "zz"}


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) >= 20")
    held = docs.where("doc_id % 5 = 0").select("doc_id", F.col("lang").alias("truth"), "text", *[F.lit(None).cast("string").alias(c) for c in ("declared", "host", "suffix")])
    got = language_id.identify_languages(held, docs.where("doc_id % 5 != 0"), ["doc_id", "truth"])
    right, total = got.agg(F.count_if(F.col("lang") == F.col("truth")), F.count("*")).first()
    assert total > 150 and right >= 0.95 * total


def test_steps_of_a_comparison_keep_meetings_whole():
    meeting = np.random.default_rng(2).integers(0, 40, 500)
    table = pa.table({"meeting": meeting, "data": [b"x" * 20_000] * 500})
    steps = [t["meeting"].to_pylist() for t in suffix_dedup.steps_of(table)]
    assert len(steps) > 5 and sorted(sum(steps, [])) == sorted(meeting.tolist())
    assert sum(len(set(s)) for s in steps) == len(set(meeting.tolist()))
    assert list(suffix_dedup.steps_of(table.slice(0, 0))) == []


def test_global_rank(spark):
    values = [RNG.randrange(10**6) for _ in range(500)]
    df = spark.createDataFrame([(str(v),) for v in set(values)] + [(None,)], "v string")
    got = {r.v: r["rank"] for r in global_rank(df, "v").collect()}
    assert got == {v: i for i, v in enumerate([*sorted({str(v) for v in values}), None])}
