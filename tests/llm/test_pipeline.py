"""The corpus pipeline on a folder of tables made up for the test: every stage's
decisions take effect, and odd rows pass through."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(6)
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int) -> str:
    return " ".join(f"w{RNG.choice('abcdefgh')}{RNG.choice('ijklmnop')}{RNG.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    passage, copied = words(30), words(60)
    texts = {i: words(40) + f"\nPosted from my phone in room {i}" for i in range(300)}
    texts |= {i: " ".join(["###"] * 9 + [words(30)]) for i in range(300, 350)}
    texts |= {400: copied, 401: copied, 402: f"{passage} {words(20)}", 403: None, 404: "", 405: words(3)}
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(350)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "pipeline")
        assert docs.columns == columns, name
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = set(range(300)) | {400, 401, 402}
    assert ids == [good, good, good - {401}, good - {401, 402}]
    kept = {r.doc_id: r for r in docs.collect()}
    assert "phone" in kept[0].text and not any("phone" in kept[i].text for i in range(1, 300))
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_the_whole_run_mixes_what_is_left(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*DOCS.replace(",", "").split()[::2], "copy"]
    rows = got.collect()
    assert {r.doc_id for r in rows} <= set(range(300)) | {400} and len({r.doc_id for r in rows}) > 150
    assert max(r["copy"] for r in rows) <= 3 and len({(r.doc_id, r["copy"]) for r in rows}) == len(rows)


def test_stages_accept_empty_tables_and_null_columns(spark, folder):
    odd = spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, None, None, None, None)], DOCS)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, odd.limit(0), folder).count() == 0
        step(spark, odd, folder).collect()
