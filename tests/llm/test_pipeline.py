"""The corpus pipeline from end to end, on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string, toxic_score string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.fixture()
def tables(spark, scratch):
    """Ordinary documents, a near copy, a toxic text, a benchmark question, null and empty texts, and clashing columns."""
    rng = random.Random(2)
    texts = {i: f"all rights kept\n{sentence(rng, 60)}" for i in range(80)}
    texts[100] = texts[3].rsplit(" ", 1)[0]
    texts |= {200 + i: f"{sentence(rng, 30)} scum vermin idiots {sentence(rng, 5)}" for i in range(60)}
    question = sentence(rng, 30)
    texts |= {300: f"{sentence(rng, 20)} {question} {sentence(rng, 20)}", 301: None, 302: ""}
    labels = [(i, 1, int(200 <= i < 260)) for i in texts]
    docs = [(i, t, "en", "site", len(t or ""), "mine", "mine") for i, t in texts.items()]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), DOCS)
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["toxicity"]) == {*range(80), 100, 300, 301, 302}
    assert "all rights kept" not in left["line dedup"][5].text and left["line dedup"][5].lines_dropped == "mine"
    assert set(left["toxicity"]) == set(left["line dedup"])
    assert set(left["near dedup"]) == {*range(80), 300, 301}
    assert set(left["decontamination"]) == {*range(80), 301}
    encoded = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in encoded} == {*range(80), 301}


def test_empty_tables(spark, tables, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
