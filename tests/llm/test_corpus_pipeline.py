"""The five stages of the corpus pipeline in a row."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, some full of symbols, a near copy, a shared passage and a leaked benchmark item."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randint(0, 9000)}" for _ in range(n)]
    texts = {i: "  ".join(words(90)) + "\n\n  end" for i in range(160)}
    texts |= {i: " ".join(w + "##" for w in words(90)) for i in range(160, 200)}
    passage, question = " ".join(words(60)), " ".join(words(20))
    texts[300] = texts[5] + " again"
    texts[301], texts[302] = (" ".join([*words(80), passage, *words(80)]) for _ in range(2))
    texts[303] = " ".join([*words(80), question, *words(80)])
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ([(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()] + [(400, None, None, None, None)], COLUMNS),
        "labels": ([(i, int(i < 160), 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{path}/{name}.parquet")
    return str(path), texts, passage


def test_stages_take_effect(spark, folder):
    path, texts, passage = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, path).cache()
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(range(160)) | {301, 302, 303}
    assert kept["quality rules"].keys() == clean | {300}
    assert kept["near duplicates"].keys() == clean
    assert passage in kept["repeated passages"][301] and passage not in kept["repeated passages"][302]
    last = kept["benchmark decontamination"]
    assert last.keys() == clean - {303}
    assert all(last[i] == texts[i] for i in last if i != 302)


def test_whole_run(spark, folder):
    mix = corpus_pipeline.run(spark, folder[0])
    ids = {r["doc_id"] for r in mix.collect()}
    assert mix.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert ids and ids <= set(range(160)) | {301, 302}
    assert {r["source"] for r in mix.select("source").distinct().collect()} == {"a", "b"}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
