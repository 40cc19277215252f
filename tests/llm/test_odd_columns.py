"""Large ids, and documents whose columns are named like those that the operators use."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from loadwright.llm import chat_format, decontamination, mixing

CLASHING = ["_id", "_source", "_code", "_spans", "shards", "mix_shard", "copy", "doc", "id", "size"]


def test_conversations_with_large_ids_stay_apart(spark):
    # Made-up turns; floats can't tell the first two ids apart.
    rows = [(i, 0, "user", f"question {n}") for n, i in enumerate([2**60 + 1, 2**60 + 2, None, -(2**62) - 1])]
    segments = chat_format.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1))
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"]) for r in chat_format.digests(segments).collect()}
    assert got == {i: (1, hashlib.sha256(f"user\n{text}\n".encode()).hexdigest()) for i, _, _, text in rows}


def documents(spark):
    rows = [(i, f"some words of document {i} SHORT-item end", "ab"[i % 2]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.select("*", *[F.lit(c).alias(c) for c in CLASHING])


def test_mix_keeps_clashing_columns(spark):
    docs = documents(spark)
    mix = mixing.shuffled_copies(docs)
    assert mix.columns == [c for c in docs.columns if c != "mix_shard"] + ["mix_shard"]
    assert all(r["shards"] == "shards" and r["copy"] == "copy" and r["text"].split()[4] == str(r["doc_id"]) for r in mix.collect()) and not mix.isEmpty()


def test_decontamination_keeps_clashing_columns(spark):
    bench = spark.createDataFrame([(1, "short item")], "item_id long, text string")
    cut = decontamination.decontaminated(documents(spark), bench, spans=True)
    assert {(r["text"], r["_spans"]) for r in cut.collect()} == {(f"some words of document {i} end", "_spans") for i in range(20)}
