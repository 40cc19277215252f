"""Shards of nearly equal size: every document once, sizes near their share, slots without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from loadwright.io import fresh_dir
from loadwright.llm import queries, shards

DOCS = "doc_id long, text string, shard string, size string"


def made_up_docs(rng: random.Random, n: int) -> list[tuple]:
    texts = ["x" * rng.randint(0, 400) for _ in range(n)]
    rows = [(i, t if i % 3 else "one text in many copies", "s", "z") for i, t in enumerate(texts)]
    return rows + [(n, None, None, None), (n + 1, "", "s", "z"), (None, "no id", "s", "z"), rows[1], rows[1]]


def test_sizes_are_near_equal(spark, monkeypatch):
    rows = made_up_docs(random.Random(2), 5000)
    docs = spark.createDataFrame(rows, DOCS)
    size = lambda t: len((t or "").encode()) + shards.ROW_BYTES
    total, largest = sum(size(r[1]) for r in rows), max(size(r[1]) for r in rows)
    for part_rows in (shards.PART_ROWS, 20):  # few and many parts in a shard
        monkeypatch.setattr(shards, "PART_ROWS", part_rows)
        got = shards.sharded(docs, 7).collect()
        assert sorted((r["id"], r["size"], r["text_crc32"]) for r in got if r["id"] is not None) == sorted(
            (r[0], size(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows if r[0] is not None
        )
        held = defaultdict(list)
        for r in got:
            held[r["shard"]].append(r)
        assert sorted(held) == list(range(7)) and len(got) == len(rows)
        for members in held.values():
            assert sorted(r["slot"] for r in members) == list(range(len(members)))
            assert abs(sum(r["size"] for r in members) - total / 7) <= largest + 0.002 * total / 7
    assert {tuple(r) for r in got} == {tuple(r) for r in shards.sharded(docs.repartition(3), 7).collect()}


def test_boundaries_are_the_nearest_ones(spark):
    """With no tolerance each boundary is the one nearest to its target among all places between rows."""
    rng = random.Random(4)
    rows = [(rng.choice([rng.randint(-(2**63), 2**63 - 1), rng.randint(0, 50)]), rng.randint(1, 1000)) for _ in range(300)] + [(5, 70)] * 40
    bounds = shards.splitters(spark.createDataFrame(rows, "key long, size long"), 6, 0)
    total, below = sum(s for _, s in rows), lambda bound: sum(s for k, s in rows if k < bound)
    places = {below(k) for k, _ in rows} | {total}
    assert [abs(below(b) - total * i / 6) for i, b in enumerate(bounds, 1)] == [min(abs(p - total * i / 6) for p in places) for i in range(1, 6)]
    keys = spark.createDataFrame(rows, "key long, size long").select("key", shards.shard_of(F.col("key"), bounds).alias("shard"))
    assert all(r["shard"] == sum(b <= r["key"] for b in bounds) for r in keys.collect())


def test_few_and_no_documents(spark):
    one = spark.createDataFrame([(1, "a long text", "s", "z")], DOCS)
    assert [r["slot"] for r in shards.sharded(one, 40).collect()] == [0]
    assert shards.sharded(one.limit(0), 40).collect() == []


def test_written_shards_hold_whole_documents(spark):
    docs, path = spark.createDataFrame(made_up_docs(random.Random(3), 500), DOCS), fresh_dir(spark, "shards")
    shards.write_shards(docs, path, 5)
    back = spark.read.parquet(path)
    assert back.select("document.*").exceptAll(docs).isEmpty() and back.count() == docs.count()
    placed = {(r["id"], r["text_crc32"]): r["shard"] for r in shards.sharded(docs, 5).collect()}
    assert all(placed[r["document"]["doc_id"], zlib.crc32((r["document"]["text"] or "").encode())] == r["shard"] for r in back.collect())


def test_shards_of_a_folder(spark, odd_dir):
    out = queries.document_shards(spark, odd_dir)
    assert out.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    assert out.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
