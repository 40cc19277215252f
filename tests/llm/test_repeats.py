"""Repeated passages against a brute-force statement of the rule."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from loadwright.llm import arrays as A
from loadwright.llm import repeats, suffix_buckets
from loadwright.llm.suffix_buckets import without_repeated_bytes
from loadwright.llm.suffix_trees import without_repeated_passages


def expected(rows, units_of, window):
    first, out = {}, []
    for id_, text in sorted(rows, key=lambda r: r[0]):
        u = units_of(text or "")
        for p in range(len(u) - window + 1):
            first.setdefault(tuple(u[p : p + window]), id_)
    for id_, text in rows:
        u = units_of(text or "")
        gone = set()
        for p in range(len(u) - window + 1):
            if first[tuple(u[p : p + window])] < id_:
                gone |= set(range(p, p + window))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((id_, len(u), len(gone), spans, [x for i, x in enumerate(u) if i not in gone]))
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(70)) for _ in range(4)]
    texts = [" ".join([word(), rng.choice(passages)[rng.randint(0, 60) :], word(), *rng.choice(passages).split()[: rng.randint(5, 70)], word()]) for _ in range(40)]
    texts += [None, "", " \t\n", "x " * 300, "y" + "x " * 200, passages[0], passages[0], "\n".join(passages)]
    rows = list(enumerate(texts))
    return rows + [rows[0], rows[3]]  # repeated rows count as one document


@pytest.mark.parametrize("frequent", [1000, 3])
def test_words_and_bytes(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, n_removed int")
    got = without_repeated_passages(docs, carry=["kept"])
    assert {r["carried"]["kept"] for r in got.collect()} == {"x"}
    got = sorted((r["id"], r["n_units"], r["n_removed"], r["n_spans"], bytes(r["kept"]).split()) for r in got.collect())
    assert got == expected(rows, lambda t: t.encode().split(), 50)
    got = sorted((r["id"], r["n_units"], r["n_removed"], r["n_spans"], list(bytes(r["kept"]))) for r in without_repeated_bytes(docs).collect())
    assert got == expected(rows, lambda t: list(t.encode()), 50)


def test_whitespace_between_kept_words_stays(spark):
    passage = "".join(f"p{i}\r\n" for i in range(60))
    code = "\n  def f():\r\n\r\n\treturn  1\n\n"
    rows = [(1, passage, 7), (2, code, 7), (3, None, None), (4, " \n ", 7), (5, f"  a\n\n    b\t\t{passage}  c\r\n\r\nd\n", 7), (6, "e  " + passage, 7), (7, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    cut = {5: "  a\n\n    b\t\tc\r\n\r\nd\n", 6: "e  "}
    assert got == {i: (cut[i], len(cut[i])) if i in cut else (t, n) for i, t, n in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(docs).count() == without_repeated_bytes(docs).count() == 0


def test_buckets_grow_with_the_input(spark, monkeypatch):
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, rng.randbytes(1500).hex()) for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(suffix_buckets, "SPLITTERS", 16)
    counts = []
    for size in (1 << 20, 10_000, 1000):
        monkeypatch.setattr(suffix_buckets, "BLOCK_BYTES", size)
        counts.append(len(np.unique(suffix_buckets.sampled_splitters(docs, "doc_id", "text", 50))))
    assert counts[0] < 40 and counts[1] > 2 * counts[0] and counts[2] > 5 * counts[1]


def test_common_leading_bytes_fill_several_buckets():
    lead = np.append(np.full(9000, 500, np.uint64), np.arange(1000, dtype=np.uint64))
    codes = np.arange(10_000, dtype=np.uint64) // np.uint64(2)
    found = suffix_buckets.buckets(lead, codes, np.sort(lead)[::50], 100)
    assert np.bincount(found).max() < 400 and found.min() >= 0 and found.max() < 100
    assert (found[:9000:2] == found[1:9000:2]).all()  # equal anchors stay together


def test_fingerprints_of_long_inputs_need_little_more_than_their_own_memory():
    units = np.tile(A.byte_codes(), 4000)
    tracemalloc.start()
    codes = A.gram_codes(units, 24)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(codes) == len(units) - 23 and peak < 1.5 * codes.nbytes
    assert len(set(codes[:256])) == 256 and (codes == np.resize(codes[:256], len(codes))).all()
    windows = A.window_codes(codes, 24, 50, np.arange(len(units) - 49))
    assert len(set(windows[:256])) == 256 and (windows == np.resize(windows[:256], len(windows))).all()
