"""Aligned tokens against whole texts tokenized at once and all pairs of overlapping tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from loadwright.io import read_table
from loadwright.llm import queries, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [
    None, "", " ", "\n", "a", "two  spaces", " leading and trailing ", "tabs\t and \n\n lines ", "no break     space", "▁sign", "<|endoftext|> <s> </s> <unk> <0x41>",
    "日本語のテキスト 😀 👩‍👩‍👧", "ﬁ ① Å é", "x" * 3000, "\x00 \x1c \x85   y", "I'll don't 's 12345 3.14", "word " * 50, "नमस्ते दुनिया", "　wide　space",
]  # made up to be hard to tokenize


@pytest.fixture(scope="module")
def pair():
    return token_alignment.TokenizerPair(*(open(f, "rb").read() for f in FILES))


def spans(ids, texts):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(texts[i])))
        at += len(texts[i])
    return out


def plain_links(pair, rows) -> Counter:
    """Expected result rows for documents, from whole texts."""
    found, counts = [], Counter()
    for id_, text in rows:
        a = spans(pair.a.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes) if text else []
        b = spans(pair.b.encode(text), pair.b_bytes) if text else []
        if any(b"".join(t[i] for i, _, _ in s) != (" " + text).encode() for s, t in ((a, pair.a_bytes), (b, pair.b_bytes)) if text):
            a = b = []
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else ""
        found.append((id_, len(a), len(b), len(groups), links, digest))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return Counter((i, a, b, g, len(ls), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls), d) for i, a, b, g, ls, d in found)


def test_odd_texts(spark, pair, monkeypatch):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "two  spaces"), (3, "two  spaces")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, block string, pair int")
    want = plain_links(pair, rows)
    assert sum(r[1] == 0 for r in want) > 2
    for most in (token_alignment.CHUNKS, 3):  # one block for a task, and many
        monkeypatch.setattr(token_alignment, "CHUNKS", most)
        assert Counter(tuple(r) for r in token_alignment.token_links(docs, *FILES).collect()) == want


def test_documents_of_a_folder(spark, odd_dir, pair):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect() if len(r["text"] or "") < 3000]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in token_alignment.token_links(docs).collect()) == plain_links(pair, rows)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert queries.token_links(spark, odd_dir).columns == names


def test_groups_lie_between_common_ends():
    rng = random.Random(1)
    for _ in range(300):
        end = rng.randint(1, 40)
        a, b = (sorted({end, *(rng.randint(1, end) for _ in range(rng.randint(0, 12)))}) for _ in range(2))
        tokens = token_alignment.Tokens(np.array(a), np.array(a), np.array([len(a)]), np.array(b), np.array(b), np.array([len(b)]))
        for ends, last in zip((a, b), token_alignment.last_of_groups(tokens)):
            assert [e for e, x in zip(ends, last) if x] == sorted(set(a) & set(b))


def test_no_documents(spark):
    assert token_alignment.token_links(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
