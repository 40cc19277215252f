"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from loadwright.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]) and len(b) - len(a) < 2


def plain_variants(places: Counter, ratio: int = 5) -> set[tuple]:
    words = {w: n for w, n in places.items() if w is not None and len(w) >= 6 and n >= 5}
    neighbours = {w: [x for x in words if near(w, x)] for w in words}
    form = {w: min(xs, key=lambda x: (-words[x], x), default=None) for w, xs in neighbours.items()}
    form = {w: x if x and words[x] >= ratio * words[w] else None for w, x in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(neighbours[w]), words.get(form[w])) for w in words}


def made_up_words(rng: random.Random) -> Counter:
    places = Counter({None: 9, "": 9, "short": 50, "seldom": 4, "aaaaaa": 30, "aaaaaaa": 6, "baaaaa": 6, "élèves": 700, "eleves": 8, "élèvés": 90})
    for _ in range(40):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randint(6, 12)))
        for _ in range(6):
            at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            places[word] += rng.choice([5, 6, 30, 160, 900])
            word = word[:at] + ("" if kind == 0 else rng.choice("abcdé")) + word[at + (kind != 1) :]
    return places


def test_variants_match_all_pairs(spark, monkeypatch):
    places = made_up_words(random.Random(5))
    table = spark.createDataFrame(list(places.items()), "word string, n long")
    rows = table.select("word", F.explode(F.expr("sequence(1, n)"))).select("word")
    want = plain_variants(places)
    assert max(len(x[2]) for x in want) and any(x[2] != (x[1] or x[0]) for x in want)  # forms of forms occur
    for crowded in (spelling.CROWDED, 0, 3):
        monkeypatch.setattr(spelling, "CROWDED", crowded)
        got = spelling.spelling_variants(rows)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_crowded_chunks_meet_few_pairs(spark):
    """Many words with one half in common: candidates grow like the words, not like their pairs."""
    words = spark.range(3000).select(F.concat(F.lit("commonhalf"), F.substring(F.md5(F.col("id").cast("string")), 1, 10)).alias("word"), F.lit(5).cast("long").alias("n"))
    chunks, grams = (spelling.signatures(words, s) for s in (True, False))
    crowded = chunks.groupBy("key").count().where(F.col("count") > spelling.CROWDED).select("key", F.lit(True).alias("crowded"))
    met = spelling.lengthened(chunks, crowded, True).alias("a").join(spelling.lengthened(grams, crowded, False).alias("b"), "key")
    assert crowded.count() > 0 and met.where("a.word < b.word").count() < 3000


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "ABCdéfÉ short_longer\nx×÷aaaa"), (2, None), (3, ""), (None, "Letters")], "doc_id long, text string")
    got = [tuple(r) for r in spelling.letter_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "abcdéfÉ"), (1, "longer"), (1, "x×÷aaaa"), (None, "letters")], key=str)


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(empty).collect() == []
