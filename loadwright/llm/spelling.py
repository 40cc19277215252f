"""Grouping the spelling variants of the words of a corpus.

Two words are *near* if one inserted, deleted or replaced character turns one into the other.
They are found with asymmetric chunks. The shorter word contributes two disjoint chunks, its
halves; one edit leaves one of them whole. The other word contributes the grams that such a
half can be: those at the half's own place, or one place further if a character was inserted
before it. Equal chunks and grams meet in a join, and the pairs are verified.

A half that very many words share would pair all of them. Such crowded chunks are made longer
by the rest of the word with one character left out, so that practically only near words
meet; no pair is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-z\\u00C0-\\u00FF]"  # ASCII and Latin-1 letters, with the two signs between them
CROWDED = 100  # words with one chunk, from which on it is made longer


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6) -> DataFrame:
    """Every maximal run of at least ``shortest`` letters, one row each: ``id`` and ``word``.

    ASCII letters are in lower case, others as written. Null and empty texts have no runs.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def part(word: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a word from ``start`` (counted from 0) on."""
    return F.substring(word, (start + 1).cast("int"), length.cast("int"))


def one_left_out(word: Column) -> Column:
    """The distinct texts that remain of a word without one of its characters."""
    n = F.char_length(word)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.concat(part(word, F.lit(0), i), part(word, i + 1, n))))


def signatures(words: DataFrame, shorter: bool) -> DataFrame:
    """Chunks of words as the shorter one of a pair, or grams as the longer one.

    ``key`` stands for the chunk, its place, the shorter word's length and the number of
    inserted characters (0 or 1); ``rest`` is the remainder of the word.
    """
    word, n, found = F.col("word"), F.char_length("word"), []
    for inserted in (0, 1):
        length = n if shorter else n - inserted
        half, longer = F.floor(length / 2), F.lit(0 if shorter else inserted)
        for place, chunk, rest in (
            (0, part(word, F.lit(0), half), part(word, half, n)),
            (1, part(word, half + longer, n), part(word, F.lit(0), half + longer)),
        ):
            key = F.xxhash64(length.cast("int"), F.lit(inserted), F.lit(place), chunk)
            found.append(F.struct(key.alias("key"), F.lit(inserted).alias("inserted"), rest.alias("rest")))
    return words.select("word", "n", F.explode(F.array(*found)).alias("s")).select("word", "n", "s.*")


def lengthened(signs: DataFrame, crowded: DataFrame, shorter: bool) -> DataFrame:
    """Signatures with crowded chunks made longer."""
    whole = F.array("rest")
    rests = F.when(F.col("inserted") == 0, one_left_out(F.col("rest"))).otherwise(whole) if shorter else one_left_out(F.col("rest"))
    extra = F.when(F.col("crowded"), rests).otherwise(F.array(F.lit("")))
    joined = signs.join(crowded, "key", "left")
    return joined.select("word", "n", "key", F.explode(extra).alias("extra")).select("word", "n", F.xxhash64("key", "extra").alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of a table with distinct ``word`` and ``n``, in both directions."""
    chunks, grams = signatures(words, True), signatures(words, False)
    crowded = chunks.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    a, b = lengthened(chunks, crowded, True).alias("a"), lengthened(grams, crowded, False).alias("b")
    first = (F.char_length("a.word") < F.char_length("b.word")) | (F.col("a.word") < F.col("b.word"))
    near = a.join(b, "key").where(first & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = near.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    sides = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(sides))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``word`` and ``form`` leads to, as ``word`` and ``root``.

    Every round doubles the number of forms that are followed.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(links.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, shortest: int = 6, rarest: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word of a corpus, from one row for each place where a ``word`` stands.

    Words of fewer than ``shortest`` characters or ``rarest`` places are left out, nulls too. A
    word's ``form`` is its most frequent near word (of several, the first in code-point order)
    if that is at least ``ratio`` times as frequent, else null. ``root`` is where the forms
    lead in the end, or the word itself. ``n``, ``n_near`` and ``form_n`` count the places of
    the word, its near words, and the places of its form.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    known = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rarest)
    known = checkpointed(known)
    near = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    usual = -F.col("top.n") >= ratio * F.col("n")
    found = checkpointed(known.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("top.n")).alias("form_n"),
    ))
    out = found.join(roots(found.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
