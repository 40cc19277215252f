"""Removing benchmark text from training documents.

Benchmark items become a hash set of normalised word windows, which is broadcast. The windows
of every document pass a bitmap of the set, are looked up in it where the document is read, and
hits are verified word by word; only hits are shuffled. A set of more than ``SET_BYTES`` is broadcast in parts, each
for one more scan of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import checkpointed

WINDOW = 13
SET_BYTES = 256 << 20  # of window text and item ids, broadcast at once
SIEVE_SLOTS = 1 << 18  # of 64 bits, at most
PIECE = 2048  # words of a document whose windows are held at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"  # ASCII but letters and digits
WORD = f"[^{BETWEEN}]+"


def text_words(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.coalesce(F.array_remove(F.split(text.cast("string"), f"[{BETWEEN}]+"), ""), F.array().cast("array<string>"))


def phrase(words: Column) -> Column:
    """Words joined with ASCII letters in lower case, for exact comparison."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def fingerprints(words: Column) -> Column:
    # lower() also folds letters beyond ASCII: equal phrases stay equal, others are told apart later.
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def starts(n: Column, length: int | Column) -> Column:
    return F.when(n >= length, F.sequence(F.lit(0), (n - length).cast("int"))).otherwise(F.array().cast("array<int>"))


def sieve_place(h: Column, at: Column, length: Column) -> tuple[Column, Column]:
    """Where a window is marked in the sieve: a slot (before it is cut to the sieve's size) and one of its 64 bits."""
    slot = F.xxhash64(F.get(h, at), F.get(h, at + length - 1), length)
    return slot, F.get(h, at + F.shiftright(length, 1)).bitwiseAND(F.lit(63)).cast("int")


def item_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: fingerprint, length, phrase, place in the sieve and the items that hold it. Null ids aren't listed."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), text_words(F.col(text_col)).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("h", fingerprints(F.col("w")))
    items = items.withColumn("length", F.least(F.size("w"), F.lit(WINDOW)))
    windows = items.select("item", "length", "w", "h", F.explode(starts(F.size("w"), F.col("length"))).alias("at"))
    part = lambda c: F.slice(c, F.col("at") + 1, F.col("length"))
    slot, bit = sieve_place(F.col("h"), F.col("at"), F.col("length"))
    return windows.groupBy(F.xxhash64(part("h")).alias("code"), "length", phrase(part("w")).alias("phrase"), slot.alias("slot"), bit.alias("bit")).agg(F.collect_set("item").alias("items"))


def sieve(windows: DataFrame, n: int) -> tuple[Column, int]:
    """A bitmap of ``n`` windows as a constant array, and its number of slots.

    Windows of documents that aren't marked in it need no look-up. Beyond ``SIEVE_SLOTS`` it
    lets more of them through; which ones are found doesn't change.
    """
    slots = min(SIEVE_SLOTS, 1 << (n // 4).bit_length())
    marks = windows.groupBy(F.col("slot").bitwiseAND(F.lit(slots - 1)).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))))
    bits = [0] * slots
    for at, mask in marks.collect():
        bits[at] = mask
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>"), slots


def document_windows(docs: DataFrame, lengths: list[int], marked: Column, slots: int) -> DataFrame:
    """The windows that the sieve lets through: ``id``, ``text_code``, first word ``at``, fingerprint ``code`` and words ``w``.

    Each document has one more row, without ``w``, whose ``at`` is its number of words. Texts
    are cut into overlapping pieces first, so that memory doesn't grow with their length.
    """
    piece = lambda at: F.struct(at.alias("first"), F.size("w").alias("n_words"), F.slice("w", at + 1, PIECE + WINDOW - 1).alias("w"))
    firsts = F.sequence(F.lit(0), F.size("w"), F.lit(PIECE))
    pieces = docs.select("id", "text_code", text_words(F.col("text")).alias("w")).select("id", "text_code", F.inline(F.transform(firsts, piece)))
    pieces = pieces.withColumn("h", fingerprints(F.col("w")))

    def windows(length: int) -> Column:
        def passes(i: Column) -> Column:
            slot, bit = sieve_place(F.col("h"), i, F.lit(length))
            return F.getbit(F.get(marked, slot.bitwiseAND(F.lit(slots - 1)).cast("int")), bit) == 1

        part = lambda c, i: F.slice(c, i + 1, length)
        window = lambda i: F.struct((F.col("first") + i).alias("at"), F.xxhash64(part("h", i)).alias("code"), part("w", i).alias("w"))
        return F.transform(F.filter(starts(F.least(F.size("w"), F.lit(PIECE + length - 1)), length), passes), window)

    count = F.array(F.struct(F.col("n_words").alias("at"), F.lit(None).cast("long").alias("code"), F.lit(None).cast("array<string>").alias("w")))
    found = F.concat(*map(windows, lengths))
    return pieces.select("id", "text_code", F.inline(F.when(F.col("first") == 0, F.concat(count, found)).otherwise(found)))


def found_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a benchmark window stands in a document: ``id``, ``text_code``, ``at``, ``length`` and ``items``.

    Each document has one more row, without ``length``, whose ``at`` is its number of words.
    """
    size = F.sum(F.octet_length("phrase") + F.octet_length(F.array_join("items", ",")))
    sizes = windows.groupBy("length").agg(F.count("*"), size).collect() or [(WINDOW, 0, 0)]
    lengths, counts, weights = zip(*sorted(sizes))
    parts = 1 + sum(weights) // SET_BYTES
    found = []
    for part in range(parts):
        some = windows.where(F.pmod("code", F.lit(parts)) == part)
        forms = some.groupBy("code").agg(F.collect_list(F.struct("length", "phrase", "items")).alias("forms"))
        hits = document_windows(docs, list(lengths), *sieve(some, sum(counts) // parts)).join(F.broadcast(forms), "code", "left")
        hits = hits.where("forms is not null" if found else "forms is not null or w is null")
        hits = hits.select("id", "text_code", "at", phrase(F.col("w")).alias("found"), F.inline_outer("forms"))
        found.append(hits.where("found is null or found = phrase").drop("found", "phrase"))
    return reduce(DataFrame.union, found)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``id``, ``n_words``, ``n_hit``, ``items`` (sorted), ``spans`` and ``contaminated``.

    ``n_hit`` counts words inside any occurring window, ``spans`` their places. A document is
    contaminated if a twentieth of its words are hit. Benchmark items without an id count too, but
    aren't in ``items``. Null and empty texts have no words;
    rows equal in id and text get equal results.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("text_code"))
    found = found_windows(base, checkpointed(item_windows(benchmark)))
    hit = F.col("length").isNotNull()
    per_doc = found.groupBy("id", "text_code").agg(
        F.max(F.when(~hit, F.col("at"))).cast("long").alias("n_words"),
        F.count(F.when(~hit, 1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.when(hit, F.struct("at", (F.col("at") + F.col("length")).alias("end"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans come sorted by start: each adds what lies beyond the furthest end so far.
    size = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["at"]))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")),
        lambda s: s["n"].cast("long"),
    )
    per_doc = per_doc.withColumn("n_hit", size)
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    every = per_doc.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return every.select("id", "text_code", "n_words", "n_hit", "items", "spans", contaminated.alias("contaminated"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in the given places, each with what follows it up to the next word."""
    parts = F.regexp_extract_all(text, F.lit(f"({WORD}|^)([{BETWEEN}]*)"), F.lit(0))
    first = F.when(text.rlike(f"^{WORD}"), 0).otherwise(1)
    return F.array_join(F.filter(parts, lambda p, i: ~F.exists(spans, lambda s: (i - first >= s["at"]) & (i - first < s["end"]))), "")


def decontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans: bool = False) -> DataFrame:
    """The documents without contaminated ones; with ``spans``, all documents without the hit words.

    The columns stay those of ``docs``.
    """
    hits = benchmark_hits(docs, benchmark, id_col, text_col)
    hits = hits.where("n_hit > 0" if spans else "contaminated").select(F.col("id").alias("_id"), F.col("text_code").alias("_code"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_code"])
    same = docs[id_col].eqNullSafe(hits["_id"]) & (F.xxhash64(docs[text_col]) == hits["_code"])
    if not spans:
        return docs.join(hits, same, "left_anti")
    text = F.when(hits["_spans"].isNull(), docs[text_col]).otherwise(without_spans(docs[text_col], hits["_spans"])).alias(text_col)
    return docs.join(hits, same, "left").select(*[text if c == text_col else docs[c] for c in docs.columns])
