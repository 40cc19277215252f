"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles. Each register of its sketch is the smallest of the
set's exponential hash values, truncated to exponentially spaced steps; sketches of parts
merge by maximum. Documents that agree in a band of registers are candidates. The likelihood
of their registers gives an estimate of the similarity; pairs near or above the threshold are
then verified on the full sets.

Documents with equal sets are one class from the start. In each band bucket all classes are
first tested against the smallest one, which joins a group of copies with as many tests as
it has members. Buckets that still hold several components compare their members' full sets
where the registers allow a link, each pair in the first bucket that it shares, and return
only links that join components. Large buckets are cut into cells of about ``CELL`` rows a
side at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import arrays as A
from loadwright.llm.storage import checkpointed

REGISTERS = 125
STEP = 1.001  # base of the register scale
RATE = 20.0  # of the exponential hash values
MARGIN = 0.17  # about five standard deviations of the estimate
CELL = 2048
TEXT_BYTES = 4 << 20  # of text handled at once


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``TEXT_BYTES`` of text, one row at least."""
    for batch in batches:
        _, offsets = A.binary_column(batch["text"])
        at = 0
        while at < len(offsets) - 1:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TEXT_BYTES, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def shingle_sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, concatenated, and the offsets of the texts.

    ASCII letters count as lower case. A text of fewer than ``k`` words is one shingle.
    """
    data, offsets = A.binary_column(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    starts, ends, texts = A.word_bounds(data, offsets)
    words = A.word_codes(data, starts, ends)
    grams = A.gram_codes(words, k)
    sets = []
    for a, b in zip(texts[:-1], texts[1:]):
        if b - a >= k:
            sets.append(np.unique(grams[a : b - k + 1]))
        else:
            sets.append(A.gram_codes(words[a:b], b - a) if b > a else words[:0])
    return np.concatenate([*sets, words[:0]]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64))


def registers(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    seeds = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(offsets) - 1, REGISTERS), np.uint16)
    for i, seed in enumerate(seeds):
        least = np.minimum.reduceat(codes * seed, offsets[:-1]).astype(np.float64) / 2.0**64
        steps = 1 - np.log(-np.log1p(-np.clip(least, 2.0**-60, 1 - 2.0**-53)) / RATE) / np.log(STEP)
        out[:, i] = np.clip(np.floor(steps), 0, 65535)
    return out


def estimated(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The similarity of likely highest probability, given registers and set sizes of each pair."""
    more, less = (a > b).sum(axis=-1)[:, None], (a < b).sum(axis=-1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    up, down = p(u - (1 - u) * grid), p((1 - u) - u * grid)
    score = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    possible = grid <= np.minimum(u, 1 - u) / np.maximum(u, 1 - u) + 0.01
    return grid[0][np.where(possible, score, -np.inf).argmax(axis=1)]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(A.binary_column(column)[0].tobytes(), np.uint16).reshape(-1, REGISTERS)


def band_rows(threshold: int) -> int:
    """The longest bands that miss a pair at the threshold less than once in a million."""
    return max(r for r in range(1, 9) if (1 - (threshold / 100) ** r) ** (REGISTERS // r) < 1e-6)


def sketches(docs: DataFrame, k: int) -> DataFrame:
    """``id``, set size, two order-free fingerprints of the set, and its registers (null if empty)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            codes, offsets = shingle_sets(batch["text"], k)
            sizes = np.diff(offsets)
            held = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sizes)), np.uint64)
            rows: list = [None] * len(sizes)
            if len(held):
                starts = np.append(offsets[:-1][held], len(codes))
                sums[0, held], sums[1, held] = np.add.reduceat(codes, starts[:-1]), np.add.reduceat(A.mix(codes + np.uint64(1)), starts[:-1])
                for i, r in zip(held, registers(codes, starts)):
                    rows[i] = r.tobytes()
            yield pa.record_batch({"id": batch["id"], "n": pa.array(sizes), "s1": pa.array(sums[0].view(np.int64)), "s2": pa.array(sums[1].view(np.int64)), "r": pa.array(rows, pa.binary())})

    return docs.mapInArrow(sketch, "id long, n long, s1 long, s2 long, r binary")


def alike_in_size(a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
    return 100 * np.minimum(a, b) >= threshold * np.maximum(a, b)


def likely(pairs: DataFrame, reps: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose registers allow a similarity at the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            if t.num_rows:
                # Sets of too different size can't reach the threshold.
                t = t.filter(pa.array(alike_in_size(t["na"].to_numpy(), t["nb"].to_numpy(), threshold)))
                e = estimated(matrix(t["ra"]), matrix(t["rb"]), *(t[c].to_numpy() for c in ("na", "nb")))
                yield t.select(["a", "b"]).filter(pa.array(e >= threshold / 100 - MARGIN))

    side = lambda x: reps.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("r").alias(f"r{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a long, b long")


def shingles_of(ids: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """``id`` and ``s``, the full shingle set, of the documents named by ``ids``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            codes, offsets = shingle_sets(batch["text"], k)
            yield pa.record_batch({"id": batch["id"], "s": pa.array([codes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})

    return docs.join(ids.select("id").distinct(), "id", "left_semi").mapInArrow(full, "id long, s binary")


def verified(pairs: DataFrame, docs: DataFrame, k: int, threshold: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            held = []
            for x, y in zip(t["sa"], t["sb"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                held.append(100 * common >= threshold * (len(both) - common))
            yield t.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    sets = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, k)
    side = lambda x: sets.select(F.col("id").alias(x), F.col("s").alias(f"s{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(test, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id connected with it, for every id in an edge ``a``, ``b``.

    Each round hangs every node below its smallest neighbour, follows these links a few
    steps and contracts the edges.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("root"))
    while not edges.isEmpty():
        up = checkpointed(edges.groupBy("a").agg(F.min("b").alias("up")))
        for _ in range(3):
            further = up.select(F.col("a").alias("up"), F.col("up").alias("top"))
            up = up.join(further, "up", "left").select("a", F.coalesce("top", "up").alias("up"))
        up = checkpointed(up)
        moved = lambda df, c: df.join(up.select(F.col("a").alias(c), F.col("up").alias("_up")), c, "left").withColumn(c, F.coalesce("_up", c)).drop("_up")
        labels = checkpointed(moved(labels, "root"))
        edges = moved(moved(edges, "a"), "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = checkpointed(edges.where("a > b").distinct())
    return labels


def links_across(crowded: DataFrame, found: DataFrame, reps: DataFrame, docs: DataFrame, k: int, threshold: int) -> DataFrame:
    """Links ``a``, ``b`` that join components which still share a bucket."""
    crowded = crowded.join(found, "id", "left").select("band", "at", "size", "id", F.coalesce("root", "id").alias("root"))
    open_ = crowded.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    rest = checkpointed(crowded.join(open_, "band"))
    sets = reps.select("id", "r").join(shingles_of(rest, docs, k), "id")
    cells = F.ceil(F.col("size") / CELL).cast("int")
    rest = rest.join(sets, "id").withColumn("mine", F.pmod(F.xxhash64("id"), cells).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), cells - 1)))
    rest = rest.select("band", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "at", "mine", "id", "root", "r", "s")
    rows = band_rows(threshold)

    def join(key: tuple, t: pa.Table) -> pa.Table:
        regs, ids, root, mine = matrix(t["r"]), *(t[c].to_numpy().copy() for c in ("id", "root", "mine"))
        codes, offsets = A.binary_column(t["s"])
        offsets, size = offsets // 8, np.diff(offsets) // 8
        _, codes = np.unique(np.frombuffer(codes.tobytes(), np.uint64), return_inverse=True)
        held, band, across = np.zeros(int(codes.max()) + 1, bool), t["at"][0].as_py(), key[1] != key[2]
        bands = regs[:, : REGISTERS // rows * rows].reshape(len(ids), -1, rows)
        labels, counts = np.unique(root, return_counts=True)
        main, links = labels[counts.argmax()], []
        for i in np.flatnonzero(root != main):
            j = np.flatnonzero((root != root[i]) & ((root == main) | (ids > ids[i])) & alike_in_size(size, size[i], threshold) & ((mine != mine[i]) | (not across)))
            j = j[(regs[j] == regs[i]).mean(axis=1) >= threshold / 100 - MARGIN]
            j = j[(bands[j] == bands[i]).all(axis=2).argmax(axis=1) == band]
            if not len(j):
                continue
            own = codes[offsets[i] : offsets[i + 1]]
            held[own] = True
            common = np.add.reduceat(held[codes[A.ranges(offsets[j], size[j])]], np.append(0, np.cumsum(size[j])[:-1]), dtype=np.int64)
            held[own] = False
            for m in j[100 * common >= threshold * (size[i] + size[j] - common)]:
                if root[m] != root[i]:
                    links.append((ids[i], ids[m]))
                    old, new = (root[i], root[m]) if root[m] == main else (root[m], root[i])
                    root[root == old] = new
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return rest.groupBy("band", "x", "y").applyInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, threshold: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``k``-word shingles have a similarity of
    ``threshold`` percent or more; ``component_id`` is the smallest id reachable. Null and
    empty texts and documents without id are linked with nothing; the latter have no
    component. Rows with equal ids are one document of that id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    all_ = checkpointed(sketches(texts, k))
    known = all_.where("n > 0 and id is not null")
    classes = checkpointed(known.groupBy("s1", "s2", "n").agg(F.min(F.struct("id", "r")).alias("first")).select("s1", "s2", "n", "first.id", "first.r"))
    reps = classes.dropDuplicates(["id"])
    rows = band_rows(threshold)
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("r", 2 * rows * i + 1, 2 * rows)) for i in range(REGISTERS // rows)])
    banded = classes.select("id", F.posexplode(bands).alias("at", "band"))
    buckets = checkpointed(banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1"))
    stars = banded.join(buckets, "band").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    class_of = known.join(classes.select("s1", "s2", "n", F.col("id").alias("class")), ["s1", "s2", "n"]).groupBy("id").agg(F.collect_set("class").alias("classes"))
    class_of = checkpointed(class_of.select("id", "classes", F.array_min("classes").alias("class")))
    # An id that stands for several texts joins their classes.
    same = class_of.where(F.size("classes") > 1).select(F.explode("classes").alias("a"), F.col("class").alias("b"))
    links = checkpointed(verified(checkpointed(likely(stars, reps, threshold)), texts, k, threshold).unionByName(same))
    found = components(links)
    more = checkpointed(links_across(banded.join(buckets.where("size > 2"), "band"), found, reps, texts, k, threshold))
    if not more.isEmpty():
        found = components(links.unionByName(more))
    root = class_of.join(found.withColumnRenamed("id", "class"), "class", "left").select("id", F.coalesce("root", "class").alias("root"))
    return all_.join(root, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, threshold: int = 80) -> DataFrame:
    """The documents without those that have an earlier near duplicate in their group."""
    groups = near_duplicate_groups(docs, id_col, text_col, k, threshold)
    return docs.join(groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct(), id_col, "left_anti").select(docs.columns)
