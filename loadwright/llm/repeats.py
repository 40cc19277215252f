"""Removing passages that an earlier document already holds.

A window is ``window`` consecutive units (bytes or words) of one document. Every unit
covered by a window that also starts in a document with a smaller id is removed; windows
are judged on the input. The search moves far less than all windows:

1. Documents are dealt into blocks of about ``BLOCK_BYTES``. Each window has an *anchor*, a
   run of ``k`` units chosen by the window's content alone. Anchors found in one document
   only can't be in a repeated window and go no further.
2. What is left travels as *contexts*: an anchor with all windows around it, once for each
   block and distinct content. Contexts with equal leading units meet in one group, where
   the caller's ``find`` compares the suffixes that start in them.
3. Anchors held by more than ``FREQUENT`` documents would make groups that don't fit in
   memory. Their leading units are lengthened to the whole window, whose fingerprint
   (128 bits) then is the group.
4. The answers return to the documents' blocks, where units are removed.

No group grows with the number of copies of a text: each block sends equal content once.

Memory of a task is about 60 times the largest document or block, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm import arrays as A

BLOCK_BYTES = 1 << 20
FREQUENT = 1000
LARGEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Search:
    """What a unit is, and how contexts are grouped and compared.

    ``route(lead, codes, groups)`` deals anchors to groups by their first eight bytes or
    their fingerprint. ``find(contexts)`` returns, for each context, a bit mask of its
    windows that also start in a document with a smaller id.
    """

    words: bool
    k: int
    window: int
    route: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    find: Callable[[Contexts], np.ndarray]


@dataclass
class Contexts:
    """Contexts of one group: owner document, anchor, windows held and bytes."""

    docs: np.ndarray
    grams: np.ndarray
    windows: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Units:
    data: np.ndarray
    offsets: np.ndarray  # of the texts, in bytes
    codes: np.ndarray
    starts: np.ndarray  # of the units, in bytes
    ends: np.ndarray
    texts: np.ndarray  # of the texts, in units


def units_of(data: np.ndarray, offsets: np.ndarray, words: bool) -> Units:
    if words:
        starts, ends, texts = A.word_bounds(data, offsets)
        return Units(data, offsets, A.word_codes(data, starts, ends), starts, ends, texts)
    at = np.arange(len(data) + 1)
    return Units(data, offsets, A.byte_codes()[data], at[:-1], at[1:], offsets)


def leading_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(at), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[at + i]
    return out


def by_fingerprint(lead: np.ndarray, codes: np.ndarray, groups: int) -> np.ndarray:
    return ((codes >> np.uint64(40)) * np.uint64(groups) >> np.uint64(24)).astype(np.int32)


def pieces(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each slice of ``values`` between the bounds."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(A.binary_column(column)[0].tobytes(), kind)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``pieces`` for text bytes, each piece compressed."""
    return pa.array([pa.compress(values[a:b], "zstd", asbytes=True) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def unpacked(column: pa.ChunkedArray, sizes: pa.ChunkedArray) -> np.ndarray:
    totals = (int(np.frombuffer(s.as_py(), np.int32).sum(dtype=np.int64)) for s in sizes)
    return np.concatenate([np.frombuffer(pa.decompress(t.as_py(), n, "zstd", asbytes=True), np.uint8) for t, n in zip(column, totals)])


def slices(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and the bounds of their rows."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, np.int64)
    return groups[first], np.append(first, len(groups))


def owners(table: pa.Table) -> np.ndarray:
    """Document ids of a block; a row without an id counts as the last document."""
    return table["id"].combine_chunks().fill_null(LARGEST).to_numpy(zero_copy_only=False)


MESSAGE = "kind byte, part int, block int, docs binary, keys binary, grams binary, windows binary, sizes binary, text binary"


def message(kind: int, part: np.ndarray, block: np.ndarray | int, **columns: pa.Array) -> pa.Table:
    n = len(part)
    fixed = [np.full(n, kind, np.int8), part.astype(np.int32), np.broadcast_to(np.int32(block), n)]
    rest = [columns.get(c, pa.nulls(n, pa.binary())) for c in ("docs", "keys", "grams", "windows", "sizes", "text")]
    return pa.table([*map(pa.array, fixed), *rest], names=["kind", "part", "block", "docs", "keys", "grams", "windows", "sizes", "text"])


def repeats_removed(docs: DataFrame, id_col: str, text_col: str, search: Search, carry: Sequence[str] = (), spaced: bool = True) -> DataFrame:
    """Every document without the units that an earlier one holds.

    Returns ``id``, ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``
    (binary) and ``carried`` (a struct of the ``carry`` columns). Kept words are joined by
    one space and null texts are empty. If ``spaced`` is false, only the removed words go, each
    with the whitespace after it, and null texts stay null. Rows with equal ids count as one document and don't shorten each
    other; a null id counts as the largest.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = max(1, size // BLOCK_BYTES)
    groups = max(1, size // (2 * BLOCK_BYTES))
    words, k, window = search.words, search.k, search.window
    route, find = search.route, search.find
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("boolean").alias("none"))
    blocks = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).cast("int").alias("block"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        carried.alias("carried"),
    )

    def runs_of(table: pa.Table) -> tuple:
        u = units_of(*A.binary_column(table["text"]), words)
        grams = A.gram_codes(u.codes, k)
        codes, at, first, last = A.anchors(grams, u.texts, k, window)
        return u, grams, codes, at, first, last, np.searchsorted(u.texts, first, side="right") - 1

    def anchor_counts(key: tuple, table: pa.Table) -> pa.Table:
        _, _, codes, _, _, _, text = runs_of(table)
        doc = owners(table)[text]
        order = np.lexsort((doc, codes))
        codes, doc = codes[order], doc[order]
        codes, bounds = slices(codes)
        other = np.append(False, doc[1:] != doc[:-1]).cumsum() if len(doc) else np.zeros(0, np.int64)
        counts = other[bounds[1:] - 1] - other[bounds[:-1]] + 1 if len(codes) else other
        part, rows = slices(by_fingerprint(codes, codes, groups))
        return message(0, part, key[0].as_py(), grams=pieces(codes.astype(np.uint32), rows), windows=pieces(counts.clip(max=65535).astype(np.uint16), rows))

    def anchor_verdicts(key: tuple, table: pa.Table) -> pa.Table:
        """0: in one document, 1: in more, 2: in very many. One byte for each anchor sent."""
        grams, counts = joined(table["grams"], np.uint32), joined(table["windows"], np.uint16)
        order = np.argsort(grams)
        _, bounds = slices(grams[order])
        total = np.add.reduceat(counts[order].astype(np.int64), bounds[:-1])
        verdict = np.empty(len(grams), np.uint8)
        verdict[order] = np.repeat((total > 1).astype(np.uint8) + (total > FREQUENT), np.diff(bounds))
        rows = A.binary_column(table["grams"])[1] // 4
        return message(0, table["part"].to_numpy(), table["block"].to_numpy(), windows=pieces(verdict, rows))

    def verdicts(codes: np.ndarray, answers: pa.Table) -> np.ndarray:
        rows = answers.filter(pa.compute.equal(answers["kind"], 0)).sort_by("part")
        return joined(rows["windows"], np.uint8)[np.searchsorted(slices(np.sort(codes))[0], codes)]

    def context_keys(grams: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Equal for equal contexts: the first and last window cover all between them."""
        one, other = (A.window_codes(grams, k, window, at) for at in (first, last))
        return A.mix(one * np.uint64(A.BASE) + other + (last - first).astype(np.uint64))

    def contexts(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        u, grams, codes, at, first, last, text = runs_of(table)
        if not len(codes):
            return message(1, np.zeros(0), 0)
        verdict, doc, block = verdicts(codes, answers), owners(table)[text], key[0].as_py()
        out = []
        one = np.flatnonzero(verdict == 1)
        if len(one):
            keys = context_keys(grams, first[one], last[one])
            order = np.lexsort((doc[one], keys))
            keys, bounds = slices(keys[order])
            one = one[order[bounds[:-1]]]  # each content once, in its earliest document
            part = route(leading_bytes(u.data, u.starts[at[one]]), codes[one], groups)
            order = np.argsort(part, kind="stable")
            one, keys = one[order], keys[order]
            part, rows = slices(part[order])
            start, end = u.starts[first[one]], u.ends[last[one] + window - 1]
            ends = np.append(0, np.cumsum(end - start))
            out.append(message(
                1, part, block, docs=pieces(doc[one], rows), keys=pieces(keys, rows), grams=pieces(codes[one].astype(np.uint32), rows),
                windows=pieces((last - first + 1)[one].astype(np.uint8), rows), sizes=pieces((end - start).astype(np.int32), rows),
                text=packed(u.data[A.ranges(start, end - start)], ends[rows]),
            ))
        many = np.flatnonzero(verdict == 2)
        if len(many):
            at, doc = A.ranges(first[many], (last - first + 1)[many]), np.repeat(doc[many], (last - first + 1)[many])
            keys = A.window_codes(grams, k, window, at)
            order = np.lexsort((doc, keys))
            keys, bounds = slices(keys[order])
            at, doc = at[order[bounds[:-1]]], doc[order[bounds[:-1]]]
            second = A.gram_codes(A.mix(u.codes + np.uint64(1)), window)[at]
            part, rows = slices(by_fingerprint(keys, keys, groups))
            out.append(message(2, part, block, docs=pieces(doc, rows), keys=pieces(keys, rows), grams=pieces(second, rows)))
        return pa.concat_tables(out) if out else message(1, np.zeros(0), 0)

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        out = []
        for kind in (1, 2):
            rows = table.filter(pa.compute.equal(table["kind"], kind))
            if not rows.num_rows:
                continue
            docs, keys = joined(rows["docs"], np.int64), joined(rows["keys"], np.uint64)
            bounds = A.binary_column(rows["keys"])[1] // 8
            if kind == 1:
                sizes, data = joined(rows["sizes"], np.int32), unpacked(rows["text"], rows["sizes"])
                windows = joined(rows["windows"], np.uint8).astype(np.int64)
                hit = compare(docs, keys, Contexts(docs, joined(rows["grams"], np.uint32), windows, data, np.append(0, np.cumsum(sizes, dtype=np.int64))))
            else:
                group = A.ranks(keys, joined(rows["grams"], np.uint64))
                hit = (docs > A.group_min(group, docs)).astype(np.uint64)
            found = np.flatnonzero(hit)
            block = np.repeat(rows["block"].to_numpy(), np.diff(bounds))[found]
            block, cuts = slices(block)
            part = np.full(len(block), key[0].as_py())
            out.append(message(kind, part, block, keys=pieces(keys[found], cuts), grams=pieces(hit[found], cuts)))
        return pa.concat_tables(out)

    def compare(docs: np.ndarray, keys: np.ndarray, c: Contexts) -> np.ndarray:
        """Equal contexts are settled by their ids; ``find`` gets the distinct ones that share an anchor."""
        order = np.lexsort((docs, keys))
        _, bounds = slices(keys[order])
        hit = np.full(len(docs), np.uint64(2**64 - 1))
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        earliest = docs[order][bounds[:-1]]
        hit[order[docs[order] == earliest[group]]] = 0
        lead = order[bounds[:-1]]
        grams, inverse, counts = np.unique(c.grams[lead], return_inverse=True, return_counts=True)
        open_ = lead[counts[inverse] > 1]
        if len(open_):
            sizes = np.diff(c.offsets)[open_]
            masks = np.zeros(len(docs), np.uint64)
            masks[open_] = find(Contexts(docs[open_], c.grams[open_], c.windows[open_], c.data[A.ranges(c.offsets[:-1][open_], sizes)], np.append(0, np.cumsum(sizes))))
            same = hit[order] == 0
            hit[order[same]] = masks[lead][group][same]
        return hit

    def shortened(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        u, grams, codes, _, first, last, text = runs_of(table)
        repeated = [np.zeros(0, np.int64)]
        if len(codes):
            verdict, doc = verdicts(codes, answers), owners(table)[text]
            for kind in (1, 2):
                told = answers.filter(pa.compute.equal(answers["kind"], kind))
                known, hits = joined(told["keys"], np.uint64), joined(told["grams"], np.uint64)
                order = np.argsort(known)
                known, hits = np.append(known[order], np.uint64(0)), np.append(hits[order], np.uint64(0))
                run = np.flatnonzero(verdict == kind)
                if not len(run):
                    continue
                if kind == 1:
                    start, length, owner = first[run], (last - first + 1)[run], doc[run]
                    keys = context_keys(grams, first[run], last[run])
                else:
                    length = (last - first + 1)[run]
                    start, owner = A.ranges(first[run], length), np.repeat(doc[run], length)
                    keys, length = A.window_codes(grams, k, window, start), np.ones(len(start), np.int64)
                place = np.searchsorted(known[:-1], keys)
                mask = np.where(known[place] == keys, hits[place], np.uint64(0))
                mask[owner > A.group_min(A.ranks(keys), owner)] = np.uint64(2**64 - 1)
                start, length, mask = start[mask > 0], length[mask > 0], mask[mask > 0]
                repeated += [start[(length > j) & ((mask >> np.uint64(j)) & np.uint64(1) > 0)] + j for j in range(length.max(initial=0))]
        at, size = np.concatenate(repeated), len(u.codes) + 1
        removed = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + window, minlength=size))[:-1] > 0
        before = np.append(False, removed[:-1]) if len(removed) else removed
        before[u.texts[:-1][u.texts[:-1] < len(removed)]] = False
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[u.texts])
        data = u.data
        if words and not spaced:
            filled = np.flatnonzero(np.diff(u.texts))
            after = np.append(u.starts[1:], len(data))[: len(u.starts)]
            after[u.texts[filled + 1] - 1] = u.offsets[filled + 1]
            cut = np.zeros(len(data) + 1, np.int8)
            cut[u.starts[removed]] += 1
            cut[after[removed]] -= 1
            keep = np.cumsum(cut[:-1]) == 0
        elif words:
            data, keep = data.copy(), np.zeros(len(data) + 1, np.int8)
            kept = np.flatnonzero(~removed)
            keep[u.starts[kept]] += 1
            keep[u.ends[kept]] -= 1
            keep = np.cumsum(keep[:-1]) > 0
            owner = np.searchsorted(u.texts, kept, side="right")
            gaps = u.ends[kept[:-1][owner[1:] == owner[:-1]]]
            keep[gaps] = True
            data[gaps] = 32
        else:
            keep = ~removed
        kept = pieces(data[keep], np.append(0, np.cumsum(keep))[u.offsets])
        if not spaced:
            kept = pa.compute.if_else(table["text"].combine_chunks().is_null(), pa.scalar(None, pa.binary()), kept)
        return pa.table({
            "id": table["id"], "n_units": np.diff(u.texts), "n_removed": total(removed), "n_spans": total(removed & ~before), "kept": kept,
            "carried": table["carried"],
        })

    seen = blocks.groupBy("block").applyInArrow(anchor_counts, MESSAGE)
    verdict = seen.groupBy("part").applyInArrow(anchor_verdicts, MESSAGE)
    sent = blocks.groupBy("block").cogroup(verdict.groupBy("block")).applyInArrow(contexts, MESSAGE)
    found = sent.groupBy("part").applyInArrow(compared, MESSAGE)
    out = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("n_units", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType()), blocks.schema["carried"],
    ])
    return blocks.groupBy("block").cogroup(verdict.unionByName(found).groupBy("block")).applyInArrow(shortened, out)
