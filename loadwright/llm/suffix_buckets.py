"""Repeated byte strings, found by sorting suffixes in range-partitioned buckets.

Splitters sampled from the suffixes' leading bytes cut their order into buckets of like
size. Each bucket sorts its suffixes by multikey quicksort, a key being eight bytes: sort by
the first key, then only within runs of equal keys by the next. Suffixes that are equal over
the whole window end up as neighbours. Leading bytes that fill several buckets are dealt among
these by the whole anchor. Equal suffixes have equal anchors, so none of their runs crosses a
bucket's boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import arrays as A
from loadwright.llm.repeats import BLOCK_BYTES, Contexts, Search, leading_bytes, repeats_removed

ANCHOR = 24
SAMPLED_DOCUMENTS = 2000  # at least; for splitters only: they balance the buckets and don't change results
SPLITTERS = 4096  # at least, and one for each block of input


def sampled_splitters(docs: DataFrame, id_col: str, text_col: str, window: int) -> np.ndarray:
    """Leading bytes that cut the sorted suffixes into parts of like size, from a sample that grows with the input."""
    rows, size = docs.select(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    wanted = max(SPLITTERS, (size or 0) // BLOCK_BYTES)
    sampled = SAMPLED_DOCUMENTS * wanted // SPLITTERS
    some = docs.where(F.pmod(F.xxhash64(id_col), F.lit(max(1, rows // sampled))) == 0).select(F.col(text_col).cast("string").alias("text"))

    def leads(batches):
        for batch in batches:
            data, offsets = A.binary_column(batch["text"])
            _, at, _, _ = A.anchors(A.gram_codes(A.byte_codes()[data], ANCHOR), offsets, ANCHOR, window)
            lead = np.sort(leading_bytes(data, at))
            yield pa.record_batch({"lead": pa.array(lead[:: max(1, len(lead) // max(512, 16 * batch.num_rows))].view(np.int64))})

    found = np.array([r[0] for r in some.mapInArrow(leads, "lead long").collect()], np.int64).view(np.uint64)
    return np.sort(found)[:: max(1, len(found) // wanted)]


def buckets(lead: np.ndarray, codes: np.ndarray, splitters: np.ndarray, groups: int) -> np.ndarray:
    """The bucket of each suffix, by its leading bytes and its anchor's fingerprint.

    Neighbouring splitter intervals form one bucket.
    """
    below, upto = (np.searchsorted(splitters, lead, side=side) for side in ("left", "right"))
    equal = np.maximum(upto - below, 1)  # splitters with these very bytes: that many intervals are theirs
    interval = upto - (A.mix(codes) % equal.astype(np.uint64)).astype(np.int64)
    return (interval * groups // (len(splitters) + 1)).astype(np.int32)


def sorted_runs(data: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the suffixes within groups; returns those equal to a neighbour over ``depth`` bytes."""
    alive, run = np.arange(len(at)), group
    for d in [*range(0, depth - 8, 8), depth - 8]:
        run = A.ranks(leading_bytes(data, at[alive] + d), run)
        tied = np.bincount(run)[run] > 1
        alive, run = alive[tied], run[tied]
        if not len(alive):
            break
    return alive, run


def byte_search(window: int, splitters: np.ndarray) -> Search:
    def route(lead: np.ndarray, codes: np.ndarray, groups: int) -> np.ndarray:
        return buckets(lead, codes, splitters, groups)

    def find(c: Contexts) -> np.ndarray:
        at = A.ranges(c.offsets[:-1], c.windows)
        context = np.repeat(np.arange(len(c.docs)), c.windows)
        tied, run = sorted_runs(c.data, at, c.grams[context].astype(np.int64), window)
        doc = c.docs[context[tied]]
        later = tied[doc > A.group_min(A.ranks(run), doc)]
        masks = np.zeros(len(c.docs), np.uint64)
        np.bitwise_or.at(masks, context[later], np.uint64(1) << (at[later] - c.offsets[context[later]]).astype(np.uint64))
        return masks

    return Search(words=False, k=ANCHOR, window=window, route=route, find=find)


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start in an earlier document.

    Texts are UTF-8 bytes; what is kept may end within a character, so ``kept`` is binary.
    See ``repeats.repeats_removed`` for the columns and for nulls, ties and repeated ids. The
    window has 25 to 87 bytes.
    """
    if not ANCHOR < window < ANCHOR + 64:
        raise ValueError("window must have 25 to 87 bytes")
    return repeats_removed(docs, id_col, text_col, byte_search(window, sampled_splitters(docs, id_col, text_col, window)), carry)
