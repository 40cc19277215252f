"""Numpy views of text columns: words, fingerprints and content-chosen anchors.

A column of texts is handled as one byte array plus offsets, never text by text. A *unit*
is what an operator compares (a byte or a word), held as a 64-bit fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPACES = b" \t\n\r\x0b\x0c"
LOW32 = np.uint64(0xFFFFFFFF)
PIECE = 1 << 14  # units handled at once, so that what is computed from them stays in the processor's cache


def byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread fingerprints so that every bit depends on all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xCA9B0C7EBA1DA115)
    h ^= h >> np.uint64(32)
    return h


def binary_column(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls are empty."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks)
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    if len(array) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if array.null_count:
        array = array.fill_null(b"" if pa.types.is_binary(array.type) or pa.types.is_large_binary(array.type) else "")
    _, offsets, data = array.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind, len(array) + 1, array.offset * kind().itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word offsets of the texts.

    Words are maximal runs of bytes not in ``breaks``; none crosses a text's end.
    """
    table = np.ones(256, bool)
    table[np.frombuffer(breaks, np.uint8)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers, out=sums[1:])
    powers[1:] = np.uint64(pow(BASE, -1, 2**64))
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


def gram_codes(units: np.ndarray, k: int) -> np.ndarray:
    """A fingerprint of every run of ``k`` units (one for each start)."""
    out = np.empty(max(0, len(units) - k + 1), np.uint64)
    for i in range(0, len(out), PIECE):
        out[i : i + PIECE] = doubled_codes(units[i : i + PIECE + k - 1], k)
    return out


def doubled_codes(units: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of runs of ``k`` units, from those of runs half as long."""
    run, length, out, done = units, 1, None, 0
    while True:
        if k & length:
            if out is None:
                out = run
            else:
                n = len(units) - done - length + 1
                out = out[:n] * np.uint64(pow(BASE, length, 2**64)) + run[done : done + n]
            done += length
        if 2 * length > k:
            return mix(out)
        n = len(run) - length
        run = run[:n] * np.uint64(pow(BASE, length, 2**64)) + run[length:]
        length *= 2


def window_codes(grams: np.ndarray, k: int, window: int, at: np.ndarray) -> np.ndarray:
    """A fingerprint of the windows that start at ``at``, from the runs of ``k`` units that cover them."""
    out = grams[at + (window - k)]
    for d in range(0, window - k, k):
        out = out * np.uint64(BASE) + grams[at + d]
    return mix(out)


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    run, length = keys, 1
    while 2 * length <= width:
        run = np.minimum(run[:-length], run[length:])
        length *= 2
    return np.minimum(run[: len(keys) - width + 1], run[width - length :]) if width > length else run


def anchors(codes: np.ndarray, offsets: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of every text, grouped by an anchor that their content alone chooses.

    ``codes`` has the fingerprint of every run of ``k`` units (see ``gram_codes``).

    A window's anchor is its run of ``k`` units with the smallest fingerprint, so equal
    windows have equal anchors at equal places, in whatever text they stand. Returns for
    each anchor its fingerprint, its unit index, and the first and last window start.
    """
    none = np.zeros(0, np.int64)
    if len(codes) <= window - k:
        return np.zeros(0, np.uint64), none, none, none
    keys = (codes & ~LOW32) | np.arange(len(codes), dtype=np.uint64)
    at = (sliding_min(keys, window - k + 1) & LOW32).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    new[offsets[:-1][offsets[:-1] < len(at)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    text = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(last, offsets[text + 1] - window)
    held = last >= first
    first, last = first[held], last[held]
    return codes[at[first]], at[first], first, last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integer ranges [start, start + length)."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return np.arange(total) + shift


def ranks(*columns: np.ndarray) -> np.ndarray:
    """Dense group numbers of equal rows of the given columns."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for c in columns:
        s = c[order]
        new[1:] |= s[1:] != s[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every row the smallest value of its group (dense group numbers)."""
    least = np.full(int(groups.max()) + 1 if len(groups) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values)
    return least[groups]
