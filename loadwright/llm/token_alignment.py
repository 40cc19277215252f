"""Aligning the tokens that two tokenizers make of the same texts.

The first tokenizer is a byte-level BPE (a ``tokenizers`` file), the second a SentencePiece
model with byte fallback. Both see each text after one space. Places where tokens of both end
cut a text into groups of tokens; token pairs whose bytes overlap are *links*.

Groups are found by divide and conquer. Neither vocabulary has a token that goes on over a
space behind other text, so texts are first cut there, and each distinct chunk of a block of
documents is tokenized once. Within a chunk, the common ends nearest to its middle are located
by bisection; what lies between them has no cut and is a group, and both sides are searched
in the same way. Numpy does this for all chunks at once.

How often a pair is linked in the whole corpus is counted from one row for each pair and
block. The counts return to the blocks, whose documents wait as packed chunk numbers, so no
text is tokenized twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.io import fresh_dir

CHUNKS = 150_000  # distinct chunks of a block; they bound a task's memory
SLICE = 5_000  # chunks that are tokenized at once
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPACE_INSIDE = re.compile(r"\S ")
SPACE_SIGN = "▁"

BLOCK = (
    "block string, ids array<bigint>, n_chunks array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups array<string>, "
    "codes binary, chunks binary, links binary, pairs array<bigint>, times array<bigint>"
)
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """Both tokenizers and the bytes of all their tokens."""

    def __init__(self, first: bytes, second: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first.decode("utf-8"))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters, vocabulary = byte_letters(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        texts = [t.decode("utf-8", "replace") for t in self.a_bytes + self.b_bytes]
        self.cuts_at_words = not any(SPACE_INSIDE.search(t) for t in texts)
        # Ids as written in a group: followed by a comma, or by what ends the tokenizer's part.
        written = [(f"{i},", f"{i}{end}") for side, end in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(side))]
        self.written = [w for two in written for w in two]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode("utf-8")

    def chunks(self, text: str) -> list[str]:
        """The text cut where both tokenizers always end a token. Each chunk stands behind one space."""
        return BETWEEN_WORDS.split(text) if self.cuts_at_words else [text]

    def tokens(self, chunks: Sequence[str]) -> Tokens:
        """Tokens of every chunk; none if one of the tokenizers doesn't give its bytes back."""
        spaced = [" " + c for c in chunks]
        # The second tokenizer puts the leading space there by itself.
        sides = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)], self.b.encode(chunks, num_threads=1)
        back = lambda texts, ids: b"".join(map(texts.__getitem__, ids))
        whole, all_texts = "".join(spaced).encode("utf-8"), (self.a_bytes, self.b_bytes)
        if any(back(texts, chain.from_iterable(side)) != whole for texts, side in zip(all_texts, sides)):
            for i, chunk in enumerate(spaced):
                if any(back(texts, side[i]) != chunk.encode("utf-8") for texts, side in zip(all_texts, sides)):
                    sides[0][i] = sides[1][i] = []
        sizes = [np.fromiter(map(len, side), np.int64, len(chunks)) for side in sides]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, sizes))
        return Tokens(a, np.cumsum(self.a_lengths[a]), sizes[0], b, np.cumsum(self.b_lengths[b]), sizes[1])

    def aligned(self, chunks: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups of every chunk as text, its counts, and the links of all chunks in their order."""
        t = self.tokens(chunks)
        a_last, b_last = last_of_groups(t)
        # Between two neighbouring ends of either kind lie the bytes that one pair shares.
        is_end = np.zeros(t.a_ends[-1] + 1 if len(t.a) else 0, bool)
        is_end[t.a_ends] = is_end[t.b_ends] = True
        ends = np.flatnonzero(is_end)
        links = (t.a[np.searchsorted(t.a_ends, ends)] << 32) | t.b[np.searchsorted(t.b_ends, ends)]
        groups = summed(a_last.astype(np.int64), t.a_sizes)
        counts = np.stack([t.a_sizes, t.b_sizes, groups, t.a_sizes + t.b_sizes - groups], axis=1)
        return self.group_texts(t, a_last, b_last), counts, links

    def group_texts(self, t: Tokens, a_last: np.ndarray, b_last: np.ndarray) -> list[str]:
        """The groups of every chunk as text, such as ``5,7|3;9|4,8``."""
        a_through, b_through = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(t.a) + len(t.b), np.int64)
        order[np.arange(len(t.a)) + b_through[a_group]] = 2 * t.a + a_last
        order[np.arange(len(t.b)) + a_through[b_group + 1]] = 2 * (t.b + len(self.a_bytes)) + b_last
        parts = list(map(self.written.__getitem__, order.tolist()))
        ends = np.cumsum(t.a_sizes + t.b_sizes).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


@dataclass
class Tokens:
    """Both tokenizers' tokens of many chunks, one after the other: ids, end bytes, and tokens for each chunk."""

    a: np.ndarray
    a_ends: np.ndarray
    a_sizes: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray
    b_sizes: np.ndarray


def nearest_common(t: Tokens, start: np.ndarray, step: int, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each start on, the first token of ``a`` that ends where one of ``b`` does, and the latter.

    Ends are located by bisection. The search gives up at ``stop``.
    """
    at, other, open_ = start.copy(), np.full(len(start), -1), np.flatnonzero(start != stop)
    while len(open_):
        ends = t.a_ends[at[open_]]
        found = np.searchsorted(t.b_ends, ends)
        common = t.b_ends[found] == ends
        other[open_[common]] = found[common]
        open_ = open_[~common]
        at[open_] += step
        open_ = open_[at[open_] != stop[open_]]
    return at, other


def last_of_groups(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token is the last of its group, for both tokenizers.

    All open intervals are divided at once. What lies between the common ends next to an
    interval's middle is one group; the parts before and after it stay open.
    """
    a_last, b_last = np.zeros(len(t.a), bool), np.zeros(len(t.b), bool)
    after = np.cumsum(t.a_sizes)
    first, after = (after - t.a_sizes)[t.a_sizes > 0], after[t.a_sizes > 0]
    while len(first):
        middle = (first + after) // 2
        low, _ = nearest_common(t, middle - 1, -1, first - 1)
        high, high_b = nearest_common(t, middle, 1, after)
        a_last[high], b_last[high_b] = True, True
        left, right = low >= first, high + 1 < after
        first, after = np.append(first[left], high[right] + 1), np.append(low[left] + 1, after[right])
    return a_last, b_last


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Block:
    """Documents as chunk numbers, and what the tokenizers make of each distinct chunk."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.pair, self.numbers, self.ids, self.docs = pair, Numbers(), [], []

    def add(self, id_: int | None, text: str | None) -> None:
        self.ids.append(id_)
        self.docs.append(np.array([self.numbers[c] for c in self.pair.chunks(text)] if text else [], np.int32))

    def row(self, name: str) -> dict:
        """The block as one row of ``BLOCK``; documents with a chunk that didn't come back have no tokens."""
        chunks, texts, counts, links = list(self.numbers), [], [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(chunks), SLICE):
            some = self.pair.aligned(chunks[at : at + SLICE])
            texts += some[0]
            counts.append(some[1])
            links.append(some[2])
        counts, links = np.concatenate(counts), np.concatenate(links)
        per_chunk = counts[:, 3]
        sizes, codes = np.array([len(d) for d in self.docs], np.int64), np.concatenate([np.zeros(0, np.int32), *self.docs])
        bad = summed((counts[:, 0] == 0)[codes].astype(np.int64), sizes) > 0
        codes, sizes = codes[np.repeat(~bad, sizes)], np.where(bad, 0, sizes)
        sums = summed(counts[codes], sizes)
        digest = lambda d: hashlib.sha256(";".join(map(texts.__getitem__, d.tolist())).encode()).hexdigest()
        pairs, place = np.unique(links, return_inverse=True)
        times = np.repeat(np.bincount(codes, minlength=len(texts)), per_chunk)
        return {
            "block": name, "ids": self.ids, "n_chunks": sizes, **dict(zip(COUNTS, sums.T)),
            "groups": [digest(d) if n else "" for d, n in zip(self.docs, sizes)],
            "codes": packed(codes), "chunks": packed(per_chunk), "links": packed(place),
            "pairs": pairs, "times": np.bincount(place, times, len(pairs)).astype(np.int64),
        }


def summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of rows with the given sizes."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def packed(numbers: np.ndarray) -> bytes:
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.astype(np.int32).tobytes(), "zstd", asbytes=True)


def unpacked(value: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(value[8:], 4 * int.from_bytes(value[:8], "little"), "zstd", asbytes=True), np.int32)


def aligned_blocks(docs: DataFrame, first: str, second: str, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents with their token counts, chunk numbers and linked pairs."""
    files = [open(path, "rb").read() for path in (first, second)]
    # A worker keeps broadcast values from task to task, so it also keeps the loaded tokenizers there.
    shipped, schema = docs.sparkSession.sparkContext.broadcast({"files": files}), pa_schema()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        kept = shipped.value
        if "pair" not in kept:
            kept["pair"] = TokenizerPair(*kept["files"])
        pair, task, n = kept["pair"], TaskContext.get().partitionId(), 0
        block = Block(pair)
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"]):
                block.add(id_.as_py(), text.as_py())
                if len(block.numbers) >= CHUNKS:
                    yield pa.RecordBatch.from_pylist([block.row(f"{task}-{n}")], schema)
                    block, n = Block(pair), n + 1
        if block.ids:
            yield pa.RecordBatch.from_pylist([block.row(f"{task}-{n}")], schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, BLOCK)


def pa_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in BLOCK.split(", "))])


def with_counts(blocks: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    row = blocks.to_pylist()[0]
    codes, chunks, links = (unpacked(row[c]) for c in ("codes", "chunks", "links"))
    counted = counted.sort_by("pair")  # as the block numbers them
    values = np.stack([counted["best"].to_numpy(), counted["total"].to_numpy()], axis=1)
    sums = summed(summed(values[links], chunks)[codes], np.array(row["n_chunks"], np.int64))
    counts = {c: pa.array(row[c], pa.int64()) for c in COUNTS}
    return pa.table({"id": pa.array(row["ids"], pa.int64()), **counts, "n_best": sums[:, 0], "count_sum": sums[:, 1], "groups_sha256": pa.array(row["groups"], pa.string())})


def token_links(docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``first`` and ``second`` are the tokenizers' files, by default the byte-level and the piece
    vocabulary in the folder that TOKENIZER_DIR names; only the driver reads them. Returns
    ``id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, how many links belong to
    a pair that is the most frequent one of its second token (``n_best``), the sum of the
    pairs' corpus-wide counts over all links, and a digest of the groups.

    Null and empty texts have no tokens; neither have texts that a tokenizer changes, such as
    by normalising characters. Repeated rows count each time.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    first, second = first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model")
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "token_blocks")
    aligned_blocks(docs, first, second, id_col, text_col).write.parquet(path)
    pairs = spark.read.parquet(path).select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1))))
    totals = totals.select("pair", "total", (F.col("total") == most).cast("long").alias("best"))
    counted = pairs.select("block", "pair").join(totals, "pair")
    waiting = spark.read.parquet(path).drop("pairs", "times")
    out = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return waiting.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(with_counts, out)
