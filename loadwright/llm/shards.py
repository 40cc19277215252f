"""Dealing documents into shards of nearly equal size with a histogram sort.

Documents are ordered by a key, and the boundaries between shards are keys. Each round counts
the exact bytes below many candidate boundaries, over all partitions at once, and looks closer
only where a shard's end lies, until every boundary is near enough to its target or no document
is left in between. Only these counts reach the driver. Then all rows move once.

The key puts documents with equal texts next to each other, so copies share a shard unless a
boundary falls between them; a group of copies larger than a shard spreads over several.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.storage import checkpointed

PROBE_BITS = 10  # each round cuts an open interval into 2**10 parts
PART_ROWS = 1_000_000  # rows of a shard that one task numbers
ROW_BYTES = 16  # what a document takes besides its text
LARGEST = 2**63 - 1


def text_code(text: Column) -> Column:
    """CRC-32 of a text; a null one counts as empty."""
    return F.crc32(F.coalesce(text.cast("string"), F.lit("")))


def sort_key(id_: Column, text: Column) -> Column:
    """A number that orders documents by their text's code, then by a hash of their id."""
    return F.shiftleft(text_code(text), 32).bitwiseOR(F.xxhash64(id_).bitwiseAND(F.lit(2**32 - 1)))


def row_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + ROW_BYTES


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that begin the second and every further shard, from rows with ``key`` and ``size``.

    The bytes below each of them differ from their target by at most ``tolerance`` of a
    shard, or by less than with any other boundary if a document is larger than that.
    """
    found, shift, total = {}, 64, None
    sought = {0: (0, list(range(1, shards)))}  # interval -> bytes below it, boundaries in it
    while sought:
        inside = rows if shift == 64 else rows.where(F.shiftright("key", shift).isin(list(sought)))
        finer = max(0, shift - PROBE_BITS)
        counts = inside.groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
        if total is None:
            total = sum(c["size"] for c in counts)
        further = {}
        interval = lambda c: 0 if shift == 64 else c["part"] >> (shift - finer)
        for at, parts in groupby(sorted(counts, key=lambda c: c["part"]), key=interval):
            below, wanted = sought[at]
            for c in parts:
                above = below + c["size"]
                while wanted and total * wanted[0] < above * shards:
                    k = wanted.pop(0)
                    target = total * k / shards
                    off, bound = min((target - below, c["part"]), (above - target, c["part"] + 1))
                    if off <= tolerance * total / shards or c["rows"] == 1 or finer == 0:
                        found[k] = bound << finer
                    else:
                        further.setdefault(c["part"], (below, []))[1].append(k)
                below = above
        sought, shift = further, finer
    return [found[k] for k in sorted(found)]


def shard_of(key: Column, bounds: Sequence[int], first: int = 0) -> Column:
    """How many of the sorted bounds are at or below a key, by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    if bounds[middle] > LARGEST:
        return shard_of(key, bounds[:middle], first)
    return F.when(key < bounds[middle], shard_of(key, bounds[:middle], first)).otherwise(shard_of(key, bounds[middle + 1 :], first + middle + 1))


def sharded(docs: DataFrame, shards: int = 40, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Sizes are UTF-8 bytes and 16 more for each row. Slots number the rows of a shard from 0
    on. Null texts have no bytes. Rows equal in id and text stay in one shard. A shard next
    to a document larger than itself may stay empty. An empty table has no rows.
    """
    id_, text = F.col(id_col), F.col(text_col)
    rows = checkpointed(docs.select(id_.alias("id"), row_size(text).alias("size"), text_code(text).alias("text_crc32"), sort_key(id_, text).alias("key")))
    placed = rows.withColumn("shard", shard_of(F.col("key"), splitters(rows, shards, tolerance)))
    # Each shard is numbered in parts, so that no task holds a whole one.
    parts = 1 + rows.count() // (shards * PART_ROWS)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "id")) - 1
    return placed.join(starts, ["shard", "part"]).select("id", "size", "text_crc32", "shard", (F.col("start") + place).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` for each shard.

    A row holds the document's columns in the struct ``document``. Files have about the bytes
    that the session's adaptive execution aims at.
    """
    id_, text = F.col(id_col), F.col(text_col)
    rows = checkpointed(docs.select(row_size(text).alias("size"), sort_key(id_, text).alias("key")))
    shard = shard_of(sort_key(id_, text), splitters(rows, shards, tolerance))
    docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("document"), shard.alias("shard")).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
