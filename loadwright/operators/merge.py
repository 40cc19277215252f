"""Latest-wins selection, surrogate keys, source resolution and fact upserts.

Scale notes
-----------
* Latest-wins is one ``groupBy(keys)`` with ``max``/``min`` over structs: partial
  aggregation combines revisions map-side, so a hot key never ships all its rows.
* Surrogate keys are dense and deterministic without a single-partition window: keys
  are hashed into buckets, counted per bucket (one small row per bucket reaches the
  driver), and numbered inside each bucket by key order.
* Upserts join on the full business key, so a hot city spreads over its many dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.casts import wall_time
from loadwright.io import fresh_dir

EPOCH = dt.datetime(1970, 1, 1)


def reversed_order(c: Column, dtype: T.DataType) -> Column:
    """A value that sorts in the opposite order of ``c`` (NULL stays NULL)."""
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", wall_time(EPOCH), c)
    if isinstance(dtype, (T.TimestampType,)):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.datediff(c, F.lit(EPOCH.date()))
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"cannot order descending by {dtype}")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    drop_ties: bool = False,
) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    With ``drop_ties``, a key whose greatest-order rows carry differing values gives no
    row (exact copies are not a tie). Output: keys, order columns, value columns.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    payload = F.struct(*[F.col(v) for v in values]).alias("v")
    aggs = [F.max(F.struct(*[F.col(o) for o in order], payload)).alias("hi")]
    if drop_ties:
        flipped = [reversed_order(F.col(o), types[o]).alias(o) for o in order]
        aggs.append(F.min(F.struct(*flipped, payload)).alias("lo"))
    grouped = rows.groupBy(*keys).agg(*aggs)
    if drop_ties:
        grouped = grouped.where(F.col("hi.v").eqNullSafe(F.col("lo.v")))
    return grouped.select(
        *keys,
        *[F.col(f"hi.{o}").alias(o) for o in order],
        *[F.col(f"hi.v.{v}").alias(v) for v in values if v not in keys],
    )


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def assign_surrogate_keys(
    new_rows: DataFrame,
    keys: Sequence[str],
    start_after: int,
    buckets: int,
    id_column: str = "id",
) -> DataFrame:
    """Number rows (unique on ``keys``) start_after+1 .. start_after+n, deterministically.

    Bucket counts (at most ``buckets`` small rows) are the only data reaching the driver.
    """
    return numbered(new_rows.withColumn("_bucket", key_bucket(keys, buckets)), keys, start_after, id_column)


def numbered(bucketed: DataFrame, order: Sequence[str], start_after: int, id_column: str) -> DataFrame:
    """Number rows by ``_bucket``, then ``order``; each bucket starts where the one before it ended."""
    counts = {r["_bucket"]: r["count"] for r in bucketed.groupBy("_bucket").count().collect()}
    before = [start_after]
    for b in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(b, 0))
    offset = F.lit(before).cast("array<bigint>")[F.col("_bucket")]
    w = Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in order])
    return bucketed.withColumn(id_column, offset + F.row_number().over(w)).drop("_bucket")


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table (reads only that column)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def max_source_id(source_systems: DataFrame) -> DataFrame:
    """The largest registered SourceID, or 1 when there is none."""
    return source_systems.agg(
        F.coalesce(F.max("source_id"), F.lit(1)).cast("int").alias("max_source_id")
    )


def system_name(source: Column) -> Column:
    """System part of a lineage label: the text before the first ' | ', else all of it."""
    return F.when(F.instr(source, " | ") > 0, F.substring_index(source, " | ", 1)).otherwise(source)


def source_resolve(
    source_systems: DataFrame, names: DataFrame, now: dt.datetime
) -> DataFrame:
    """Source dimension after registering unknown system names with the next free ids.

    ``names`` has one column ``source_system``. Matching is exact. Unknown names are
    numbered in their order, by ranges that separate tasks sort.
    """
    known = source_systems.select("source_id", "source_system", "description", "created_date")
    unknown = (
        names.where(F.col("source_system").isNotNull())
        .distinct()
        .join(known.select("source_system"), "source_system", "left_anti")
    )
    top = source_systems.agg(F.coalesce(F.max("source_id"), F.lit(0))).first()[0]
    # Written, so that counting and numbering see the same ranges.
    path = fresh_dir(names.sparkSession, "scratch/source_names")
    unknown.repartitionByRange("source_system").withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    ranges = names.sparkSession.read.parquet(path)
    registered = numbered(ranges, ["source_system"], int(top), "source_id").select(
        F.col("source_id").cast("int"),
        "source_system",
        F.lit(None).cast("string").alias("description"),
        wall_time(now).alias("created_date"),
    )
    return known.unionByName(registered)


def lookup_source_id(source_systems: DataFrame, system: str) -> int | None:
    """SourceID registered under exactly ``system`` (smallest if registered twice)."""
    row = source_systems.where(F.col("source_system") == system).agg(F.min("source_id")).first()
    return None if row[0] is None else int(row[0])
