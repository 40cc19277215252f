"""Cities that fall silent, watched on a stream of staged rows.

The state holds the *spells* of each city: times without a gap longer than allowed, as first
and last sign of life. A late row may join two spells. So the state is the same for any order
of rows and any batch boundaries. Each batch writes the state that follows from the one before
it, so a batch that runs again after a failure writes the same once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.io import path_exists
from loadwright.sinks.warehouse import Warehouse
from loadwright.streaming.loads import table_stream

SPELLS = "city string, first timestamp_ntz, last timestamp_ntz, batch bigint"


def signs_of_life(staged: DataFrame) -> DataFrame:
    """First and last row of each city and calendar day; rows without a city count for the table's time only."""
    return staged.groupBy("city", F.to_date("received_at").alias("day")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("day")


def joined_spells(spells: DataFrame, allowed: dt.timedelta) -> DataFrame:
    """Join spells of a city that are at most ``allowed`` apart."""
    by_time = Window.partitionBy("city").orderBy("first", "last")
    so_far = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = spells.withColumn("starts", F.coalesce((F.col("first") > so_far + F.lit(allowed)).cast("int"), F.lit(0)))
    numbered = starts.withColumn("spell", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("city", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def silences(spells: DataFrame, allowed: dt.timedelta) -> DataFrame:
    """The times between a city's spells, and since its last one if that is long ago in the table's time."""
    latest = F.lit(spells.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    resumed = F.lead("first").over(Window.partitionBy("city").orderBy("first"))
    found = spells.where("city is not null").select("city", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return found.where(F.col("resumed_at").isNotNull() | (latest > F.col("silent_since") + F.lit(allowed)))


def watch_silence(wh: Warehouse, source: DataFrame, days: int = 7) -> DataFrame:
    """Fold a stream of staged rows into the stored spells and return all silences of more than ``days`` days.

    Run again on the same warehouse, it goes on where it stopped.
    """
    if days < 1:
        raise ValueError("days must be 1 or more")
    root, allowed = wh.path("state", "city_spells"), dt.timedelta(days=days)
    state = lambda: wh.spark.read.schema(SPELLS).parquet(root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        spells = signs_of_life(batch)
        if batch_id > 0:
            spells = spells.unionByName(state().where(F.col("batch") == batch_id - 1).drop("batch"))
        joined_spells(spells, allowed).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    stream = source.select("city", "received_at").writeStream.foreachBatch(fold)
    stream.option("checkpointLocation", wh.path("checkpoints", "city_spells")).trigger(availableNow=True).start().awaitTermination()
    if not path_exists(wh.spark, root):
        return wh.spark.createDataFrame([], "city string, silent_since timestamp_ntz, resumed_at timestamp_ntz")
    last = state().agg(F.max("batch")).first()[0]
    return silences(state().where(F.col("batch") == last).drop("batch"), allowed)


def silent_cities(spark: SparkSession, base_dir: str, days: int = 7, warehouse: str | None = None) -> DataFrame:
    """Cities without a staged row for more than ``days`` days; with the ``warehouse`` of an earlier run, go on there."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "silent_cities")
    return watch_silence(wh, table_stream(spark, base_dir, "weather_staging"), days)
