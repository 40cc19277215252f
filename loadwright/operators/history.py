"""Every version of a daily row that a source ever gave, with the time for which it held.

The history keeps one *observation* for each key and request time, also those that changed
nothing. They are needed when an older payload arrives late and falls between two others: so
the history never depends on the order in which payloads are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import WEATHER_DAILY, Contract
from loadwright.operators.align import contract_align
from loadwright.operators.merge import latest_per_key
from loadwright.sinks.months import MonthTable, month_of
from loadwright.sinks.warehouse import Warehouse, loadable_key_filter
from loadwright.sources.weather import weather_flatten

ORDER = ["payload_id", "place"]


def observations(payloads: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """What each request time says about each key: the larger payload id, then the later place in it, wins."""
    flat = weather_flatten(payloads, contract, place=True)
    typed = contract_align(flat, contract, keep=("requested_at", *ORDER)).where(loadable_key_filter(contract))
    return one_per_request(typed, contract)


def one_per_request(rows: DataFrame, contract: Contract) -> DataFrame:
    keys = [*contract.model.key_names, "requested_at"]
    return latest_per_key(rows, keys, ORDER, [c for c in contract.model.names if c not in keys])


def versions(observed: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Mark the observations that changed a value, and when the next change came (``valid_to``)."""
    keys = contract.model.key_names
    values = F.struct(*[c for c in contract.model.names if c not in keys])
    by_time = Window.partitionBy(*keys).orderBy("requested_at")
    changed = (F.row_number().over(by_time) == 1) | ~values.eqNullSafe(F.lag(values).over(by_time))
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    return observed.withColumn("changed", changed).withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("requested_at"))).over(later))


def history_table(wh: Warehouse, contract: Contract = WEATHER_DAILY) -> MonthTable:
    added = [("requested_at", T.TimestampNTZType()), ("payload_id", T.LongType()), ("place", T.IntegerType()), ("changed", T.BooleanType()), ("valid_to", T.TimestampNTZType())]
    schema = T.StructType([*contract.model.schema().fields, *[T.StructField(*f) for f in added]])
    return MonthTable(wh.spark, wh.path("history", contract.final.table), schema, contract.date_key)


def add_to_history(wh: Warehouse, payloads: DataFrame, contract: Contract = WEATHER_DAILY) -> None:
    """Add landed payloads to the stored history; only the months they cover are read and written."""
    table, path = history_table(wh, contract), wh.scratch("observations")
    observations(payloads, contract).write.parquet(path)
    new = wh.spark.read.parquet(path)
    months = sorted(r["m"] for r in new.select(month_of(contract.date_key).alias("m")).distinct().collect())
    if months:
        known = table.read(months).select(new.columns)
        table.commit(table.write(versions(one_per_request(known.unionByName(new), contract), contract), months))


def stored_history(wh: Warehouse, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """One row for each key and unbroken time without a change, valid from ``valid_from`` to before ``valid_to``."""
    rows = history_table(wh, contract).read().where("changed")
    return rows.select(*contract.model.names, F.col("requested_at").alias("valid_from"), "valid_to")
