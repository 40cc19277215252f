"""Tables kept by month, replaced one set of months at a time.

A publish writes the new months once, into a folder of its own, and then appends one small
file to the table's *manifest*. Readers take each month from the folder that the manifest
names last, so they see a publish whole or not at all, and a stopped one leaves the table as
it was. Folders that no longer hold a current month stay where they are; nothing is deleted.

A table may continue an existing one (``stored``). That one is read where it lies, for the
months that were never published, and is never copied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.io import path_exists

MONTH = "date_month"
MANIFEST = "version bigint, month int, folder string, max_id bigint"


def month_of(date_col: str | Column) -> Column:
    """The month of a date as one integer, yyyyMM."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 100 + F.month(d)).cast("int")


@dataclass
class WrittenMonths:
    """Months written but not yet visible; ``metrics`` were observed during the write."""

    months: list[int]
    folders: dict[int, str | None]
    metrics: dict


@dataclass
class MonthTable:
    spark: SparkSession
    root: str
    schema: T.StructType
    date_key: str
    stored: DataFrame | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def manifest(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST).parquet(self.manifest_path)

    def version(self) -> int:
        """The number of the last publish; 0 before the first one."""
        log = self.manifest()
        return (log.agg(F.max("version")).first()[0] or 0) if log is not None else 0

    def folders(self, version: int | None = None) -> dict[int, str | None]:
        """The current folder of every published month, or that of an earlier version; None for a month left without rows."""
        log = self.manifest()
        if log is None:
            return {}
        if version is not None:
            log = log.where(F.col("version") <= version)
        latest = log.where("month is not null").groupBy("month").agg(F.max(F.struct("version", "folder")).alias("last"))
        return {r["month"]: r["last"]["folder"] for r in latest.collect()}

    def stored_rows(self, months: list[int] | None = None, without: list[int] | None = None) -> DataFrame:
        """Rows of the continued table, of some months only or without some."""
        if self.stored is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        month = month_of(self.date_key)
        if months is not None:
            # The bounds reach the Parquet scan, which the month itself does not.
            first, last = (F.to_date(F.lit(str(m)), "yyyyMM") for m in (min(months, default=190001), max(months, default=190001)))
            rows = rows.where(F.col(self.date_key).between(first, F.last_day(last)) & month.isin(months))
        if without:
            rows = rows.where(month.isNull() | ~month.isin(without))
        return rows

    def read(self, months: list[int] | None = None, version: int | None = None) -> DataFrame:
        """The current rows or those of an earlier version, of all months or of some."""
        current = self.folders(version)
        paths = [f for m, f in sorted(current.items()) if f and (months is None or m in months)]
        if months is None:
            rows = self.stored_rows(without=sorted(current))
        else:
            rest = [m for m in months if m not in current]
            rows = self.stored_rows(rest) if rest else None
        if not paths:
            return rows if rows is not None else self.spark.createDataFrame([], self.schema)
        published = self.spark.read.schema(self.schema).parquet(*paths)
        return published if rows is None or self.stored is None else published.unionByName(rows)

    def largest_id(self) -> int:
        """The largest id published or reserved; before the first publish, that of the continued table."""
        log = self.manifest()
        known = log.agg(F.max("max_id")).first()[0] if log is not None else None
        if known is None and self.stored is not None:
            known = self.stored.agg(F.max("id")).first()[0]
        return int(known or 0)

    def write(self, rows: DataFrame, months: list[int], *metrics: Column) -> WrittenMonths:
        """Write all rows that ``months`` shall hold; ``commit`` makes them visible.

        ``rows`` may have more columns than the table, for the metrics to use.
        """
        folder, seen = f"{self.root}/months/{uuid.uuid4().hex}", Observation()
        # Each month goes to few files: adaptive execution splits large months and joins small ones.
        dealt = rows.withColumn(MONTH, month_of(self.date_key)).hint("rebalance", MONTH)
        dealt = dealt.observe(seen, F.collect_set(MONTH).alias("months"), *metrics)
        dealt.select(*self.schema.names, MONTH).write.partitionBy(MONTH).parquet(folder)
        held = set(seen.get["months"])
        return WrittenMonths(months, {m: f"{folder}/{MONTH}={m}" if m in held else None for m in months}, seen.get)

    def commit(self, written: WrittenMonths, max_id: int | None = None) -> None:
        self._append([(m, written.folders[m], max_id) for m in written.months])

    def reserve_ids(self, max_id: int) -> None:
        """Make later loads number their rows after ``max_id``."""
        self._append([(None, None, max_id)])

    def _append(self, entries: list[tuple]) -> None:
        version = self.version() + 1
        # One file, which appears whole or not at all.
        self.spark.createDataFrame([(version, *e) for e in entries], MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest_path)
