"""Load audit trail: one record per job step with its measured row count.

Counts come from ``DataFrame.observe`` on the writes themselves, so auditing adds no
extra pass over the data. Records are appended to the warehouse's audit table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("execution_date", T.TimestampNTZType(), False),
        T.StructField("contract_name", T.StringType(), False),
        T.StructField("source_system", T.StringType(), False),
        T.StructField("level", T.StringType(), False),
        T.StructField("step", T.StringType(), False),
        T.StructField("target_table", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
    ]
)


@dataclass
class AuditTrail:
    """Collects step records during a run; ``flush`` appends them in one small write."""

    contract_name: str
    source_system: str
    execution_date: dt.datetime
    target_table: str | None = None
    records: list[tuple] = field(default_factory=list)

    def step(self, step: str, row_count: int | None, level: str = "INFO") -> None:
        self.records.append(
            (
                self.execution_date,
                self.contract_name,
                self.source_system,
                level,
                step,
                self.target_table,
                None if row_count is None else int(row_count),
            )
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.records, AUDIT_SCHEMA)

    def flush(self, spark: SparkSession, path: str) -> None:
        if self.records:
            self.frame(spark).coalesce(1).write.mode("append").parquet(path)
            self.records = []


def load_audit_summary(log: DataFrame) -> DataFrame:
    """Per (contract, step, level) as stored: runs, rows logged, first and last run."""
    return log.groupBy("contract_name", "step", "level").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("row_count").cast("bigint").alias("rows"),
        F.min("execution_date").alias("first_run"),
        F.max("execution_date").alias("last_run"),
    )


def merge_watermark(log: DataFrame, contract_name: str) -> dt.datetime | None:
    """Time of the latest successful merge logged for a contract, if any."""
    return (
        log.where(
            (F.col("contract_name") == contract_name)
            & (F.col("step") == "merge")
            & (F.col("level") == "INFO")
        )
        .agg(F.max("execution_date"))
        .first()[0]
    )


def audit_reconcile(log: DataFrame, table_rows: DataFrame, target_table: str) -> DataFrame:
    """Latest logged merge row count of a target table against its stored row count."""
    latest = (
        log.where((F.col("target_table") == target_table) & (F.col("step") == "merge"))
        .groupBy("target_table")
        .agg(F.max(F.struct("execution_date", "log_id", "row_count")).alias("m"))
    )
    actual = table_rows.agg(F.count(F.lit(1)).alias("actual"))
    actual_n = actual.first()[0]
    return latest.select(
        "target_table",
        F.col("m.row_count").cast("int").alias("logged"),
        F.lit(actual_n).cast("bigint").alias("actual"),
        (F.col("m.row_count") == F.lit(actual_n)).alias("matches"),
    )
