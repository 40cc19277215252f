"""A path-based warehouse: staging, final, dimension, quarantine and audit tables.

Tables are Parquet folders under one root. Final tables are kept by month of the contract's
date key (``months.py``), so a merge reads and writes only the months it touches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import MAX_STRING_LENGTH, Contract
from loadwright.io import fresh_dir, path_exists
from loadwright.sinks.months import MonthTable

def final_schema(contract: Contract) -> T.StructType:
    """Final-layer layout: id, contract columns, load_dts, source_id."""
    fields = [T.StructField("id", T.LongType(), False)]
    fields += list(contract.model.schema().fields)
    fields += [
        T.StructField("load_dts", T.TimestampNTZType(), False),
        T.StructField("source_id", T.IntegerType(), False),
    ]
    return T.StructType(fields)


def staging_schema(contract: Contract) -> T.StructType:
    """Staging layout: contract columns plus the lineage label ``source``."""
    return T.StructType(
        list(contract.model.schema().fields) + [T.StructField("source", T.StringType(), False)]
    )


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    stored: dict[str, DataFrame] = field(default_factory=dict)  # continued final tables, by contract

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        return cls(spark, fresh_dir(spark, purpose))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def scratch(self, name: str) -> str:
        """A fresh folder for intermediate results of this warehouse's runs."""
        return fresh_dir(self.spark, f"scratch/{name}")

    # ---- final layer -------------------------------------------------------------
    def final(self, contract: Contract) -> MonthTable:
        """The final table, kept by month of the contract's date key."""
        root = self.path(contract.final.schema, contract.final.table)
        return MonthTable(self.spark, root, final_schema(contract), contract.date_key, self.stored.get(contract.name))

    def continue_final(self, stored: DataFrame, contract: Contract) -> None:
        """Let this warehouse's final table continue ``stored``, which is read where it lies.

        A later run on the same warehouse has to name the same table again.
        """
        self.stored[contract.name] = stored

    # ---- staging layer -----------------------------------------------------------
    def staging_path(self, contract: Contract) -> str:
        return self.path(contract.staging.schema, contract.staging.table)

    def write_staging(self, rows: DataFrame, contract: Contract, truncate: bool | None = None) -> None:
        """Insert a batch by column name: replace the table (truncate) or append to it.

        The batch is cast to the contract's staging layout, so a missing table is created
        from the contract by the write itself.
        """
        truncate = contract.staging.truncate_before_load if truncate is None else truncate
        layout = staging_schema(contract)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields])
        typed.write.mode("overwrite" if truncate else "append").parquet(self.staging_path(contract))

    def read_staging(self, contract: Contract) -> DataFrame:
        return self.spark.read.schema(staging_schema(contract)).parquet(self.staging_path(contract))

    # ---- generic tables ----------------------------------------------------------
    def write_table(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> str:
        path = self.path(layer, table)
        df.write.mode(mode).parquet(path)
        return path

    def read_table(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))


def constraint_metrics(contract: Contract) -> list:
    """Counts of load-stopping violations, to observe while a batch is written.

    NULL in a non-nullable column and text over the length limit; repeated keys are
    ruled out where the batch is built by one aggregation per key.
    """
    metrics = []
    for c in contract.model.columns:
        if not c.nullable:
            metrics.append(F.count_if(F.col(c.name).isNull()).alias(f"null:{c.name}"))
        if isinstance(c.spark_type, T.StringType):
            metrics.append(F.count_if(F.length(c.name) > MAX_STRING_LENGTH).alias(f"length:{c.name}"))
    return metrics


def loadable_key_filter(contract: Contract):
    """Rows whose keys are present and whose key strings fit the 255-character limit."""
    cond = F.lit(True)
    for c in contract.model.business_keys:
        cond = cond & F.col(c.name).isNotNull()
        if isinstance(c.spark_type, T.StringType):
            cond = cond & (F.length(c.name) <= MAX_STRING_LENGTH)
    return cond
