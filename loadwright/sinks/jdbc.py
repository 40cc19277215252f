"""Bulk insert into a relational table over JDBC.

Spark's JDBC writer batches inserts per partition (``batchsize``) and bounds parallel
connections with ``numPartitions``. Column types come from the contract, so the table
it creates matches the contract's relational mapping; NULLs are sent as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadwright.contracts import MAX_STRING_LENGTH, Contract, base_logical_type

# Relational column types per logical type, for table creation.
JDBC_COLUMN_TYPES = {
    "string": f"VARCHAR({MAX_STRING_LENGTH})",
    "int": "INTEGER",
    "float": "DOUBLE",
    "date": "DATE",
    "datetime": "TIMESTAMP",
    "bit": "BOOLEAN",
}


def column_types(contract: Contract, extra: dict[str, str] | None = None) -> str:
    parts = [
        f"{c.name} {JDBC_COLUMN_TYPES.get(base_logical_type(c.logical_type), JDBC_COLUMN_TYPES['string'])}"
        for c in contract.model.columns
    ]
    parts += [f"{k} {v}" for k, v in (extra or {}).items()]
    return ", ".join(parts)


def jdbc_bulk_load(
    df: DataFrame,
    url: str,
    table: str,
    contract: Contract,
    mode: str = "append",
    batch_size: int = 10_000,
    connections: int = 8,
    properties: dict[str, str] | None = None,
    extra_types: dict[str, str] | None = None,
) -> None:
    """Insert ``df`` into ``table``; overwrite empties it first (truncate), append keeps rows."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(connections))
        .option("truncate", "true")
        .option("createTableColumnTypes", column_types(contract, extra_types))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def jdbc_read(
    spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a table back and cast its columns to ``schema``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            df[lower[f.name.lower()]].cast(
                T.TimestampNTZType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType
            ).alias(f.name)
            for f in schema.fields
        ]
    )
