"""CSV export and read-back with options that make text round-trip exactly.

Spark writes a folder of part files, each with its own header; the folder is the
export. Quotes are escaped by doubling, white space is kept, NULL is an empty unquoted
field and an empty string is a quoted empty field. Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header; ``mode`` is 'overwrite' or 'append'."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported CSV write mode {mode!r}")
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# When reading, an unquoted empty field must stay distinct from a quoted empty string:
# the parser hands back this marker for the former, which is then read as NULL.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (multi-line values allowed)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
