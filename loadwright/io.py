"""Reading landed tables and allocating run-scoped output folders.

Outputs of a run (staging and final tables, CSV exports, audit and quarantine tables)
live under a shared *work root*: the folder named by ``loadwright.work.dir`` or, failing
that, the cluster's ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so
reruns never trample each other and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "loadwright.work.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for run outputs, taken from the session configuration.

    Order: ``loadwright.work.dir``, then ``spark.checkpoint.dir``. A local session may do
    without: all its tasks see the SQL warehouse folder. On a cluster that folder may be
    local to one machine, so the run is refused.
    """
    keys = [WORK_DIR_CONF, "spark.checkpoint.dir"]
    if spark.conf.get("spark.master", "").startswith("local"):
        keys.append("spark.sql.warehouse.dir")
    for key in keys:
        root = spark.conf.get(key, None)
        if root:
            return root.rstrip("/")
    raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of ``purpose``."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/loadwright/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # missing path or no Parquet files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
