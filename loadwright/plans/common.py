"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

# Names the time a run stands for (ISO format), for reruns and backfills.
RUN_TIME_VARIABLE = "LOADWRIGHT_RUN_TIME"


def run_time(now: dt.datetime | None) -> dt.datetime:
    """``now`` if given, else the time named by ``LOADWRIGHT_RUN_TIME``, else the current time."""
    if now is not None:
        return now
    named = os.environ.get(RUN_TIME_VARIABLE)
    return dt.datetime.fromisoformat(named) if named else dt.datetime.now()


def run_date(as_of: dt.date | None) -> dt.date:
    return run_time(None).date() if as_of is None else as_of


def key_buckets(spark: SparkSession) -> int:
    """Buckets for surrogate-key numbering: one per shuffle partition."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
