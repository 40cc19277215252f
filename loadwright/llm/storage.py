"""Cutting lineage in storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.io import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, in the session's checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()
