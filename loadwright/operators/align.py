"""Shaping batches to a contract: projection, lenient alignment, lineage and layouts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.contracts import Contract
from loadwright.functions.casts import lenient_cast, wall_time


def contract_project(df: DataFrame, contract: Contract) -> DataFrame:
    """Keep only columns named exactly like a contract column, in input order, unchanged."""
    wanted = set(contract.model.names)
    return df.select(*[F.col(c) for c in df.columns if c in wanted])


def aligned_columns(df: DataFrame, contract: Contract) -> list[Column]:
    """One lenient-cast (or typed NULL) column per contract column, in contract order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for col in contract.model.columns:
        target = col.spark_type
        if col.name in types:
            expr = lenient_cast(F.col(col.name), types[col.name], target)
        else:
            expr = F.lit(None).cast(target)
        out.append(expr.alias(col.name))
    return out


def contract_align(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """All contract columns in contract order, cast leniently; absent ones NULL, extras dropped.

    ``keep`` names extra input columns to carry along after the contract columns
    (for example ``received_at`` for latest-wins selection).
    """
    return df.select(*aligned_columns(df, contract), *[F.col(k) for k in keep])


def lineage_stamp(
    df: DataFrame,
    contract: Contract,
    layer: str = "stg",
    load_dts: dt.datetime | None = None,
    label: str | None = None,
) -> DataFrame:
    """Staging rows get ``source`` = 'system | contract' (or ``label``); final rows get ``load_dts``."""
    if layer == "stg":
        return df.withColumn("source", F.lit(label or contract.staging_source_label))
    if load_dts is None:
        raise ValueError("the final layer needs a load timestamp")
    return df.withColumn("load_dts", wall_time(load_dts))


def export_layout(aligned: DataFrame, contract: Contract, dts: dt.datetime) -> DataFrame:
    """Date key, the other keys, the export time ``dts``, then the rest in contract order."""
    keys = [contract.date_key] + [k for k in contract.model.key_names if k != contract.date_key]
    rest = [c for c in contract.model.names if c not in keys]
    return aligned.select(
        *keys, wall_time(dts).alias("dts"), *rest
    )


def row_source_id(df: DataFrame, columns: Iterable[str] = ("date", "currency", "exchange_rate")) -> DataFrame:
    """Add a repeatable 64-bit ``source_id``: equal (date, currency, rate) give equal ids.

    xxhash64 over the values plus a NULL mask, so NULL never aliases another value.
    """
    cols = [F.col(c) for c in columns]
    null_mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return df.withColumn("source_id", F.xxhash64(*cols, null_mask))


def currency_filter(df: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Keep rows whose currency equals one of ``currencies`` exactly (case-sensitive)."""
    return df.where(F.col("currency").isin(list(currencies)))


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name; absent columns become NULL, repeats stay."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
