"""Order-independent upserts from a stream into a final table.

Every micro-batch is reduced to the best version of each business key it holds (greatest
ordering columns) -- and, when ties must block a load, the least one too. These *partials* wait
in a folder named after the batch, which a batch replayed after a failure writes again. Once
the stream has caught up, ``publish`` folds all waiting partials into a *state* table and
recomputes the final table's touched months from the immutable *base* (the stored table that
the final one continues, read where it lies) and the state. So each month is written once for
each run, however many batches touched it. All folds are max/min: the result depends neither
on how rows were cut into batches nor on their order, and a publish may be repeated.

New keys get a surrogate id the first time they win and keep it; state and final are kept
by month, so a run writes only the months it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import Contract
from loadwright.io import path_exists
from loadwright.operators.merge import reversed_order, assign_surrogate_keys
from loadwright.plans.common import key_buckets
from loadwright.sinks.months import MonthTable, month_of
from loadwright.sinks.warehouse import Warehouse
from loadwright.functions.casts import wall_time


@dataclass
class StreamUpsert:
    """Reduce batches of candidate rows, then publish the months they touch in the final table."""

    wh: Warehouse
    contract: Contract
    order: Sequence[str]
    drop_ties: bool
    now: dt.datetime
    source_id: int

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    @property
    def keys(self) -> list[str]:
        return self.contract.model.key_names

    @property
    def values(self) -> list[str]:
        return self.contract.model.names

    def state(self, schema: T.StructType | None = None) -> MonthTable:
        """Best versions per key; the schema is that of the folded rows."""
        root = self.wh.path("state", self.contract.final.table)
        return MonthTable(self.spark, root, schema or T.StructType(), self.contract.date_key)

    def _partials(self, candidates: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in candidates.schema.fields}
        payload = F.struct(*[F.col(v) for v in self.values]).alias("v")
        aggs = [F.max(F.struct(*[F.col(o) for o in self.order], payload)).alias("hi")]
        if self.drop_ties:
            flipped = [reversed_order(F.col(o), types[o]).alias(o) for o in self.order]
            aggs.append(F.min(F.struct(*flipped, payload)).alias("lo"))
        return candidates.groupBy(*self.keys).agg(*aggs).withColumn("id", F.lit(None).cast("bigint"))

    @property
    def waiting(self) -> str:
        return self.wh.path("state", f"{self.contract.final.table}_partials")

    @property
    def published(self) -> str:
        return self.wh.path("state", f"{self.contract.final.table}_published")

    def keep(self, candidates: DataFrame, batch_id: int) -> None:
        """Reduce one micro-batch of typed, loadable candidate rows (values plus order columns)."""
        self._partials(candidates).write.mode("overwrite").parquet(f"{self.waiting}/batch={batch_id}")

    def publish(self) -> None:
        """Fold the batches kept since the last publish into the state and the final table."""
        if not path_exists(self.spark, self.waiting):
            return
        partial, done = self.spark.read.parquet(self.waiting), -1
        if path_exists(self.spark, self.published):
            done = self.spark.read.parquet(self.published).agg(F.max("batch")).first()[0]
        partial = partial.where(F.col("batch") > done)
        last = partial.agg(F.max("batch")).first()[0]
        periods = partial.select(month_of(self.contract.date_key).alias("m")).distinct().collect()
        if periods:
            self._fold(partial.drop("batch"), sorted(r["m"] for r in periods))
            self.spark.createDataFrame([(last,)], "batch bigint").write.mode("append").parquet(self.published)

    def _fold(self, partial: DataFrame, periods: list[int]) -> None:
        state, final = self.state(partial.schema), self.wh.final(self.contract)
        aggs = [F.max("hi").alias("hi"), F.max("id").alias("id")]
        if self.drop_ties:
            aggs.append(F.min("lo").alias("lo"))
        folded = partial.unionByName(state.read(periods)).groupBy(*self.keys).agg(*aggs)

        base = final.stored_rows(periods)
        tie = (~F.col("hi.v").eqNullSafe(F.col("lo.v"))) if self.drop_ties else F.lit(False)
        need_id = folded.where(F.col("id").isNull() & ~tie).select(*self.keys).join(base.select(*self.keys), self.keys, "left_anti")
        top = final.largest_id()
        fresh = assign_surrogate_keys(need_id, self.keys, top, key_buckets(self.spark), "_fresh_id")
        rows = folded.join(fresh, self.keys, "left").withColumn("id", F.coalesce("id", "_fresh_id"))
        written = state.write(rows, periods, F.max("id").alias("top"))
        # Reserved before the state keeps them: a stop in between leaves a gap, never a reused id.
        final.reserve_ids(max(top, written.metrics["top"] or 0))
        state.commit(written)
        final.commit(final.write(self._final_rows(state.read(periods), base), periods))

    def tied_keys(self) -> DataFrame | None:
        """Keys that aren't loaded because their latest rows differ; None before the first batch."""
        folders = [f for f in self.state().folders().values() if f]
        if not folders:
            return None
        state = self.spark.read.parquet(*folders)
        return state.where(~F.col("hi.v").eqNullSafe(F.col("lo.v"))).select(*self.keys, F.lit("tie").alias("reason"))

    def _final_rows(self, state: DataFrame, base: DataFrame) -> DataFrame:
        """Rows of the final table as base and state give them."""
        if self.drop_ties:
            state = state.where(F.col("hi.v").eqNullSafe(F.col("lo.v")))
        rest = [v for v in self.values if v not in self.keys]
        winners = state.select(
            *self.keys,
            F.col("id").alias("_state_id"),
            *[F.col(f"hi.v.{v}").alias(f"_new_{v}") for v in rest],
        ).withColumn("_hit", F.lit(True))
        now = wall_time(self.now)
        stored = F.col("id").isNotNull()
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        return base.join(winners, self.keys, "full_outer").select(
            F.when(stored, F.col("id")).otherwise(F.col("_state_id")).alias("id"),
            *self.keys,
            *[F.when(hit, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in rest],
            F.when(hit, now).otherwise(F.col("load_dts")).alias("load_dts"),
            F.when(hit, F.lit(self.source_id)).otherwise(F.col("source_id")).cast("int").alias("source_id"),
        )


def run_stream(
    source: DataFrame,
    to_candidates,
    upsert: StreamUpsert,
    checkpoint: str,
    on_batch=None,
) -> None:
    """Drive ``source`` to completion (available-now trigger), reducing each micro-batch.

    ``to_candidates(batch)`` turns a raw batch into typed, loadable candidate rows;
    ``on_batch(batch, batch_id)`` may write side outputs such as quarantined rows. Progress is
    checkpointed, so a restarted stream resumes after the last finished batch. What the
    batches brought appears with ``upsert.publish()``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        upsert.keep(to_candidates(batch), batch_id)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
