"""Mixing sources to target weights.

Every source gets an exact number of words, by repeating its documents and drawing the rest.
A document's place in a random permutation comes from its id, and the permutation is cut
into ``BLOCKS`` blocks. A splitting tree divides the sources' block quotas among the output
shards: at each node a multivariate hypergeometric draw decides how many blocks of each
source go to the left half. Each shard then owns disjoint blocks and is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadwright.llm.storage import checkpointed

BLOCKS = 1024
PLACE_BITS = 60  # the first 10 bits of a place are its block; each level of a walk looks 10 bits further
MOST_REPEATS = 3
SHARD_WORDS = 10_000_000
MOST_SOURCES = 2000  # the plan of the mix has about 12 KB for each source; up to here it is broadcast, beyond it is a table


def shared_targets(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_REPEATS) -> list[float]:
    """All words shared by weight; what a source can't take (``most`` times its size) goes to the others."""
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: rows are shards, columns sum to the quotas."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def walked(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan after one more step of every source's walk along its permutation.

    A step looks at up to 1024 parts of the permutation, in order. A part is taken if all that
    fits in it by itself also fits together. Else a single document is passed over, and a part of
    several ends the step: the next one looks inside it. ``fits`` lists from which place on
    documents of which size are taken. ``shift`` is null when a walk has come to its end.
    """
    inside = sizes.join(plan.select("i", "s", "left", "start", "at", "shift"), F.col("source").eqNullSafe(F.col("s")))
    inside = inside.where("unit > 0 and unit <= left and place >= start and shiftright(place, shift + 10) = at")
    parts = inside.groupBy("i", F.expr("shiftright(place, shift)").alias("part")).agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
    parts = parts.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("part", "words", "first", "last"))).alias("parts"))

    def step(w: Column, p: Column) -> Column:
        fits = w["stop"].isNull() & (p["words"] <= w["left"])
        blocked, one = w["stop"].isNull() & (p["words"] > w["left"]), p["first"] == p["last"]
        left = F.when(fits, w["left"] - p["words"]).otherwise(w["left"])
        news = blocked & one & (p["words"] <= F.element_at(w["fits"], -1)["size"])
        return F.struct(
            left.alias("left"), F.when(blocked & ~one, p["part"]).otherwise(w["stop"]).alias("stop"),
            F.when(news, F.concat(w["fits"], F.array(F.struct(p["first"].alias("start"), w["left"].alias("size"))))).otherwise(w["fits"]).alias("fits"),
            F.when(w["end"].isNull() & fits & (100 * left <= w["rest"]), p["last"]).otherwise(w["end"]).alias("end"), w["rest"].alias("rest"),
        )

    begin = F.struct("left", F.lit(None).cast("long").alias("stop"), F.concat("fits", F.array(F.struct("start", F.col("left").alias("size")))).alias("fits"), "end", "rest")
    out = plan.join(parts, "i", "left").withColumn("w", F.when(F.col("parts").isNotNull(), F.aggregate("parts", begin, step)).otherwise(begin))
    going, inner = F.col("shift").isNotNull(), F.col("w.stop").isNotNull()
    top = PLACE_BITS - 10
    return out.select(
        "i", "s", "source_size", "target", "copies", "rest", *[F.when(going, F.col(f"w.{c}")).otherwise(F.col(c)).alias(c) for c in ("left", "fits", "end")],
        F.when(inner, F.expr("shiftleft(w.stop, shift)")).otherwise(F.expr("shiftleft(at + 1, shift + 10)")).alias("start"),
        F.when(inner, F.col("w.stop")).otherwise(F.lit(0).cast("long")).alias("at"),
        F.when(inner, F.col("shift") - 10).when(F.col("shift") < top, F.lit(top)).alias("shift"),
    )


def plan_table(sizes: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """The plan of any number of sources, one row each. Every ``MOST_SOURCES`` of them divide their blocks among all shards."""
    totals = sizes.groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("source_size"))
    totals = checkpointed(totals.orderBy(F.col("s").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id()))
    counts = sorted(totals.groupBy(F.shiftright("row", 33)).count().collect())
    before = [(p, sum(c for _, c in counts[:k])) for k, (p, _) in enumerate(counts)]
    before = F.broadcast(sizes.sparkSession.createDataFrame(before, "p long, before long"))
    i = F.col("before") + F.col("row") % (1 << 33)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (i % len(weights)).cast("int"))
    sources = checkpointed(totals.join(before, F.shiftright("row", 33) == F.col("p")).select(i.alias("i"), "s", "source_size", weight.alias("weight")))

    words = sources.agg(F.sum("source_size")).first()[0]
    most, share, full = MOST_REPEATS * F.col("source_size"), F.lit(0.0), -1
    while True:  # as in shared_targets: what full sources can't take raises the share of the others
        capped = share > most
        n, taken, open_ = sources.where("source_size > 0").agg(F.count_if(capped), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not open_:
            break
        full, share = n, F.lit(float(words - (taken or 0))) * F.col("weight") / F.lit(open_)
    target = F.least(most.cast("double"), share)
    copies = F.when(F.col("source_size") > 0, F.floor(target / F.greatest("source_size", F.lit(1)))).otherwise(0).cast("int")
    plan = sources.select("i", "s", "source_size", target.alias("target"), copies.alias("copies"))
    none = F.array().cast("array<struct<start:long,size:long>>")
    plan = plan.withColumn("rest", F.floor(F.col("target") - F.col("copies") * F.col("source_size"))).withColumns({
        "left": F.col("rest"), "fits": none, "end": F.lit(None).cast("long"), "start": F.lit(0).cast("long"), "at": F.lit(0).cast("long"), "shift": F.lit(PLACE_BITS - 10),
    })
    plan = checkpointed(plan)
    while not plan.where("shift is not null").isEmpty():
        plan = checkpointed(walked(sizes, plan))

    shards = max(1, min(BLOCKS, int(words // SHARD_WORDS)))
    last = F.when(F.col("rest") == 0, 0).when(F.col("end").isNull(), BLOCKS).otherwise(F.shiftright("end", PLACE_BITS - 10) + 1)
    plan = plan.select("i", "s", "source_size", "target", "copies", "fits", (F.col("copies") * BLOCKS + last).cast("long").alias("quota"))

    def dealt(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("i")
        split = split_quotas(table["quota"].to_numpy(), shards, np.random.Generator(np.random.PCG64([seed, key[0].as_py()])))
        return pa.table({"i": table["i"], "shard_of": pa.array([np.repeat(np.arange(shards, dtype=np.int32), n) for n in split.T], pa.list_(pa.int32()))})

    shard_of = plan.select("i", "quota", F.floor(F.col("i") / MOST_SOURCES).alias("g")).groupBy("g").applyInArrow(dealt, "i long, shard_of array<int>")
    return plan.join(shard_of, "i").drop("i", "quota")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """``id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``shards`` and ``taken`` of every document.

    Sources, sorted by code point with null last, take the weights in turn. ``shards`` has the
    output shard of each copy the mix takes (none: the document is left out). ``taken`` is
    the words of all copies. What whole copies of a source leave of its target is filled in
    random order, passing over documents that are too large for the rest, until none fits. Null
    texts have no words. Reruns give the same result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    place = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(64 - PLACE_BITS))
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), place.alias("place"))
    # Rows with equal ids are taken together or not at all.
    sizes = checkpointed(sizes.withColumn("unit", F.sum("size").over(Window.partitionBy("source", "place"))))
    per_source = [tuple(r) for r in sizes.groupBy("source").agg(F.sum("size")).take(MOST_SOURCES + 1)]
    if len(per_source) > MOST_SOURCES:
        return drawn_copies(sizes, plan_table(sizes, weights, seed))
    per_source.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = shared_targets([r[1] for r in per_source], [weights[i % len(weights)] for i in range(len(per_source))])
    spark, kind = docs.sparkSession, sizes.schema["source"].dataType.simpleString()
    copies = [int(t // s) if s else 0 for t, (_, s) in zip(targets, per_source)]
    rest = [int(t - c * s) for t, c, (_, s) in zip(targets, copies, per_source)]
    rows = [(i, *r, t, c, x, x, [], None, 0, 0, PLACE_BITS - 10) for i, (r, t, c, x) in enumerate(zip(per_source, targets, copies, rest))]
    state = f"i long, s {kind}, source_size long, target double, copies int, rest long, left long, fits array<struct<start:long,size:long>>, end long, start long, at long, shift int"
    while any(r[-1] is not None for r in rows):
        rows = walked(sizes, F.broadcast(spark.createDataFrame(rows, state))).collect()
    rows = sorted(map(tuple, rows))

    # Nearly all of the last copy lies before ``end``; the few documents behind it go with the blocks in turn.
    ends = [0 if not r[5] else BLOCKS if r[8] is None else (r[8] >> PLACE_BITS - 10) + 1 for r in rows]
    quotas = np.array([r[4] * BLOCKS + e for r, e in zip(rows, ends)], np.int64)
    shards = max(1, min(BLOCKS, int(sum(r[1] for r in per_source) // SHARD_WORDS)))
    split = split_quotas(quotas, shards, np.random.Generator(np.random.PCG64(seed))) if len(quotas) else np.zeros((1, 0), int)
    plan = [(*r[1:5], r[7], np.repeat(np.arange(shards), split[:, i]).tolist()) for i, r in enumerate(rows)]
    plan = spark.createDataFrame(plan, f"s {kind}, source_size long, target double, copies int, fits array<struct<start:long,size:long>>, shard_of array<int>")
    return drawn_copies(sizes, F.broadcast(plan))


def drawn_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """What the plan of its source takes of every document."""
    out = sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
    largest = F.aggregate("fits", F.lit(0).cast("long"), lambda most, f: F.when(f["start"] <= F.col("place"), f["size"]).otherwise(most))
    n = F.col("copies") + ((F.col("unit") > 0) & (F.col("unit") <= largest)).cast("int")
    block = F.shiftright("place", PLACE_BITS - 10).cast("int")
    drawn = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.get("shard_of", (i * BLOCKS + block) % F.size("shard_of")))).otherwise(F.array().cast("array<int>"))
    return out.select("id", "source", "size", "source_size", "target", drawn.alias("shards"), (F.col("size") * n).alias("taken"))


def shuffled_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """The mix itself: every copy taken, with its ``mix_shard``, in random order within each shard.

    The other columns are those of ``docs``. Rows with equal ids are taken alike.
    """
    draws = mixed(docs, id_col, text_col, source_col, weights, seed).select(F.col("id").alias("_id"), F.col("source").alias("_source"), "shards").dropDuplicates(["_id", "_source"])
    same = docs[id_col].eqNullSafe(draws["_id"]) & docs[source_col].eqNullSafe(draws["_source"])
    # The document stays in one struct, so that its column names can't clash with those of the draw.
    copies = docs.join(draws, same).select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.posexplode(draws["shards"]).alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc")[id_col], F.col("copy"))
    dealt = copies.repartition("shard", F.pmod(order, F.lit(16))).sortWithinPartitions("shard", order)
    return dealt.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "mix_shard"], F.col("shard").alias("mix_shard"))
