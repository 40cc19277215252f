"""Quality rules learned from labelled documents.

Every text is measured with SQL functions. From the measures of labelled documents,
sequential covering learns an ordered list of rules, each a conjunction of thresholds that
marks low quality: grow a rule on two thirds of the rows until it is pure, prune its last
conditions on the rest, keep it if it still is precise there, take away what it covers, go
on. The list becomes one Spark CASE expression that a person can read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
TRAINING_ROWS = 20_000  # labelled documents the rules are learned from, at most about this many
PRECISION = 0.97  # share of low-quality rows that a rule must reach on rows it wasn't grown on
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["symbol_rate", "repeat_rate", "dup_line_rate", "upper_rate", "mark_rate", "digit_rate", "distinct_rate", "word_length"]


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a struct ``m`` with the counts and rates of the whole text; null texts are empty.

    Words stand between ASCII whitespace. Every array is a column before a lambda reads it,
    so it is made once for each row.
    """
    a = docs.withColumn("_t", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    a = a.withColumn("_w", F.filter(F.split("_t", "[ \\t-\\r]+"), lambda w: w != ""))
    a = a.withColumn("_n", F.size("_w")).withColumn("_bits", F.length(F.bin("_n")))
    a = a.withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w)))
    at = lambda name, i: F.get(F.col(name), i)
    window = lambda i: F.xxhash64(at("_h", i), at("_h", i + 1), at("_h", i + 2))
    starts = F.when(F.col("_n") >= 3, F.sequence(F.lit(0), F.col("_n") - 3)).otherwise(F.array().cast("array<int>"))
    # Each 3-word window as one number, its place in the low bits: sorting puts equal windows side by side.
    packed = F.transform(starts, lambda i: F.call_function("shiftleft", window(i), F.col("_bits")).bitwiseOR(i.cast("long")))
    a = a.withColumn("_s", F.sort_array(packed))
    high = lambda x: F.call_function("shiftrightunsigned", x, F.col("_bits"))
    twin = lambda x, j: F.coalesce(high(x) == high(at("_s", j + 1)), F.lit(False)) | F.coalesce(high(x) == high(at("_s", j - 1)), F.lit(False))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    a = a.withColumn("_r", F.sort_array(F.transform(F.filter("_s", twin), lambda x: x.bitwiseAND(low))))
    covered = F.transform("_r", lambda i, j: F.least(F.lit(3).cast("long"), F.coalesce(at("_r", j + 1), i + 3) - i))
    a = a.withColumn("_l", F.filter(F.split("_t", "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
    total = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda s, v: s + v)
    only = lambda chars: F.length(F.regexp_replace("_t", f"[^{chars}]+", "")).cast("long")
    # From a generator, so that no filter on ``m`` is pushed down and repeats the work above.
    a = a.select("*", F.explode_outer(F.array(F.struct(
        F.col("_n").cast("long").alias("n_words"),
        total(F.transform("_w", lambda w: F.length(w).cast("long"))).alias("word_chars"),
        only("#*$%&|<>").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        total(covered).alias("n_repeat_words"),
        F.size("_l").alias("lines"), only("A-Z").alias("upper"), only("!?|{}=_~^@").alias("marks"), only("0-9").alias("digits"),
        F.size(F.array_distinct("_h")).alias("distinct"),
    ))).alias("m"))
    return a.drop("_t", "_w", "_n", "_bits", "_h", "_s", "_r", "_l")


def rates() -> list[Column]:
    """What rules test, as shares that don't depend on the text's length."""
    share = lambda part, whole: (F.col(f"m.{part}") / F.greatest(F.col(f"m.{whole}"), F.lit(1))).cast("double")
    parts = [("n_symbols", "word_chars"), ("n_repeat_words", "n_words"), ("n_dup_lines", "lines"), ("upper", "word_chars"), ("marks", "word_chars"), ("digits", "word_chars"), ("distinct", "n_words"), ("word_chars", "n_words")]
    return [share(*p).alias(name) for p, name in zip(parts, RATES, strict=True)]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def rows(self, x: np.ndarray, names: Sequence[str]) -> np.ndarray:
        values = x[:, names.index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def best_condition(x: np.ndarray, y: np.ndarray, names: Sequence[str]) -> Condition | None:
    """The threshold with the largest information gain for the rule so far (FOIL's measure).

    A threshold lies midway between two neighbouring values, so that rows between the classes
    go to the nearer one.
    """
    before, best, found = np.log2(y.mean()), 1e-9, None
    for k, name in enumerate(names):
        values = np.unique(x[:, k])
        below = np.unique(np.searchsorted(values, np.quantile(x[:, k], np.linspace(0.01, 0.99, 60), method="nearest")))
        below = below[below < len(values) - 1]
        for t in (values[below] + values[below + 1]) / 2:
            over = x[:, k] > t
            for above, held in ((True, over), (False, ~over)):
                bad = y[held].sum()
                if bad and (gain := bad * (np.log2(bad / held.sum()) - before)) > best:
                    best, found = gain, Condition(name, above, float(t))
    return found


def learned_rules(x: np.ndarray, y: np.ndarray, names: Sequence[str], precision: float = PRECISION, most: int = 16) -> list[list[Condition]]:
    """Ordered rules that mark rows of class 1, by sequential covering.

    ``x`` has one column for each name. No rows, or one class only, give no rules.
    """
    rules: list[list[Condition]] = []
    while len(rules) < most and 0 < y.sum() < len(y):
        grow, rule = np.arange(len(y)) % 3 > 0, []
        gx, gy = x[grow], y[grow]
        while len(gy) and 0 < gy.sum() < len(gy) and len(rule) < 5 and (c := best_condition(gx, gy, names)):
            held = c.rows(gx, names)
            gx, gy, rule = gx[held], gy[held], [*rule, c]
        px, py = x[~grow], y[~grow]

        def worth(n: int) -> tuple[float, float]:
            held = np.all([c.rows(px, names) for c in rule[:n]], axis=0)
            return (py[held].sum() / max(1, held.sum()), float(py[held].sum()))

        sizes = [n for n in range(1, len(rule) + 1) if worth(n)[0] >= precision and worth(n)[1] >= 3]
        if not sizes:
            break
        rule = rule[: max(sizes, key=lambda n: (worth(n)[1], -n))]
        rules.append(rule)
        left = ~np.all([c.rows(x, names) for c in rule], axis=0)
        x, y = x[left], y[left]
    return rules


def verdict(rules: Sequence[Sequence[Condition]]) -> Column:
    """The rules as one conditional expression: false for the first that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        both = rule[0].column()
        for c in rule[1:]:
            both = both & c.column()
        out = F.when(both, F.lit(False)).otherwise(out)
    return out


def base_failed() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))


def fitted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[list[Condition]]:
    """Rules learned from a bounded sample of the labelled documents that pass the base rules."""
    known = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
    step = max(1, known.count() // TRAINING_ROWS)
    sample = known.where(F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(step)) == 0).select(F.col(id_col).alias("_id"), F.col("quality").alias("_quality"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    rows = measured(texts.join(sample, "_id")).where(~base_failed()).select("_id", "_quality", *rates()).collect()
    rows.sort(key=lambda r: hash((r[0] * 2654435761) % 2**32))  # grow and prune sets don't follow the order of ids
    x = np.array([r[2:] for r in rows], float).reshape(-1, len(RATES))
    return learned_rules(x, np.array([r[1] == 0 for r in rows], int), RATES)


def judged(docs: DataFrame, rules: Sequence[Sequence[Condition]], text_col: str = "text") -> DataFrame:
    """Add a struct ``quality_check``: the base counts, ``base_failed`` and ``kept``.

    Input columns stay as they are; an input column ``quality_check`` is replaced. Null and
    empty texts have no words and fail the base rules.
    """
    held = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    m = measured(held, "_text").select("_row", "m", *rates())
    out = m.select("_row", F.struct(*[F.col(f"m.{c}") for c in BASE], base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept")).alias("quality_check"))
    return out.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "quality_check"], "quality_check")
