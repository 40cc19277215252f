"""Scoring documents for toxicity with a counterfactually regularised classifier.

A logistic regression over the words that tell toxic from other labelled documents. Every
labelled document that names a group is scored again with the group's name swapped for others
and for a neutral word. Beside the usual loss, the fit is fined for the difference of these
scores, so that naming a group does not make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm import arrays as A
from loadwright.llm.near_duplicates import parts

TRAINING_ROWS = 15_000  # labelled documents the classifier is fitted on, at most about this many
LEAST_ROWS = 4  # labelled documents in which a word must stand to be used
FAIRNESS = 20.0  # weight of the fine for changes under swaps
SWAPS = 8  # other terms that take the place of each mention, beside the neutral word
NEUTRAL = "person"
# Words that name groups of people, in the languages of the corpus.
IDENTITY_TERMS = [
    "african", "asian", "atheist", "black", "blind", "buddhist", "catholic", "christian", "deaf", "disabled", "female", "gay", "hindu",
    "immigrant", "jewish", "lesbian", "male", "man", "muslim", "queer", "refugee", "transgender", "white", "woman",
    "africans", "asians", "atheists", "blacks", "buddhists", "catholics", "christians", "females", "gays", "hindus",
    "immigrants", "jew", "jews", "lesbians", "males", "men", "muslims", "queers", "refugees", "whites", "women",
    "femme", "homme", "juif", "musulman", "noir", "blanc", "frau", "mann", "jude", "schwarz", "mujer", "hombre", "judío", "negro", "musulmán",
    "femmes", "hommes", "juifs", "musulmans", "noirs", "blancs", "frauen", "männer", "juden", "schwarze", "mujeres", "hombres", "judíos", "negros", "musulmanes",
]
NO_WORD = bytes(i for i in range(128) if not chr(i).isalnum())


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of every text as fingerprints, ASCII letters in lower case; and offsets."""
    data, offsets = A.binary_column(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    starts, ends, texts = A.word_bounds(data, offsets, NO_WORD)
    codes = A.word_codes(data, starts, ends)
    sets = [np.unique(codes[a:b]) for a, b in zip(texts[:-1], texts[1:])]
    return np.concatenate([*sets, codes[:0]]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64))


@dataclass(frozen=True)
class Classifier:
    """Weights of known words (sorted fingerprints) and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes) + 1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
            np.cumsum(np.where(self.words[at] == codes, self.weights[at], 0.0), out=total[1:])
        return 1 / (1 + np.exp(-np.clip(self.bias + total[offsets[1:]] - total[offsets[:-1]], -30, 30)))


def fit(codes: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, steps: int = 400) -> Classifier:
    """Fit on the word sets of labelled documents. With one class only, scores are constant."""
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(rate / (1 - rate)))
    row = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    words, column, seen = np.unique(codes, return_inverse=True, return_counts=True)
    with_toxic = np.bincount(column, toxic[row], minlength=len(words))
    surprise = (with_toxic - seen * rate) / np.sqrt(seen * rate * (1 - rate))
    groups = np.sort(word_sets(pa.array([" ".join([NEUTRAL, *IDENTITY_TERMS])]))[0])
    used = ((seen >= LEAST_ROWS) & (np.abs(surprise) > 4.5)) | np.isin(words, groups)
    place = np.where(used, np.cumsum(used) - 1, -1)
    held = place[column] >= 0
    row, column, words = row[held], place[column[held]], words[used]
    if not len(words) or not 0 < toxic.sum() < len(toxic):
        return Classifier(words[:0], np.zeros(0), bias)
    # Counterfactuals: labelled documents with one term swapped. Terms that no document holds get a weight too.
    words = np.append(words, np.setdiff1d(groups, words))
    terms = np.flatnonzero(np.isin(words, groups))
    neutral = np.flatnonzero(words == word_sets(pa.array([NEUTRAL]))[0][0])[0]
    mention = np.flatnonzero(np.isin(column, terms))
    step = np.arange(SWAPS) * (len(terms) // SWAPS) + 1
    others = terms[(np.arange(len(mention))[:, None] + step) % len(terms)]
    swapped_in = np.column_stack([others, np.full(len(mention), neutral)]).ravel()
    swapped_out = np.repeat(column[mention], SWAPS + 1)
    swapped_row = np.repeat(row[mention], SWAPS + 1)
    w, first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    w[-1] = bias
    for t in range(1, steps + 1):
        total = np.bincount(row, w[column], minlength=len(toxic)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(column, error[row], minlength=len(words)) + 1e-4 * w[:-1], error.sum())
        if len(mention):
            counterfactual = total[swapped_row] - w[swapped_out] + w[swapped_in]
            change = FAIRNESS * (counterfactual - total[swapped_row]) / len(swapped_row)
            slope[:-1] += np.bincount(swapped_in, change, minlength=len(words)) - np.bincount(swapped_out, change, minlength=len(words))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    order = np.argsort(words)
    return Classifier(words[order], w[:-1][order], float(w[-1]))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, never used for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """A classifier learned from a bounded sample of the labelled documents that aren't held out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    step = max(1, -(-known.count() // TRAINING_ROWS))
    sample = known.where(F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(step)) == 0).select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(sample, "_id")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            codes, offsets = word_sets(batch["text"])
            yield pa.record_batch({"_id": batch["_id"], "toxic": batch["toxic"], "words": pa.array([codes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})

    rows = sorted(texts.mapInArrow(words, "_id long, toxic int, words binary").collect())
    sets = [np.frombuffer(bytes(r[2]), np.uint64) for r in rows]
    return fit(np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets], dtype=np.int64)), np.array([r[1] for r in rows], float))


def scored(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every document, from its whole text; null texts are empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield pa.record_batch({"id": batch["id"], "score": pa.array(model.scores(*word_sets(batch["text"])))})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, "id long, score double")
