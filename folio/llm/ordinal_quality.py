"""Ordinal quality model: cumulative-link regression on hashed text.

Grades are ordered numbers from 0. One weight per hashed feature is shared by
all grades, and rising thresholds cut the score: P(grade <= k) =
sigmoid(threshold[k] - score). Features say which words a text holds, folded to
lower-case letters, and in which range its shares of symbols and of distinct
words lie. Features that few training texts hold are left out, and an L1 penalty
sets most others to zero, so long texts do not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import U64, mix, split_words, text_pieces

#: Labelled texts that a model is fitted on at most. They are collected as hashed features.
MAX_TRAINING_ROWS = 8000
MIN_TRAINING_TEXTS = 8
HASH_BITS = 40
PENALTY = 0.3  # times the gradient that chance alone gives to the luckiest of all features
ROUNDS = 400
MIN_TAIL_PROBABILITY = 0.5

_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_PLAIN = _FOLD != 32
_PLAIN[[9, 10, 13, 32, 33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = True
_PLAIN[48:58] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed feature) pairs without repeats, ordered by text."""
    words = split_words(_FOLD[data], offsets)
    text = np.repeat(np.arange(len(offsets) - 1), words.count)
    pairs = _distinct(text, words.hashes() >> U64(64 - HASH_BITS))
    every = np.arange(len(offsets) - 1)
    size = np.maximum(np.diff(offsets), 1)
    symbols = np.diff(np.concatenate(([0], np.cumsum(~_PLAIN[data])))[offsets]) / size
    distinct = np.bincount(pairs[0], minlength=len(every)) / np.maximum(words.count, 1)
    shapes = [np.minimum(symbols * 50, 9).astype(int), 10 + (distinct * 9.99).astype(int)]
    shapes.append(20 + np.minimum(np.log2(words.count + 1), 9).astype(int))
    hashed = mix(np.concatenate(shapes).astype(U64) + U64(1)) >> U64(64 - HASH_BITS)
    return np.concatenate((pairs[0], np.tile(every, 3))), np.concatenate((pairs[1], hashed))


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = (np.diff(text, prepend=-1) != 0) | np.append(True, feature[1:] != feature[:-1])[: len(text)]
    return text[new], feature[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class TooFewGrades(ValueError):
    """The labelled texts hold fewer than two grades, so there is nothing to tell apart."""


@dataclass
class OrdinalModel:
    feature: np.ndarray  # hashed features with a weight, sorted
    weight: np.ndarray
    threshold: np.ndarray  # rising; one less than there are grades

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, found = features(data, offsets)
        at = np.minimum(np.searchsorted(self.feature, found), len(self.feature) - 1)
        known = self.feature[at] == found
        return np.bincount(text[known], self.weight[at[known]], minlength=len(offsets) - 1)

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k, one column each."""
        return _sigmoid(score[:, None] - self.threshold)


def fit_rows(text: np.ndarray, feature: np.ndarray, grade: np.ndarray) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps on (text, feature) pairs and each text's grade."""
    known, column, count = np.unique(feature, return_inverse=True, return_counts=True)
    common = count >= MIN_TRAINING_TEXTS
    used = common[column]
    text, column = text[used], (np.cumsum(common) - 1)[column[used]]
    known, n, n_grades = known[common], len(grade), int(grade.max()) + 1
    penalty = PENALTY * np.sqrt(2 * np.log(len(known) + 1) / n) * np.sqrt(count[common] / n)
    share = np.cumsum(np.bincount(grade, minlength=n_grades))[:-1] / n
    threshold = np.log((share + 1e-6) / (1 - share + 1e-6))
    weight = np.zeros(len(known))
    step_w, step_t = np.full(len(known), 1e-8), np.full(n_grades - 1, 1e-8)
    mean_w = np.zeros(len(known))
    mean_t = np.zeros(n_grades - 1)
    lower, upper = grade > 0, grade < n_grades - 1
    for turn in range(1, ROUNDS + 1):
        score = np.bincount(text, weight[column], minlength=n)
        edges = _sigmoid(threshold - score[:, None])
        below = np.where(lower, edges[np.arange(n), np.maximum(grade - 1, 0)], 0.0)
        above = np.where(upper, edges[np.arange(n), np.minimum(grade, n_grades - 2)], 1.0)
        # The derivative of log(above - below) by the score is -(1 - above - below).
        slope = (1 - above - below) / n
        part = np.maximum(above - below, 1e-12) * n
        by_threshold = np.zeros(n_grades - 1)
        np.add.at(by_threshold, grade[upper], (-above * (1 - above) / part)[upper])
        np.add.at(by_threshold, grade[lower] - 1, (below * (1 - below) / part)[lower])
        by_weight = np.bincount(column, slope[text], minlength=len(known))
        mean_w, mean_t = 0.9 * mean_w + 0.1 * by_weight, 0.9 * mean_t + 0.1 * by_threshold
        step_w, step_t = 0.99 * step_w + 0.01 * by_weight**2, 0.99 * step_t + 0.01 * by_threshold**2
        rate = 0.1 / np.sqrt(turn)
        scale = rate / (np.sqrt(step_w / (1 - 0.99**turn)) + 1e-6)
        weight -= scale * mean_w
        weight = np.sign(weight) * np.maximum(np.abs(weight) - scale * penalty, 0)
        threshold = np.maximum.accumulate(threshold - rate * mean_t / (np.sqrt(step_t / (1 - 0.99**turn)) + 1e-6))
    kept = weight != 0
    return OrdinalModel(np.append(known[kept], U64(2**63)), np.append(weight[kept], 0.0), threshold)


def fit(graded: DataFrame, text_col: str = "text", grade_col: str = "grade") -> OrdinalModel:
    """Fit a model on texts with a grade (an int from 0).

    Of more than ``MAX_TRAINING_ROWS`` rows, those with the smallest hash of the
    text take part. Rows without a text or a grade are left out. Raises
    TooFewGrades if fewer than two grades are left. Other columns are not read.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(0)):
                text, feature = features(data, offsets)
                order = np.argsort(text, kind="stable")
                ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=end - first))))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature[order].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(first, end - first)], ["f", "grade"])

    rows = graded.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).dropna()
    sample = rows.orderBy(F.xxhash64("text"), "grade").limit(MAX_TRAINING_ROWS)
    found = sample.mapInArrow(hashed, "f array<bigint>, grade int").toArrow()
    grade = found.column("grade").to_numpy().astype(np.int64)
    if len(np.unique(grade)) < 2:
        raise TooFewGrades("the labelled texts hold fewer than two grades")
    lists = found.column("f").combine_chunks()
    text = np.repeat(np.arange(len(grade)), lists.value_lengths().to_numpy())
    return fit_rows(text, lists.flatten().to_numpy().astype(U64), grade)


def grade_texts(texts: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every whole text: ``id_col``, expected_grade and tail_probability, that of the highest grade.

    Null and empty texts are graded by their shape alone. Repeated rows are graded each.
    A long text is read whole, which takes some 60 times its size in memory. Other columns are not read.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                tails = model.tails(model.score(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                    [id_col, "expected_grade", "tail_probability"],
                )

    rows = texts.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(grade, f"`{id_col}` {kind}, expected_grade double, tail_probability double")


def selected() -> Column:
    """Texts that probably have the highest grade."""
    return F.col("tail_probability") >= MIN_TAIL_PROBABILITY
