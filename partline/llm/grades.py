"""Graded quality by ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.llm.text import Slice, mix, slices, words
from partline.session import ship_with_tasks

FEATURES = 1 << 18
# Most rated documents that the model is fitted on, chosen by a hash of the id.
MOST_RATED = 8_000
# A feature counts if at least this many of them have it.
LEAST_SEEN = 8
PASSES = 200
PENALTY = 1e-4


class GradeModel(NamedTuple):
    """Weights shared by all grades and the ordered thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the last, one row a score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text, grouped by text, and the first of each.

    Features are the words with A-Z lower-cased, and classes of the number of
    words and of the share of distinct ones.
    """
    found = words(part, lower=True)
    texts = len(found.first) - 1
    count = np.diff(found.first)
    owner = np.repeat(np.arange(texts), count)
    slot = (found.hashes % np.uint64(FEATURES)).astype(np.int64)
    pairs = np.unique(owner * FEATURES + slot)
    distinct = np.bincount(pairs // FEATURES, minlength=texts)
    share = 10 * distinct // np.maximum(count, 1)
    length = np.log2(count + 1).astype(np.int64)
    shape = mix((length * 16 + share + 1).astype(np.uint64)) % np.uint64(FEATURES)
    pairs = np.unique(np.concatenate((pairs, np.arange(texts) * FEATURES + shape.astype(np.int64))))
    return pairs % FEATURES, np.searchsorted(pairs, np.arange(texts + 1) * FEATURES)


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            features, first = _features(part)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.row, len(first) - 1),
                pa.ListArray.from_arrays(first.astype(np.int32), pa.array(features.astype(np.int32)))],
                ["grade", "features"])


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int = 3,
               id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit a cumulative-link model to ``ratings``: the id and ``grade``, from 0.

    At most ``MOST_RATED`` rated documents are used.  Null grades are left out,
    as are ratings without a document.  Without any rating all documents get the
    same grade.
    """
    ship_with_tasks()
    rated = (ratings.select(F.col(id_col).alias("doc_id"), F.col("grade").cast("int").alias("grade")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(MOST_RATED))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(rated), "doc_id").select("grade", "text"))
    rows = texts.mapInArrow(_rated, "grade int, features array<int>").toArrow()
    weights, thresholds = np.zeros(FEATURES), np.arange(1.0, grades) - grades / 2
    if not rows.num_rows:
        return GradeModel(weights, thresholds)
    grade = rows.column("grade").to_numpy()
    lists = rows.column("features").combine_chunks()
    flat = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(grade)), np.diff(lists.offsets.to_numpy()))
    often = np.bincount(flat, minlength=FEATURES) >= LEAST_SEEN
    flat, owner = flat[often[flat]], owner[often[flat]]

    # Adam on the mean log likelihood; gaps between thresholds stay positive.
    values = np.concatenate((weights, thresholds[:1], np.zeros(grades - 2)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, PASSES + 1):
        gaps = np.exp(values[FEATURES + 1:])
        model = GradeModel(values[:FEATURES], values[FEATURES] + np.concatenate(([0], np.cumsum(gaps))))
        score = np.bincount(owner, model.weights[flat], len(grade))
        above = np.column_stack((np.ones(len(grade)), model.tails(score), np.zeros(len(grade))))
        row = np.arange(len(grade))
        chance = np.maximum(above[row, grade] - above[row, grade + 1], 1e-9)
        slope = above * (1 - above)
        by_score = -(slope[row, grade] - slope[row, grade + 1]) / chance / len(grade)
        by_threshold = np.zeros(grades + 1)
        np.add.at(by_threshold, grade, slope[row, grade] / chance / len(grade))
        np.add.at(by_threshold, grade + 1, -slope[row, grade + 1] / chance / len(grade))
        by_threshold = by_threshold[1:-1]
        gradient = np.concatenate((
            np.bincount(flat, by_score[owner], FEATURES) + PENALTY * model.weights, [by_threshold.sum()],
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:]))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(values[FEATURES + 1:])
    return GradeModel(values[:FEATURES], values[FEATURES] + np.concatenate(([0], np.cumsum(gaps))))


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected grade of every whole text and the chance of the best grade.

    Returns one row per input row: the id, ``expected_grade`` and ``best_chance``,
    by which to select.  A null or empty text is graded as one without words.
    """
    ship_with_tasks()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = GradeModel(*shared.value)
        for batch in batches:
            for part in slices(batch.column(1)):
                features, first = _features(part)
                tails = fitted.tails(np.add.reduceat(fitted.weights[features], first[:-1]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.row, len(first) - 1),
                    pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], ["doc_id", "expected_grade", "best_chance"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(grade, f"doc_id {kind}, expected_grade double, best_chance double")
