"""Hard negatives: vectors of another label that score nearly as high as a positive.

The angle between two vectors is at least the difference and at most the sum of
their angles to any third direction.  Angles to a few reference directions are
stored with every vector.  They bound the cosine between an anchor and a window
of similar vectors, and with the norms the score.  Only windows whose bounds
meet the wanted scores are scored, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partline.llm.links import store
from partline.llm.text import map_column
from partline.session import ship_with_tasks

# Reference directions, vectors in a window, and vectors compared in one task.
REFERENCES, WINDOW, SHARD = 32, 512, 200_000
# Scores up to here, times 100, are exact as floating-point numbers.
EXACT = 2 ** 46


def _wide(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; missing last components are 0."""
    ends = np.concatenate(([0], np.cumsum(pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False), dtype=np.int64)))
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    made = np.zeros((len(vectors), width))
    made[row, np.arange(ends[-1]) - ends[row]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return made


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)[:, None]
    return np.arccos(np.clip(vectors @ references.T / np.where(norms, norms, 1), -1, 1))


def score_bounds(anchors: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with any vector of each window.

    ``anchors`` has the angles of each anchor to the references and ``norms`` its
    norm; ``low`` and ``high`` span the angles in each window, ``least`` and
    ``most`` the norms.  Bounds are widened by more than rounding can change.
    """
    a, low, high = anchors[:, None], low[None], high[None]
    near = np.maximum(np.maximum(a - high, low - a), 0).max(axis=2)
    far = np.where((a + low <= np.pi) & (a + high >= np.pi), np.pi,
                   np.maximum(np.minimum(a + low, 2 * np.pi - a - low), np.minimum(a + high, 2 * np.pi - a - high))).min(axis=2)
    top, bottom = np.cos(np.maximum(near - 1e-6, 0)), np.cos(np.minimum(far + 1e-6, np.pi))
    norms = norms[:, None]
    slack = 1 + norms * most * 1e-9
    return (bottom * norms * np.where(bottom < 0, most, least) - slack,
            top * norms * np.where(top > 0, most, least) + slack)


class Vectors:
    """Vectors of a task, sorted into windows of similar ones."""

    def __init__(self, rows: pa.Table, width: int):
        angles = _wide(rows["angles"].combine_chunks(), REFERENCES)
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest))
        self.ids, self.labels = (rows[name].to_numpy()[order] for name in ("id", "label"))
        self.vectors = _wide(rows["vector"].combine_chunks(), width)[order]
        self.starts = np.arange(0, len(order), WINDOW)
        norms, angles = np.linalg.norm(self.vectors, axis=1), angles[order]
        self.low, self.high = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))
        self.least, self.most = (f.reduceat(norms, self.starts) for f in (np.minimum, np.maximum))


def best_in_range(rows: Vectors, anchors: pa.Table, keep: int, width: int, same: bool) -> tuple[np.ndarray, ...]:
    """The first ``keep`` vectors for each row of ``anchors``: those of the same
    label or of another, with a score from ``low`` to ``high``, higher scores and
    then smaller ids first.  Returns anchor rows, scores and ids."""
    vectors = _wide(anchors["vector"].combine_chunks(), width)
    ids, labels, low, high = (anchors[name].to_numpy() for name in ("id", "label", "low", "high"))
    norms = np.linalg.norm(vectors, axis=1)
    if (norms.max(initial=0) + 1) * (rows.most.max(initial=0) + 1) > EXACT:
        raise ValueError("vectors are too large to score exactly")
    bottom, top = score_bounds(_wide(anchors["angles"].combine_chunks(), REFERENCES), norms, rows.low, rows.high, rows.least, rows.most)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    floor = low.astype(float)
    for window, start in enumerate(rows.starts):
        asked = np.flatnonzero((top[:, window] >= floor) & (bottom[:, window] <= high))
        part = slice(start, start + WINDOW)
        scores = vectors[asked] @ rows.vectors[part].T
        fits = (scores >= floor[asked, None]) & (scores <= high[asked, None])
        fits &= (labels[asked, None] == rows.labels[part]) == same
        fits &= ids[asked, None] != rows.ids[part]
        at, found = np.nonzero(fits)
        if not len(at):
            continue
        who, score, other = (np.concatenate(pair) for pair in zip(best, (asked[at], scores[at, found].astype(np.int64), rows.ids[part][found])))
        order = np.lexsort((other, -score, who))
        who, score, other = who[order], score[order], other[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        best = tuple(v[place < keep] for v in (who, score, other))
        last = place == keep - 1
        floor[who[last]] = score[last]
    return best


def _search(rows: DataFrame, anchors: DataFrame, keep: int, width: int, same: bool, parts: int) -> DataFrame:
    """The first ``keep`` vectors of ``rows`` for each row of ``anchors``.

    Anchors meet all vectors in tasks of bounded size: vectors are dealt into
    ``parts`` shards, anchors into as many as their number needs, and each shard
    of the ones is compared with each of the others.
    """
    sides = -(-anchors.count() // SHARD)
    names = [name for name in ("id", "positive_id", "positive_score") if name in anchors.columns]
    of_anchors = anchors.select(*names).schema
    declared = StructType([*of_anchors, *StructType.fromDDL("score long, other long")])
    types = to_arrow_schema(declared)
    ship_with_tasks()

    def compare(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(vectors) or not len(asked):
            return types.empty_table()
        who, score, other = best_in_range(Vectors(vectors, width), asked, keep, width, same)
        return pa.Table.from_arrays([*(asked[name].combine_chunks().take(pa.array(who)) for name in names), pa.array(score), pa.array(other)], schema=types)

    def dealt(df: DataFrame, own: str, ways: int, other: str, copies: int) -> DataFrame:
        """Rows in shards, each copied for every shard of the other side."""
        df = df.select(*(F.col(name).alias(name) for name in df.columns))  # both sides may stem from one table
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(ways)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    left = dealt(rows, "row_part", parts, "anchor_part", max(sides, 1)).groupBy("row_part", "anchor_part")
    right = dealt(anchors, "anchor_side", max(sides, 1), "row_side", parts).groupBy("row_side", "anchor_side")
    found = left.cogroup(right).applyInArrow(compare, declared)
    order = Window.partitionBy(*names[:2]).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, scale: int = 256,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Negatives for every anchor and each of its positives.

    Components become ``floor(scale * x)``; the score of two vectors is their
    inner product.  Higher scores come first, then smaller ids.  The first
    ``positives`` other rows with an anchor's label are its positives.  For each,
    the first ``negatives`` rows of other labels are returned whose score is
    between the two percentages of the positive's score.  Columns: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null id or label, or a vector that is null or has a null or
    non-finite component take no part.  Of rows with one id, the least in label
    and vector stays.  A shorter vector counts as ending in zeros; an empty one
    scores 0.  Vectors whose scores exceed 2**46 fail the job.  An empty table
    gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          x.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*")
    rows = store(rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double"))), "vectors")
    number, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # Some of the vectors serve as references; any directions give right bounds.
    chosen = rows.select("vector").where(F.size("vector") > 0).orderBy(F.xxhash64("id")).limit(REFERENCES).collect()
    references = np.zeros((REFERENCES, width))
    for k, row in enumerate(chosen):
        references[k, :len(row.vector)] = row.vector
    norms = np.linalg.norm(references, axis=1)[:, None]
    references /= np.where(norms, norms, 1)

    def measure(column: pa.Array) -> list[pa.Array]:
        angles = _angles(_wide(column, width), references)
        ends = pa.array(np.arange(len(angles) + 1) * REFERENCES, pa.int32())
        return [column, pa.ListArray.from_arrays(ends, pa.array(angles.ravel()))]

    known = rows.select(F.struct("id", "label", "is_anchor").alias("row"), "vector")
    known = map_column(known, measure, "vector array<double>, angles array<double>", "row", "vector")
    known = store(known.select("doc_id.*", "vector", "angles"), "vectors")
    anchors = known.where("is_anchor").drop("is_anchor")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-number // SHARD))
    everything = F.lit(2 ** 62).cast("long")
    best = _search(known, anchors.withColumn("low", -everything).withColumn("high", everything), positives, width, True, parts)
    pairs = store(best.select("id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = pairs.join(anchors, "id").select(
        "*", F.ceil(F.col("positive_score") * low_percent / 100).alias("low"), F.floor(F.col("positive_score") * high_percent / 100).alias("high"))
    found = _search(known, wanted, negatives, width, False, parts)
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
