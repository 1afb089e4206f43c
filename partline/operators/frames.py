"""Frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, all columns kept.

    Unlike ``filter``, the optimizer cannot push this below the projection
    that computes the columns ``cond`` reads: the rows pass through a
    generator.  Use it after an expensive projection (parsing JSON text)
    whose result the condition reads several times; a pushed-down filter
    would substitute, and so re-evaluate, that projection once per
    reference.
    """
    cols = df.columns
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))
