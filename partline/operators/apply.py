"""Ordered application of index / update / delete actions to keyed rows.

Per key, the last ``index`` or ``delete`` (by ``(seq, sub_seq)``) decides
whether the row exists.  Every column takes its value from the latest action
that touched it: an ``index`` touches all columns, an ``update`` only the
names in its ``changed`` list.  Because the resetting ``index`` touches every
column, the latest touch is never older than the reset, so the whole fold is
a single ``groupBy(key)`` of ``max_by`` aggregates.  These combine map-side,
so a key holding a large share of all actions is pre-aggregated in every map
task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Position given to rows of the existing state: before every logged change.
STATE_SEQ = -(2 ** 63)
# Change positions per window bucket when finding rejected updates.
SEQ_BUCKET = 1_000_000


def state_as_actions(state: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Existing rows as ``index`` actions placed before every change."""
    return state.select(
        F.col(key).alias("_key"), F.lit(STATE_SEQ).cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("sub_seq"), F.lit("index").alias("action"),
        F.lit(None).cast("array<string>").alias("changed"),
        *[F.col(c) for c in columns])


def _touched(name: str) -> Column:
    return (F.col("action") == "index") | \
        F.coalesce(F.array_contains(F.col("changed"), F.lit(name)), F.lit(False))


def fold_actions(actions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Fold ``(_key, seq, sub_seq, action, changed, *columns)`` per key.

    Returns the rows that exist after all actions, with ``key`` restored.
    """
    pos = F.struct(F.col("seq"), F.col("sub_seq"))
    reset = F.max_by(F.col("action"),
                     F.when(F.col("action") != "update", pos))
    aggs = [reset.alias("_last_reset")]
    for c in columns:
        if c == key:
            continue
        aggs.append(F.max_by(F.col(c), F.when(_touched(c), pos)).alias(c))
    folded = actions.groupBy("_key").agg(*aggs)
    return folded.filter(F.col("_last_reset") == "index") \
                 .withColumnRenamed("_key", key).select(*columns)


def rejected_updates(actions: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Updates that reach a key whose row is absent at that point.

    The state before an update is the last ``index`` or ``delete`` of its key
    before it.  Actions are windowed per (key, seq bucket), so a key holding
    a large share of all actions is spread over many tasks; the state at the
    start of a bucket comes from one summary row per earlier bucket.
    """
    a = actions.withColumn("_b", F.floor(F.col("seq") / F.lit(seq_bucket)))
    reset = F.when(F.col("action") != "update", F.col("action"))
    w = Window.partitionBy("_key", "_b").orderBy("seq", "sub_seq") \
              .rowsBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("_local", F.last(reset, ignorenulls=True).over(w))
    pos = F.struct(F.col("seq"), F.col("sub_seq"))
    per_bucket = a.groupBy("_key", "_b").agg(
        F.max_by(reset, F.when(reset.isNotNull(), pos)).alias("_end"))
    carry_w = Window.partitionBy("_key").orderBy("_b") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_key", "_b", F.last("_end", ignorenulls=True)
                              .over(carry_w).alias("_carry"))
    state = F.coalesce(F.col("_local"), F.col("_carry"))
    return a.join(carry, ["_key", "_b"]) \
            .filter((F.col("action") == "update") & (state.isNull() | (state == "delete"))) \
            .drop("_b", "_local", "_carry")


def apply_actions(state: DataFrame, actions: DataFrame, key: str,
                  columns: list[str]):
    """Apply ``actions`` on top of ``state``; returns ``(rows, rejects)``.

    ``actions`` carries ``_key, seq, sub_seq, action, changed`` and the typed
    ``columns`` (values of untouched columns are ignored).  Only state rows
    whose key has an action are folded; the rest pass through unshuffled.
    ``actions`` is read twice, so pass a stored
    frame when it is expensive to compute.
    """
    acts = actions.select("_key", "seq", "sub_seq", "action", "changed",
                          *[F.col(c) for c in columns])
    touched = acts.select(F.col("_key").alias(key)).distinct()
    hit = state.join(touched, key, "left_semi")
    rest = state.join(touched, key, "left_anti").select(*columns)
    allrows = state_as_actions(hit, key, columns).unionByName(acts)
    return (rest.unionByName(fold_actions(allrows, key, columns)),
            rejected_updates(allrows))


# Action name of rows that carry stored state with its positions.
BASE_ACTION = "base"


def _position_columns(columns: list[str], key: str) -> list[str]:
    return ["_reset_kind", "_reset_at"] + [f"_at_{c}" for c in columns if c != key]


def as_base(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Existing rows as stored state placed before every change."""
    start = F.struct(F.lit(STATE_SEQ).cast("bigint").alias("seq"),
                     F.lit(0).cast("int").alias("sub_seq"))
    return rows.select(
        F.col(key).alias("_key"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("int").alias("sub_seq"), F.lit(BASE_ACTION).alias("action"),
        F.lit(None).cast("array<string>").alias("changed"), *[F.col(c) for c in columns],
        F.lit("index").alias("_reset_kind"), start.alias("_reset_at"),
        *[start.alias(f"_at_{c}") for c in columns if c != key])


def _with_position_columns(actions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    pos_type = "struct<seq:bigint,sub_seq:int>"
    extra = [F.lit(None).cast("string").alias("_reset_kind"),
             F.lit(None).cast(pos_type).alias("_reset_at")] + \
            [F.lit(None).cast(pos_type).alias(f"_at_{c}") for c in columns if c != key]
    return actions.select("_key", "seq", "sub_seq", "action", "changed",
                          *[F.col(c) for c in columns], *extra)


def fold_state(actions: DataFrame, key: str, columns: list[str],
               base: DataFrame | None = None) -> DataFrame:
    """Fold actions on top of a stored ``base`` (from :func:`as_base` or an
    earlier :func:`fold_state`), keeping positions.

    Per key: the kind and position of the last ``index`` or ``delete``, and
    every column's value with the position of the action that last touched
    it.  Deleted keys stay as tombstones, so folding a later batch on top of
    the result equals folding everything at once, even when a late or
    replayed change arrives after the fold.
    """
    rows = _with_position_columns(actions, key, columns)
    if base is not None:
        rows = base.select(*rows.columns).unionByName(rows)
    pos = F.struct(F.col("seq"), F.col("sub_seq"))
    is_base = F.col("action") == BASE_ACTION
    reset_at = F.when(is_base, F.col("_reset_at")).when(F.col("action") != "update", pos)
    reset_kind = F.when(is_base, F.col("_reset_kind")).otherwise(F.col("action"))
    aggs = [F.max_by(reset_kind, reset_at).alias("_reset_kind"), F.max(reset_at).alias("_reset_at")]
    for c in columns:
        if c == key:
            continue
        at = F.when(is_base, F.col(f"_at_{c}")).when(_touched(c), pos)
        aggs += [F.max_by(F.col(c), at).alias(c), F.max(at).alias(f"_at_{c}")]
    folded = rows.groupBy("_key").agg(*aggs)
    return folded.select(F.col("_key").alias("_key"), F.col("_key").alias(key),
                         *[c for c in columns if c != key], *_position_columns(columns, key)) \
                 .select("_key", F.lit(None).cast("bigint").alias("seq"),
                         F.lit(None).cast("int").alias("sub_seq"),
                         F.lit(BASE_ACTION).alias("action"),
                         F.lit(None).cast("array<string>").alias("changed"),
                         *columns, *_position_columns(columns, key))


def live_rows(state: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The rows that exist in a folded state."""
    return state.filter(F.col("_reset_kind") == "index").select(*columns)
