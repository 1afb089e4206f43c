"""Queue messages written slice by slice, so that a stopped run can go on."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.sources.sinks import append_table, read_appended

# Rows of the keyed table in one slice.  Each slice is a job of its own, so this
# sets how much work a stopped run repeats.
ROWS_PER_SLICE = 500_000_000


def _slices(rows: DataFrame, key: str, size: int) -> list[tuple[int, int | None, int | None]]:
    """Number, lower bound (not included) and upper bound of key ranges that
    hold about ``size`` rows each.  The outer bounds are open."""
    wanted = -(-rows.count() // size)
    cuts = []
    if wanted > 1:
        shares = [i / wanted for i in range(1, wanted)]
        cuts = sorted(set(rows.agg(F.percentile_approx(key, shares)).first()[0] or []))
    return [(i, low, high) for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None]))]


def send_in_slices(rows: DataFrame, key: str, encode: Callable[[DataFrame], DataFrame], folder: str, topic: str,
                   sent_at: datetime, rows_per_slice: int = ROWS_PER_SLICE) -> str:
    """Encode ``rows`` in ranges of ``key`` and land the messages as files that a
    price stream can read; returns the folder they land in.

    ``encode`` turns a slice into ``key`` and ``value``, the message body.  The
    ranges are fixed by the first run and stored in ``folder``, as is the number
    of each slice once it is written.  A run that was stopped goes on with the
    next slice when it is started again on the same folder.  The slice at which
    it stopped may be sent twice; equal messages have equal ids, by which
    consumers recognise them.  Rows with a null key are not sent.
    """
    spark, landing = rows.sparkSession, f"{folder}/messages"
    plan_schema = f"slice int, low {rows.schema[key].dataType.simpleString()}, high {rows.schema[key].dataType.simpleString()}"
    plan = read_appended(spark, f"{folder}/plan", plan_schema).collect()
    if not plan:
        plan = _slices(rows, key, rows_per_slice)
        append_table(spark.createDataFrame(plan, plan_schema).coalesce(1), f"{folder}/plan")
    written = {r["slice"] for r in read_appended(spark, f"{folder}/written", "slice int").collect()}
    for number, low, high in sorted(plan, key=lambda s: s[0]):
        if number in written:
            continue
        part = rows.where(F.col(key).isNotNull())
        part = part if low is None else part.where(F.col(key) > low)
        part = part if high is None else part.where(F.col(key) <= high)
        append_table(encode(part).select(
            F.sha2("value", 256).alias("msg_id"), F.lit(topic).alias("topic"), F.lit(1).alias("attempts"),
            F.lit(sent_at).cast("timestamp").alias("received_at"), F.col("value").alias("body"), key), landing)
        append_table(spark.createDataFrame([(number,)], "slice int").coalesce(1), f"{folder}/written")
    return landing
