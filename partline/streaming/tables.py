"""A table kept current from a change log: a snapshot once, then the log.

The snapshot is stored before the first batch and never read again from its
source; a restart finds it complete and goes on with the log.  Every batch adds
its typed actions to a log of its own.  The current rows are the snapshot with
all logged actions applied in ``seq`` order, so restarts, replayed batches and
changes that are read again do not alter them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators.apply import apply_actions
from partline.streaming.runner import file_stream, read_part, run_until_caught_up, write_batch


def _is_complete(spark: SparkSession, path: str) -> bool:
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def stream_table(spark: SparkSession, source, schema: str, sink: str, checkpoint: str,
                 actions: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                 snapshot: Callable[[], DataFrame] | None = None, files_per_batch: int | None = None):
    """Log the actions of every batch of changes landing in ``source``.

    ``actions`` turns changes into ``(actions, rejects)``.  ``snapshot`` gives
    the rows to start from; it is called only while no complete copy of them is
    stored, before any change is read.
    """
    if snapshot is not None and not _is_complete(spark, f"{sink}/snapshot"):
        snapshot().write.mode("overwrite").parquet(f"{sink}/snapshot")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = actions(batch)
        write_batch(good, sink, "actions", batch_id)
        write_batch(bad, sink, "rejects", batch_id)
        batch.unpersist()

    return run_until_caught_up(file_stream(spark, source, schema, files_per_batch), handle, checkpoint)


def current_rows(spark: SparkSession, sink: str, key: str, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: the table as of the last batch, and what was refused:
    malformed changes and updates of rows that did not exist."""
    columns = list(types)
    declared = ", ".join(f"{name} {kind}" for name, kind in types.items())
    logged = read_part(spark, sink, "actions", "_key {}, seq bigint, sub_seq int, action string, changed array<string>, {}".format(
        types[key], declared)).dropDuplicates(["seq", "sub_seq"])
    state = (spark.read.schema(declared).parquet(f"{sink}/snapshot") if _is_complete(spark, f"{sink}/snapshot")
             else spark.createDataFrame([], declared))
    rows, absent = apply_actions(state, logged, key, columns)
    malformed = read_part(spark, sink, "rejects", "seq bigint, reason string").select("seq", "reason").distinct()
    return rows, malformed.unionByName(absent.select("seq", F.lit("absent_row").alias("reason")))
