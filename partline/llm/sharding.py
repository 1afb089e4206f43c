"""Contiguous shards of nearly equal size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partline.llm.links import store


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every document, in order of its id.

    The documents, ordered by id, are cut where the running total of bytes
    passes an equal share, so shards are contiguous and differ by about one
    document's size.  Returns one row per input row: the id, ``size`` (UTF-8
    bytes plus one for a separator; a null text has none), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Only ids, sizes and checksums are sorted.  Each sorted part is summed on
    its own; the totals, one row a part, give every part its offset.  Rows
    with equal ids are placed in any order, null ids come first.  With fewer
    documents than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"))
    # Written once: a range sort may draw its bounds anew when it runs again.
    parts = store(rows.repartitionByRange("doc_id", "tie").withColumn("part", F.spark_partition_id()), "shards")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"),
                            F.sum("bytes").over(Window.partitionBy()).alias("total"))
    running = Window.partitionBy("part").orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(running), F.lit(0))
    middle = start + F.col("size") / 2
    placed = (parts.join(offsets, "part")
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")))

    # A shard spans many parts: number its rows in each, then add what earlier parts hold.
    held = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skip"))
    place = Window.partitionBy("part", "shard").orderBy("doc_id", "tie")
    return (placed.withColumn("place", F.row_number().over(place) - 1).join(held, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("skip") + F.col("place")).alias("slot")))
