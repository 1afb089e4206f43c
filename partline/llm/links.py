"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.session import fresh_dir


# Shuffle files go when the query that wrote them ends, not when the driver
# happens to collect garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back.  The disk that its shuffles
    took is free afterwards."""
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder of the session and read back.

    Cuts the lineage and outlives lost executors.  Column order and types stay.
    """
    return _write(df, fresh_dir(df.sparkSession, purpose))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Steps:
    """Stored steps of one job that nothing reads after its last one."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.made = spark, fresh_dir(spark, purpose), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.made += 1
        return _write(df, f"{self.folder}/{self.made}")

    def remove(self) -> None:
        """Delete the steps, and only these: the folder is new in every run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter.  Returns ``node``, ``component``
    for every node that has a link to another; an empty table gives an empty
    one.

    Every pass points the neighbours of each node at the smallest of them,
    first at larger neighbours, then at smaller ones, until nothing changes.
    That takes a number of passes logarithmic in the component's size, and only minima are
    gathered per node, never lists of neighbours.
    """
    links = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u > v").distinct())
    links, state = store(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v"), F.col("v")).distinct())
        state = now
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        low = low.select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = store(smaller.union(low).where("u > v").distinct(), "links")
