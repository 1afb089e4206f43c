"""Readers for the marketplace tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_snapshot(spark: SparkSession, source: str, key: str | None = None,
                  partitions: int | None = None, jdbc_options: dict | None = None) -> DataFrame:
    """A whole table as of now, read in parallel slices.

    With ``jdbc_options`` (url, dbtable, driver, user, ...) the table is
    read over JDBC in ``partitions`` key ranges of ``key``, whose bounds are
    taken from the table first; otherwise ``source`` is a Parquet path.
    """
    if not jdbc_options:
        return spark.read.parquet(source)
    reader = spark.read.format("jdbc").options(**jdbc_options)
    if key is None or not partitions:
        return reader.load()
    table = jdbc_options["dbtable"]
    lim = spark.read.format("jdbc").options(**{k: v for k, v in jdbc_options.items()
                                                 if k != "dbtable"}) \
        .option("query", f"SELECT MIN({key}) AS LO, MAX({key}) AS HI FROM {table}").load().first()
    lo, hi = lim[0], lim[1]
    if lo is None:
        return reader.load()
    return reader.option("partitionColumn", key).option("lowerBound", str(lo)) \
        .option("upperBound", str(hi + 1)).option("numPartitions", str(partitions)).load()
