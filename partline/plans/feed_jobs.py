"""Supplier feed jobs over the listing of the feed landing area."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators import feeds
from partline.session import fresh_dir, use_utc, utc
from partline.sources.sinks import append_run, append_table, materialize, read_appended
from partline.sources.tables import read_table

# Moment the landing area is checked, and the previous day's sync time.
CHECK_TIME = utc("2024-06-30 12:00:00")
LAST_SYNC = utc("2024-06-29 12:00:00")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "feed_files")


def pull_feeds(listing: DataFrame, pulls: str, now: datetime, last_sync: datetime,
               load: Callable[[DataFrame], object]) -> DataFrame:
    """Import the feed files that are due at ``now`` and return their listing.

    ``load`` imports them.  Only after it returns are the pull times of their
    suppliers added to the table in the folder ``pulls``, which the next call
    reads, so a failed import is tried again and a finished one is not repeated.
    """
    spark = listing.sparkSession
    last = read_appended(spark, pulls, "supplier_code string, pulled_at timestamp") \
        .groupBy("supplier_code").agg(F.max("pulled_at").alias("pulled_at"))
    due = materialize(spark, feeds.ready_feeds(listing, now, last_sync, last), "due_feeds")
    load(due)
    append_table(feeds.pull_times(due), pulls)
    return due


def ready_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feed files complete and due at the check time when none was pulled before.
    They are added to the import list, then their suppliers' pull times are recorded."""
    return pull_feeds(_listing(spark, root), fresh_dir(spark, "feed_pulls"), CHECK_TIME, LAST_SYNC,
                      lambda due: append_run(due, "feed_imports"))


def dated_feed_names(spark: SparkSession, root: str) -> DataFrame:
    """Today's and yesterday's expected name of every dated name template
    the suppliers use, and whether such a file is listed."""
    listing = _listing(spark, root)
    expected = feeds.expected_names(feeds.name_templates(listing), CHECK_TIME)
    seen = listing.select("supplier_code", F.col("name").alias("expected_name")).distinct() \
        .withColumn("listed", F.lit(True))
    return expected.join(seen, ["supplier_code", "expected_name"], "left") \
        .select("supplier_code", "template", "days_back", "expected_name",
                F.coalesce("listed", F.lit(False)).alias("listed"))
