"""Dated feed names and readiness on rows written for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from partline.operators import feeds
from partline.plans.feed_jobs import pull_feeds


def test_dated_name_tokens_and_day_shift(spark):
    df = spark.createDataFrame(
        [("stock_%Y%m%d.csv.gz",), ("price_%y-%m-%-1d_%H%i%s.zip",), ("plain.txt",)], "t string")
    now = datetime(2024, 3, 1, 7, 5, 9, tzinfo=timezone.utc)
    got = [r.n for r in df.select(feeds.dated_name(F.col("t"), F.lit(now)).alias("n")).collect()]
    assert got == ["stock_20240301.csv.gz", "price_24-02-29_070509.zip", "plain.txt"]


def test_expected_names_today_and_yesterday(spark):
    listing = spark.createDataFrame(
        [("s01", "stock_20240629.csv.gz"), ("s01", "stock_20240630_2.csv.gz"), ("s02", "readme.txt")],
        "supplier_code string, name string")
    now = datetime(2024, 6, 30, 12, tzinfo=timezone.utc)
    got = sorted((r.supplier_code, r.days_back, r.expected_name)
                 for r in feeds.expected_names(feeds.name_templates(listing), now).collect())
    assert got == [("s01", 0, "stock_20240630.csv.gz"), ("s01", 1, "stock_20240629.csv.gz")]


def test_archives_without_readable_content_are_rejected(spark):
    rows = [(1, "s", "stock_20240101.csv.gz", "!!!!"), (2, "s", "stock_20240101.csv.gz", ""), (3, "s", "price_20240101.zip", " ")]
    got = feeds.archive_records(spark.createDataFrame(rows, "archive_id long, supplier_code string, name string, content string"))
    assert sorted((r.archive_id, r.reason) for r in got.collect()) == [
        (1, "archive does not unpack completely"), (2, "archive is empty"), (3, "archive is empty")]


def test_imported_files_are_not_due_again(spark, scratch_dir):
    now = datetime(2024, 6, 30, 12, tzinfo=timezone.utc)
    files = [("a", "stock_20240630.csv.gz", 60), ("a", "price_20240630.zip", 5), ("b", "stock_20240630.zip", 30)]
    listing = spark.createDataFrame(
        [(i, s, f"/{s}/{name}", name, 9, now - timedelta(minutes=age), now - timedelta(minutes=1)) for i, (s, name, age) in enumerate(files)],
        "file_id long, supplier_code string, path string, name string, size_bytes long, modified_at timestamp, listed_at timestamp")

    def pull(minutes, load=lambda due: None):
        return sorted(r.path for r in pull_feeds(listing, scratch_dir + "/pulls", now + timedelta(minutes=minutes),
                                                 now - timedelta(days=1), load).collect())

    def fail(due):
        raise OSError("import failed")

    with pytest.raises(OSError):
        pull(0, fail)
    assert pull(0) == ["/a/stock_20240630.csv.gz", "/b/stock_20240630.zip"]
    assert pull(1) == []
    assert pull(10) == ["/a/price_20240630.zip"]  # was still being uploaded before
