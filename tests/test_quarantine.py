"""Rejected rows are kept, not dropped, by the jobs that validate their input."""

from __future__ import annotations

import pytest

from partline.plans import  feed_jobs, offer_jobs, price_jobs
from partline.session import state_root


def stored(spark, name: str):
    """Rows of the newest run under ``name`` in the shared folder."""
    rows = spark.read.parquet(f"{state_root(spark)}/{name}/*").selectExpr("*", "_metadata.file_path as file")
    newest = rows.selectExpr("max(regexp_extract(file, 'run-[^/]+', 0))").first()[0]
    return rows.where(f"file like '%{newest}%'")


@pytest.mark.parametrize("job, name", [
    (price_jobs.decode_price_messages, "price_messages"),
    (offer_jobs.normalize_scraped_offers, "scraped_rows")])
def test_rejects_are_quarantined(spark, odd_root, job, name):
    job(spark, odd_root)
    assert stored(spark, f"quarantine/{name}").count() > 0


def test_history_is_stored_by_day(spark, small_root):
    rows = price_jobs.append_price_history(spark, small_root)
    assert rows.count() > 0 and "/day=" in rows.inputFiles()[0]


def test_pull_times_are_recorded(spark, small_root):
    ready = feed_jobs.ready_feeds(spark, small_root)
    assert stored(spark, "feed_pulls").count() == ready.select("supplier_code").distinct().count()
