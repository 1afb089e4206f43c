"""Price messages sent in slices, stopped, resumed and read back by the price stream."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from partline.operators import pricing
from partline.sources.tables import read_table
from partline.streaming.backfill import send_in_slices

NOW = datetime(2024, 7, 1, tzinfo=timezone.utc)


def test_an_empty_table_sends_nothing(spark, small_root, scratch_dir):
    rows = read_table(spark, small_root, "price_rows").limit(0)
    landing = send_in_slices(rows, "mysql_id", lambda part: pricing.encode_price_messages(pricing.clean_prices(part, NOW)),
                             scratch_dir, "price_sync", NOW)
    assert spark.read.parquet(landing).count() == 0
