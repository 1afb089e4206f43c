"""Snapshot reads, change-log reads, document ids, coercion and time stamps."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from partline.operators import catalog, rules
from partline.sources.tables import read_snapshot


def test_composite_doc_id_and_null_parts(spark):
    rows = spark.createDataFrame([(1, "first"), (2, None)], "id int, title string")
    good, bad = rules.with_doc_id(rows, ("id", "title"))
    assert [r.doc_id for r in good.collect()] == ["1:first"]
    assert [r.id for r in bad.collect()] == [2]


def test_coerce_columns_by_content(spark):
    rows = spark.createDataFrame(
        [("lm358n", "12", "1.5", "x", None), ("ne555", "7", "2", "y", "n")],
        "P string, QTY string, Price string, Note string, Pro_Name string")
    now = datetime(2024, 7, 1, tzinfo=timezone.utc)
    out = rules.coerce_columns(rows, ("p", "pro_name"), now)
    assert out.columns == ["p", "qty", "price", "pro_name", "@timestamp"]
    got = [(r.p, r.qty, r.price, r.pro_name) for r in out.orderBy("qty").collect()]
    assert got == [("NE555", 7, 2.0, "N"), ("LM358N", 12, 1.5, "")]


def test_stamp_times(spark):
    now = datetime(2024, 7, 1, tzinfo=timezone.utc)
    r = catalog.stamp_times(spark.range(1), now).collect()[0]
    assert (r.chrono, r.luptime) == ("1719792000", "2024-07-01 08:00:00")


def test_snapshot_from_parquet(spark, small_root):
    df = read_snapshot(spark, f"{small_root}/price_rows.parquet")
    assert "mysql_id" in df.columns
