"""Plan checks: filters reach the scans, small sides are broadcast, no
Python runs in the catalogue and search plans, and a history stored by day
is pruned by the lookup."""

from __future__ import annotations

from datetime import datetime

from partline.operators import catalog, pricing, search
from partline.plans import catalog_jobs, price_jobs, search_jobs


def plan_text(df) -> str:
    session = df.sparkSession
    old = session.conf.get("spark.sql.maxMetadataStringLength")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.set("spark.sql.maxMetadataStringLength", old)


def test_house_build_pushes_filters_and_broadcasts_makers(spark, small_root):
    df = catalog.house_catalog(*catalog_jobs._catalog_inputs(spark, small_root), catalog_jobs.BUILD_TIME)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(status), IsNotNull(pro_sup_sno), In(bus_type, [101,102,103])" in text
    assert "BroadcastHashJoin" in text
    for python in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python not in text


def test_incremental_build_pushes_time_cut(spark, small_root):
    text = plan_text(catalog.house_increment(
        *catalog_jobs._catalog_inputs(spark, small_root), catalog_jobs.BUILD_TIME))
    assert "GreaterThanOrEqual(last_update_time,1719756000)" in text


def test_search_plan_has_no_python(spark, small_root):
    docs = search_jobs._house(spark, small_root)
    text = plan_text(search.catalog_search(docs, search_jobs._queries(spark, small_root)))
    for python in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python not in text


def test_history_lookup_prunes_days(spark, small_root, scratch_dir):
    path = scratch_dir + "/history"
    pricing.price_history_rows(price_jobs._messages(spark, small_root)) \
        .write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    df = pricing.price_history_lookup(stored, 10000000000001, datetime(2024, 4, 1),
                                      datetime(2024, 4, 30, 23, 59, 59))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(day" in text and "2024-04-01" in text
