"""What jobs leave behind for the next run: versions, upserts and lasting tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partline.plans import catalog_jobs, offer_jobs, price_jobs, search_jobs
from partline.session import state_root
from partline.sources import sinks


def live(spark, name: str):
    return sinks.current_version(spark, catalog_jobs.published_root(spark), name)


@pytest.mark.parametrize("job, name", [
    (catalog_jobs.house_catalog_build, "house"), (catalog_jobs.product_docs_build, "product"),
    (search_jobs.build_postings, "postings")])
def test_a_build_becomes_the_published_version(spark, small_root, job, name):
    built = job(spark, small_root)
    assert built.count() > 0
    assert live(spark, name).exceptAll(built).isEmpty() and built.exceptAll(live(spark, name)).isEmpty()
    manifest = spark.read.parquet(f"{catalog_jobs.published_root(spark)}/{sinks.MANIFEST}")
    newest = manifest.where(F.col("name") == name).orderBy(F.desc("version")).first()
    assert newest["rows"] == built.count()


def test_every_supplier_target_is_published(spark, small_root):
    built = catalog_jobs.supplier_catalog_build(spark, small_root)
    for row in built.groupBy("target").count().collect():
        assert live(spark, row["target"]).count() == row["count"]


def test_upsert_replaces_by_key(spark, scratch_dir):
    old = spark.createDataFrame([("1", 1), ("2", 2)], "doc_id string, v int")
    new = spark.createDataFrame([("2", 3), ("3", 4)], "doc_id string, v int")
    assert sinks.upserted(old, list(sinks.live_versions(spark, scratch_dir, ["docs"]).values()), ["doc_id"]).count() == 2
    sinks.publish_version(spark, old, scratch_dir, "docs")
    got = sinks.upserted(new, list(sinks.live_versions(spark, scratch_dir, ["docs", "none"]).values()), ["doc_id"])
    assert {tuple(r) for r in got.collect()} == {("1", 1), ("2", 3), ("3", 4)}


def test_increments_go_into_the_published_documents(spark, small_root):
    house = catalog_jobs.house_catalog_build(spark, small_root)
    batch = catalog_jobs.house_incremental_build(spark, small_root)
    want = house.join(batch, "doc_id", "left_anti").count() + batch.count()
    assert live(spark, "house").count() == want
    suppliers = catalog_jobs.supplier_catalog_build(spark, small_root)
    batch = catalog_jobs.supplier_incremental_build(spark, small_root)
    want = suppliers.join(batch, ["target", "doc_id"], "left_anti").unionByName(batch).groupBy("target").count()
    for row in want.collect():
        assert live(spark, row["target"]).count() == row["count"]


@pytest.mark.parametrize("job, table", [
    (offer_jobs.append_scraped_offers, "offer_store"), (price_jobs.append_price_history, "price_history")])
def test_runs_add_to_a_lasting_table(spark, small_root, job, table):
    added = job(spark, small_root).count()
    before = spark.read.parquet(f"{state_root(spark)}/{table}").count()
    assert job(spark, small_root).count() == added > 0
    assert spark.read.parquet(f"{state_root(spark)}/{table}").count() == before + added
