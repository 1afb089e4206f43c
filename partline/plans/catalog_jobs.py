"""Catalogue jobs over the tables stored under one folder.

Each job takes ``(spark, root)`` and returns a DataFrame; no documents are
collected.  Builds publish what they return under ``published`` of the shared
folder, where the manifest keeps the rows written by every run.  ``BUILD_TIME`` is the fixed build instant used by the jobs so
that repeated runs give identical documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators import catalog
from partline.session import state_root, use_utc, utc
from partline.sources import sinks
from partline.sources.tables import read_table

# Build instant of the catalogue jobs (UTC).
BUILD_TIME = utc("2024-07-01 00:00:00")


def _catalog_inputs(spark: SparkSession, root: str):
    use_utc(spark)
    return (read_table(spark, root, "offers"), read_table(spark, root, "makers"),
            read_table(spark, root, "skus"), read_table(spark, root, "products"))


def published_root(spark: SparkSession) -> str:
    """Where versions and their manifest are kept."""
    return f"{state_root(spark)}/published"


def _published(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` as the new version of ``name``, read back."""
    entry = sinks.publish_version(spark, docs, published_root(spark), name)
    return spark.read.schema(docs.schema).parquet(entry["path"])


def house_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the house documents, one per (offer, SKU), published as a new version."""
    offers, makers, skus, products = _catalog_inputs(spark, root)
    docs = catalog.house_catalog(offers, makers, skus, products, BUILD_TIME)
    return _published(spark, docs, catalog.HOUSE_TARGET)


def supplier_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the sixteen supplier targets in one pass, each published as a new version."""
    offers, makers, skus, _ = _catalog_inputs(spark, root)
    docs = catalog.supplier_catalog(offers, makers, skus, BUILD_TIME)
    path = sinks.publish_targets(spark, docs, published_root(spark), "suppliers")
    return spark.read.schema(docs.schema).parquet(path).select(docs.columns)


def house_incremental_build(spark: SparkSession, root: str) -> DataFrame:
    """House documents of offers changed in the ten hours before the build,
    put into the published house documents by id."""
    offers, makers, skus, products = _catalog_inputs(spark, root)
    batch = sinks.materialize(spark, catalog.house_increment(offers, makers, skus, products, BUILD_TIME), "house_batch")
    base = published_root(spark)
    live = sinks.live_versions(spark, base, [catalog.HOUSE_TARGET])
    docs = sinks.upserted(batch, list(live.values()), ["doc_id"])
    sinks.publish_version(spark, docs, base, catalog.HOUSE_TARGET)
    return batch


def supplier_incremental_build(spark: SparkSession, root: str) -> DataFrame:
    """Supplier documents of offers whose data hash changed, put into each
    target's published documents by id."""
    offers, makers, skus, _ = _catalog_inputs(spark, root)
    batch = sinks.materialize(spark, catalog.supplier_increment(offers, makers, skus, BUILD_TIME), "supplier_batch")
    base = published_root(spark)
    live = sinks.live_versions(spark, base, catalog.supplier_target_names())
    docs = sinks.upserted(batch, [d.withColumn("target", F.lit(name)) for name, d in live.items()], ["target", "doc_id"])
    sinks.publish_targets(spark, docs, base, "suppliers")
    return batch


def product_docs_build(spark: SparkSession, root: str) -> DataFrame:
    """Product index documents, published as a new version."""
    use_utc(spark)
    return _published(spark, catalog.product_docs(read_table(spark, root, "products")), "product")


def keyword_docs_build(spark: SparkSession, root: str) -> DataFrame:
    """Search-log index documents."""
    use_utc(spark)
    return catalog.keyword_docs(read_table(spark, root, "search_log"))
