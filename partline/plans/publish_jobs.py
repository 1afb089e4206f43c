"""Publication jobs: bulk-index files, versioned catalogue builds with their
audit rows, and offers nested on their products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators import catalog, export
from partline.plans.catalog_jobs import BUILD_TIME, _catalog_inputs, published_root
from partline.plans.change_jobs import catalog_documents, changes_to_actions
from partline.session import fresh_dir, use_utc
from partline.sources import sinks
from partline.sources.tables import read_table


def catalog_bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Bulk index lines of the house documents, written as newline-delimited
    text (each action line directly before its document) and read back."""
    offers, makers, skus, products = _catalog_inputs(spark, root)
    house = catalog.house_catalog(offers, makers, skus, products, BUILD_TIME)
    lines = export.bulk_index_lines(house, catalog.HOUSE_TARGET)
    out = fresh_dir(spark, "bulk/house")
    sinks.write_lines(lines, out, ["doc_id", "line_no"])
    return lines


def changes_bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Bulk lines of the change log's actions, written as newline-delimited text
    in log order, each document directly after its action."""
    use_utc(spark)
    lines = sinks.materialize(spark, export.bulk_action_lines(changes_to_actions(spark, root)), "bulk_lines")
    sinks.write_lines(lines, fresh_dir(spark, "bulk/changes"), ["seq", "sub_seq", "line_no"])
    return lines


def publish_catalog_version(spark: SparkSession, root: str) -> DataFrame:
    """Publish every target's documents as a new version and return the
    version readers now see, with its version id."""
    use_utc(spark)
    base = published_root(spark)
    entry, _ = export.publish_catalog(spark, catalog_documents(spark, root), base)
    return sinks.current_version(spark, base, "catalog") \
        .withColumn("version", F.lit(entry["version"]))


def catalog_build_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of a full build of every target."""
    use_utc(spark)
    base = published_root(spark)
    _, summary = export.publish_catalog(spark, catalog_documents(spark, root), base)
    return summary


def attach_offers_to_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product with the list of its offers, sorted by offer id."""
    offers = read_table(spark, root, "offers").filter(F.col("pro_id") != 0)
    products = read_table(spark, root, "products")
    nested = export.attach_children(products, offers, "id", "pro_id",
                                    ["id", "supplier_id", "status"], "id")
    return nested.select(F.col("parent").alias("pro_id"), F.col("n").alias("n_offers"),
                         F.col("items").alias("offers"))
