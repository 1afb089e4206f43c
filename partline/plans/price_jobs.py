"""Price and stock jobs over price rows and queued messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators import catalog, pricing
from partline.plans.catalog_jobs import BUILD_TIME, _catalog_inputs
from partline.session import fresh_dir, use_utc, utc
from partline.sources.sinks import append_run, quarantine
from partline.sources.tables import read_table
from partline.streaming.backfill import send_in_slices

# Example lookup of one SKU's April history.
LOOKUP_SKU = 10000000000001
LOOKUP_START = utc("2024-04-01 00:00:00")
LOOKUP_END = utc("2024-04-30 23:59:59.999999")
# Resumable backfill slice: rows after this key, this many at a time.
PAGE_AFTER = 101
PAGE_SIZE = 5000


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "price_messages")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "price_rows")


def decode_price_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every queued message as a typed row; malformed ones are also quarantined."""
    rows, rejects = pricing.decode_messages(_messages(spark, root))
    quarantine(rejects, "price_messages")
    return rows


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw ten-tier price rows cleaned: ids required, defaults filled, impossible prices zeroed."""
    return pricing.clean_prices(_rows(spark, root), BUILD_TIME)


def active_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows of active offers, reached through their SKUs."""
    offers, _, skus, _ = _catalog_inputs(spark, root)
    return pricing.active_prices(offers, skus, _rows(spark, root))


def price_backfill_messages(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned price rows of active offers as c_price queue messages, landed in
    key ranges where a price stream can read them."""
    offers, _, skus, _ = _catalog_inputs(spark, root)

    def encode(rows: DataFrame) -> DataFrame:
        active = pricing.active_prices(offers, skus, rows)
        return pricing.encode_price_messages(pricing.clean_prices(active.drop("offer_id"), BUILD_TIME))

    landing = send_in_slices(_rows(spark, root), "mysql_id", encode, fresh_dir(spark, "price_backfill"), "price_sync", BUILD_TIME)
    return spark.read.schema("mysql_id bigint, body string").parquet(landing).withColumnRenamed("body", "value")


def append_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Append every valid price message, redeliveries kept, to the lasting
    history table, stored by day; returns the rows added."""
    rows = pricing.price_history_rows(_messages(spark, root))
    # Whole days to a file where they are small, large days split.
    return append_run(rows.hint("rebalance", "day"), "price_history", ["day"])


def price_history_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One SKU's April price history, oldest first, both ends inclusive."""
    history = pricing.price_history_rows(_messages(spark, root))
    return pricing.price_history_lookup(history, LOOKUP_SKU, LOOKUP_START,
                                        LOOKUP_END)


def price_ladder_long(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned price rows as one row per populated tier."""
    return pricing.ladder_long(pricing.clean_prices(_rows(spark, root), BUILD_TIME))


def latest_price_per_sku(spark: SparkSession, root: str) -> DataFrame:
    """The last price ladder to arrive per SKU, price type and currency."""
    history = pricing.price_history_rows(_messages(spark, root))
    return pricing.latest_price_per_sku(history)


def upsert_stock_state(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per SKU: the last stock message to arrive wins."""
    return pricing.upsert_stock(_messages(spark, root))


def insert_if_absent_stock(spark: SparkSession, root: str) -> DataFrame:
    """First write wins: the first stock message per SKU."""
    return pricing.insert_if_absent_stock(_messages(spark, root))


def insert_if_absent_prices(spark: SparkSession, root: str) -> DataFrame:
    """First write wins: the first price message per price-row id, as a ladder."""
    return pricing.insert_if_absent_prices(_messages(spark, root))


def page_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The price table's next slice after a key, for resumable backfills."""
    return pricing.page_by_key(_rows(spark, root), "mysql_id", PAGE_AFTER,
                               PAGE_SIZE, ["mysql_id", "sku", "last_update_time"])


def lookup_docs(spark: SparkSession, root: str) -> DataFrame:
    """Batch get/exists of the house documents for every SKU named in stock
    messages."""
    offers, makers, skus, products = _catalog_inputs(spark, root)
    house = catalog.house_catalog(offers, makers, skus, products, BUILD_TIME)
    keys = pricing.stock_messages(_messages(spark, root)) \
        .select(F.col("sku").cast("string").alias("doc_id")).distinct()
    docs = house.select("doc_id", "status", "pro_num",
                        F.lit(True).alias("found"))
    return keys.join(docs, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "status", "pro_num")
