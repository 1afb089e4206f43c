"""Jobs over scraped listing records: normalise, lay out and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partline.operators import offers
from partline.session import fresh_dir, use_utc, utc
from partline.sources import sinks
from partline.sources.tables import read_table

# Load time stamped on appended offers.
LOAD_TIME = utc("2024-07-01 00:00:00")


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    good, _ = offers.normalize_offers(read_table(spark, root, "scraped_rows"))
    return good


def normalize_scraped_offers(spark: SparkSession, root: str) -> DataFrame:
    """Scraped listing records as common offers with clean numbers and ladders;
    failed fetches are quarantined."""
    use_utc(spark)
    good, rejects = offers.normalize_offers(read_table(spark, root, "scraped_rows"))
    sinks.quarantine(rejects, "scraped_rows")
    return good


def ladder_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each offer's ladder in ten numbered step and price columns."""
    return offers.ladder_to_wide(_normalized(spark, root))


def nest_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Each keyword's offers grouped by the site they came from."""
    return offers.nest_by_supplier(_normalized(spark, root))


def append_scraped_offers(spark: SparkSession, root: str) -> DataFrame:
    """Append the normalised offers to the lasting offer table; returns the rows added."""
    return sinks.append_run(offers.with_load_time(_normalized(spark, root), LOAD_TIME), "offer_store")


def write_offer_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the 61-column import file and read it back with its header."""
    path = sinks.write_csv(offers.offer_csv_layout(_normalized(spark, root)),
                           fresh_dir(spark, "offer_csv"))
    return spark.read.option("header", True).csv(path)


def write_passive_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the 10-column passive layout and read it back."""
    norm = _normalized(spark, root)
    raw = read_table(spark, root, "scraped_rows").select(
        "row_id", "description", "package")
    path = sinks.write_csv(offers.passive_csv_layout(norm, raw),
                           fresh_dir(spark, "passive_csv"))
    return spark.read.option("header", True).csv(path)
