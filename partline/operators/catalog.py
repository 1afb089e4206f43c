"""Catalogue documents: offers joined to makers, SKUs and products.

One search document per (offer, SKU).  The house target holds the
marketplace's own offers (bus types 101-103); every registered supplier has
its own target (``sup07`` ...).  Builds are plain inner equi-joins; the maker
list is small and is broadcast by the planner from its measured scan size,
while the offer/SKU and offer/product joins shuffle on their keys (AQE splits
skewed keys such as offers without a product).
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partline.functions.text import blank_to_empty, exact_key
from partline.session import epoch_seconds

# Business types of the marketplace's own (house) offers.
HOUSE_BUS_TYPES = (101, 102, 103)
# Business type of offers listed by registered suppliers.
SUPPLIER_BUS_TYPE = 2
# Registered supplier ids; each has its own search target sup + two digits.
SUPPLIER_IDS = (1, 2, 3, 4, 7, 10, 11, 13, 14, 20, 22, 23, 26, 27, 33, 34)
HOUSE_TARGET = "house"

DOC_COLUMNS = [
    "doc_id", "sku", "pid", "p", "pro_sup_sno", "pro_id", "date_code",
    "lead_time_cn", "lead_time_hk", "spq", "package", "status", "pro_name",
    "supplier_id", "pro_maf", "moq", "currency_id", "base_buy_amounts",
    "buy_price", "base_price", "pro_num", "img_url", "bus_type", "pro_desc",
    "chrono", "pro_sno_md5", "pro_sup_sno_md5", "pro_maf_md5",
]
HOUSE_COLUMNS = DOC_COLUMNS + ["cate_id"]
SUPPLIER_COLUMNS = DOC_COLUMNS + ["target"]

# Offer columns a document needs; everything else is pruned at the scan.
OFFER_COLUMNS = [
    "id", "pro_id", "maf_id", "supplier_id", "bus_type", "status", "spq",
    "moq", "currency_id", "pro_num", "last_update_time", "pro_sno",
    "pro_sup_sno", "pro_name", "pro_maf", "pro_desc", "package", "date_code",
    "lead_time_cn", "lead_time_hk", "img_url", "new_data_hash",
    "source_data_hash", "base_buy_amounts", "buy_price", "base_price",
]


def supplier_target(supplier_id) -> Column:
    """``sup`` plus the two-digit supplier id."""
    c = F.col(supplier_id) if isinstance(supplier_id, str) else supplier_id
    return F.concat(F.lit("sup"), F.lpad(c.cast("string"), 2, "0"))


def supplier_target_names() -> list[str]:
    return [f"sup{i:02d}" for i in SUPPLIER_IDS]


def _has_supplier_part(o: DataFrame) -> Column:
    return o.pro_sup_sno.isNotNull() & (F.trim(o.pro_sup_sno) != "")


def eligible_offers(offers: DataFrame, scope: str = "house",
                    active_only: bool = True) -> DataFrame:
    """Offers that may become documents of the given scope.

    ``house``: bus types 101-103.  ``supplier``: bus type 2 and a registered
    supplier.  Both need a non-blank supplier part number and, unless
    ``active_only`` is false (incremental refreshes), status 1.
    """
    cond = _has_supplier_part(offers)
    if scope == "house":
        cond = cond & offers.bus_type.isin(*HOUSE_BUS_TYPES)
    elif scope == "supplier":
        cond = cond & (offers.bus_type == SUPPLIER_BUS_TYPE) & \
            offers.supplier_id.isin(*SUPPLIER_IDS)
    else:
        raise ValueError(f"unknown scope {scope!r}")
    if active_only:
        cond = cond & (offers.status == 1)
    return offers.filter(cond)


def changed_since(offers: DataFrame, now: datetime, hours: int = 10) -> DataFrame:
    """House increment: offers updated in the last ``hours`` (NULL never)."""
    cutoff = epoch_seconds(now) - hours * 3600
    return offers.filter(F.col("last_update_time") >= F.lit(cutoff))


def changed_by_hash(offers: DataFrame) -> DataFrame:
    """Supplier increment: new and source hashes differ (NULL never matches)."""
    return offers.filter(F.col("new_data_hash") != F.col("source_data_hash"))


def _maf_fallback(o_maf: Column, maf_name: Column) -> Column:
    # An empty offer maker falls back to the maker list name; NULL stays NULL.
    return F.when(o_maf == "", maf_name).otherwise(o_maf)


def _documents(offers: DataFrame, makers: DataFrame, skus: DataFrame,
               now: datetime, display_maker_name: bool) -> DataFrame:
    o = offers.select(*OFFER_COLUMNS).alias("o")
    m = makers.select(F.col("maf_id").alias("m_maf_id"), "maf_name")
    s = skus.select("sku", F.col("pro_sell_id").alias("s_offer_id"))
    joined = (o.join(m, F.col("o.maf_id") == F.col("m_maf_id"))
               .join(s, F.col("o.id") == F.col("s_offer_id")))
    fallback = _maf_fallback(F.col("o.pro_maf"), F.col("maf_name"))
    shown = F.col("maf_name") if display_maker_name else fallback
    chrono = str(epoch_seconds(now))
    return joined.select(
        F.col("sku").cast("string").alias("doc_id"),
        F.col("sku"),
        F.col("o.id").alias("pid"),
        F.upper(blank_to_empty("o.pro_sno")).alias("p"),
        F.upper(blank_to_empty("o.pro_sup_sno")).alias("pro_sup_sno"),
        F.col("o.pro_id").alias("pro_id"),
        blank_to_empty("o.date_code").alias("date_code"),
        blank_to_empty("o.lead_time_cn").alias("lead_time_cn"),
        blank_to_empty("o.lead_time_hk").alias("lead_time_hk"),
        F.col("o.spq").alias("spq"),
        blank_to_empty("o.package").alias("package"),
        F.col("o.status").alias("status"),
        F.upper(blank_to_empty("o.pro_name")).alias("pro_name"),
        F.col("o.supplier_id").alias("supplier_id"),
        F.upper(blank_to_empty(shown)).alias("pro_maf"),
        F.col("o.moq").alias("moq"),
        F.col("o.currency_id").alias("currency_id"),
        F.col("o.base_buy_amounts").alias("base_buy_amounts"),
        F.col("o.buy_price").alias("buy_price"),
        F.col("o.base_price").alias("base_price"),
        F.col("o.pro_num").alias("pro_num"),
        blank_to_empty("o.img_url").alias("img_url"),
        F.col("o.bus_type").alias("bus_type"),
        blank_to_empty("o.pro_desc").alias("pro_desc"),
        F.lit(chrono).alias("chrono"),
        exact_key("o.pro_sno").alias("pro_sno_md5"),
        exact_key("o.pro_sup_sno").alias("pro_sup_sno_md5"),
        exact_key(fallback).alias("pro_maf_md5"),
        F.col("o.pro_id").alias("_pro_id"),
    )


def house_documents(offers: DataFrame, makers: DataFrame, skus: DataFrame,
                    products: DataFrame, now: datetime) -> DataFrame:
    """Join already-selected house offers into documents with ``cate_id``."""
    docs = _documents(offers, makers, skus, now, display_maker_name=False)
    prod = products.select(F.col("id").alias("_prod_id"), "cate_id")
    return (docs.join(prod, F.col("_pro_id") == F.col("_prod_id"))
                .select(*HOUSE_COLUMNS))


def supplier_documents(offers: DataFrame, makers: DataFrame, skus: DataFrame,
                       now: datetime) -> DataFrame:
    """Join already-selected supplier offers into documents with ``target``."""
    docs = _documents(offers, makers, skus, now, display_maker_name=True)
    return docs.withColumn("target", supplier_target("supplier_id")) \
               .select(*SUPPLIER_COLUMNS)


def house_catalog(offers, makers, skus, products, now: datetime) -> DataFrame:
    """Full house build: active eligible house offers, one row per SKU."""
    return house_documents(eligible_offers(offers, "house"), makers, skus,
                           products, now)


def house_increment(offers, makers, skus, products, now: datetime,
                    hours: int = 10) -> DataFrame:
    """House offers changed in the last ``hours``, offline ones included."""
    picked = changed_since(eligible_offers(offers, "house", active_only=False),
                           now, hours)
    return house_documents(picked, makers, skus, products, now)


def supplier_catalog(offers, makers, skus, now: datetime) -> DataFrame:
    """All sixteen supplier targets in one pass, keyed by (target, doc_id)."""
    return supplier_documents(eligible_offers(offers, "supplier"), makers,
                              skus, now)


def supplier_increment(offers, makers, skus, now: datetime) -> DataFrame:
    """Supplier offers whose new data hash differs from the source hash."""
    picked = changed_by_hash(eligible_offers(offers, "supplier",
                                             active_only=False))
    return supplier_documents(picked, makers, skus, now)


def product_docs(products: DataFrame) -> DataFrame:
    """Product index documents: the seventeen product columns, id as pro_id."""
    return products.select(
        F.col("id").cast("string").alias("doc_id"),
        F.col("id").alias("pro_id"), "pro_sno", "maf_id", "pro_name",
        "cate_id", "pro_group", "img_url", "pro_url", "data_sheet", "remark",
        "status", "op_admin_id", "op_admin_name", "created_time",
        "last_update_time", "is_rohs", "supplier_category")


def keyword_docs(search_log: DataFrame) -> DataFrame:
    """Search-log documents: eleven columns, w_id as id, values unchanged."""
    return search_log.select(
        F.col("w_id").cast("string").alias("doc_id"),
        F.col("w_id").alias("id"), "keywords", "uid", "create_time", "ip",
        "fromid", "guestid", "status", "source_type", "source_host",
        "source_referrer")


def all_targets(house_docs: DataFrame, supplier_docs: DataFrame) -> DataFrame:
    """House and supplier documents in one frame with a ``target`` column."""
    h = house_docs.drop("cate_id").withColumn("target", F.lit(HOUSE_TARGET))
    return h.unionByName(supplier_docs.select(*SUPPLIER_COLUMNS))


def stamp_times(rows: DataFrame, now: datetime, zone: str = "Asia/Shanghai") -> DataFrame:
    """Add ``chrono`` (``now`` as epoch seconds text) and ``luptime`` (``now``
    as local wall-clock text in ``zone``, as scraped offers carry it)."""
    aware = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    local = aware.astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")
    return rows.withColumn("chrono", F.lit(str(epoch_seconds(now)))) \
               .withColumn("luptime", F.lit(local))
