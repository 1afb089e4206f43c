"""Scraped offers: normalise extracted listing records and lay them out for
the marketplace import files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partline.functions.text import (lenient_decimal, lenient_integer,
                                     squash_text, tier_lower_bound, trim_unicode)

MONEY = "decimal(15,6)"
LADDER_SLOTS = range(1, 11)

NORMALIZED_COLUMNS = ["row_id", "site", "keyword", "url", "fetched_at", "part",
                      "maker", "stock", "moq", "steps", "prices"]


def normalize_offers(records: DataFrame):
    """Common offers from extracted records; returns ``(offers, failed)``.

    Part numbers lose every white-space character, makers are trimmed, stock
    and MOQ are lenient integers, steps are the lower bounds of their ranges
    and prices lenient decimals.  Failed fetches (status != 0) are returned
    apart with their url.
    """
    ok = records.filter(F.col("status") == 0)
    offers = ok.select(
        "row_id", "site", "keyword", "url", "fetched_at",
        squash_text("part").alias("part"),
        trim_unicode("maker").alias("maker"),
        lenient_integer("stock_text").alias("stock"),
        lenient_integer("moq_text").alias("moq"),
        F.transform(F.coalesce("step_texts", F.array().cast("array<string>")),
                    tier_lower_bound).alias("steps"),
        F.transform(F.coalesce("price_texts", F.array().cast("array<string>")),
                    lambda p: lenient_decimal(p)).alias("prices"))
    failed = records.filter(F.col("status") != 0).select(
        "row_id", "site", "url", "fetched_at", F.lit("failed_fetch").alias("reason"))
    return offers, failed


def ladder_to_wide(offers: DataFrame) -> DataFrame:
    """Ten numbered step and price columns, each list filled on its own."""
    return _with_wide(offers).drop("part", "maker", "stock", "moq", "url")


def nest_by_supplier(offers: DataFrame) -> DataFrame:
    """Per keyword, one block per site with its offers ordered by row_id.

    Two aggregation levels: (keyword, site) then keyword, both combining
    map-side, so a popular keyword is not gathered row by row in one task.
    """
    item = F.struct("row_id", "part", "maker", "stock")
    per_site = offers.groupBy("keyword", "site").agg(
        F.array_sort(F.collect_list(item)).alias("data"))
    block = F.struct(F.col("site").alias("name"), F.col("data"))
    return per_site.groupBy("keyword").agg(
        F.array_sort(F.collect_list(block)).alias("sups"))


def with_load_time(offers: DataFrame, now: datetime) -> DataFrame:
    """Offers stamped with the load time, ready to append to the store."""
    return offers.select(*NORMALIZED_COLUMNS, F.lit(now).cast("timestamp")
                         .alias("load_time"))


# Header names of the marketplace's 61-column offer import file, in order.
OFFER_CSV_HEADERS = (
    ["*产品型号", "图片名称", "*厂牌", "基础销售价", "库存", "供应商型号", "最小起订量",
     "最小购买金额", "币种", "库存地", "存货位置", "基础采购价", "批号", "封装", "标准包装数",
     "货期(国内)", "货期(香港)", "产品名称"] +
    [f"购买数量{n}" for n in LADDER_SLOTS] +
    [f"销售单价{n}" for n in LADDER_SLOTS] +
    [f"采购单价{n}" for n in LADDER_SLOTS] +
    ["备注", "描述", "销售渠道", "商品详情", "DataSheet", "是否通过Rohs认证", "库存表库存",
     "Not Use1", "Not Use2", "产品型号(英文)", "厂牌(英文)", "货期(英文)", "描述(英文)"])

# Header names of the 10-column passive-component import file, in order.
PASSIVE_CSV_HEADERS = ["*产品类别", "*产品型号", "描述", "封装/规格", "编号", "*品牌",
                       "销售单价", "1圆盘有*片", "近期约售", "现货库存"]


def _with_wide(offers: DataFrame) -> DataFrame:
    """Offers plus their ten step and price columns, without a join."""
    steps = [F.coalesce(F.try_element_at("steps", F.lit(n)), F.lit(0).cast("bigint"))
             .alias(f"step{n}") for n in LADDER_SLOTS]
    prices = [F.coalesce(F.try_element_at("prices", F.lit(n)), F.lit(0).cast(MONEY))
              .alias(f"price{n}") for n in LADDER_SLOTS]
    return offers.select("row_id", "part", "maker", "stock", "moq", "url",
                         *steps, *prices)


def offer_csv_layout(offers: DataFrame) -> DataFrame:
    """Normalised offers in the 61-column import layout (tier N under N)."""
    o = _with_wide(offers)
    empty = F.lit("")
    zero = F.lit(0)
    values = ([F.col("part"), empty, F.col("maker"), F.col("price1"), F.col("stock"),
               F.col("part"), F.col("moq"), zero, empty, empty, empty, zero, empty,
               empty, zero, empty, empty, F.col("part")] +
              [F.col(f"step{n}") for n in LADDER_SLOTS] +
              [F.col(f"price{n}") for n in LADDER_SLOTS] +
              [zero for _ in LADDER_SLOTS] +
              [empty, empty, empty, F.col("url"), empty, empty, empty, empty, empty,
               F.col("part"), F.col("maker"), empty, empty])
    return o.select(*[v.cast("string").alias(h)
                      for v, h in zip(values, OFFER_CSV_HEADERS)])


def passive_csv_layout(offers: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """The 10-column passive layout; the sale price is the first-tier price.

    ``extra`` may carry ``row_id, category, description, package, item_code,
    reel_size, recent_sales``; missing values are written empty or 0.
    """
    o = offers
    if extra is not None:
        o = o.join(extra, "row_id", "left")

    def pick(name, default):
        return F.col(name) if name in o.columns else default
    values = [pick("category", F.lit("")), F.col("part"),
              pick("description", F.lit("")), pick("package", F.lit("")),
              pick("item_code", F.lit("")), F.col("maker"),
              F.coalesce(F.try_element_at("prices", F.lit(1)), F.lit(0).cast(MONEY)),
              pick("reel_size", F.lit(0)), pick("recent_sales", F.lit(0)),
              F.col("stock")]
    return o.select(*[v.cast("string").alias(h)
                      for v, h in zip(values, PASSIVE_CSV_HEADERS)])


# Columns of the headerless 7-column parametric file, in order.
PARAMETRIC_COLUMNS = ["part", "maker", "resistance", "tolerance", "size",
                      "temperature", "power"]


def parametric_csv_lines(rows: DataFrame) -> DataFrame:
    """``(page_id, line)``: the 7-column layout as text.  A field with a comma
    or a double quote is quoted, others stand bare; null is an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARAMETRIC_COLUMNS]
    quoted = [F.when(f.rlike('[,"]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f)
              for f in fields]
    return rows.select("page_id", F.concat_ws(",", *quoted).alias("line"))
