"""Prices and stock: queued messages, ten-tier price rows and price history.

Money is ``decimal(15,6)``.  The wide ten-tier row is the storage form; the
internal form is a ladder ``array<struct<tier, qty, price>>``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partline.functions.json import (integral_long, is_object, is_string, member,
                                     number_long, parse_object, text_value)
from partline.functions.text import trim_unicode
from partline.operators.frames import keep_where
from partline.session import epoch_seconds

TIERS = range(1, 11)
MONEY = "decimal(15,6)"
LADDER = "array<struct<tier:int,qty:bigint,price:decimal(15,6)>>"
# Prices smaller than this in magnitude are treated as zero.
PRICE_EPSILON = 1e-7
PRICE_COMMAND = "c_price"
STOCK_COMMAND = "c_stock"

PRICE_ROW_COLUMNS = (["mysql_id", "pro_sell_id", "sku", "price_type",
                      "currency_id"] +
                     [c for n in TIERS for c in (f"number{n}", f"price{n}")] +
                     ["status", "last_update_time", "op_admin_id"])


# ---------------------------------------------------------------- messages

def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse bodies once into variants: adds ``_m`` (the object), ``_d`` (its
    Data object), ``cmd`` and ``reason`` (``bad_json``, ``bad_cmd`` or NULL)."""
    p = messages.withColumn("_m", parse_object(trim_unicode("body")))
    cmd_v = member(F.col("_m"), "cmd")
    data_v = member(F.col("_m"), "Data")
    p = p.withColumn("cmd", F.when(is_string(cmd_v), text_value(cmd_v))) \
         .withColumn("_d", F.when(is_object(data_v), data_v))
    reason = (F.when(F.col("_m").isNull(), F.lit("bad_json"))
               .when(~F.coalesce(F.col("cmd").isin(PRICE_COMMAND, STOCK_COMMAND),
                                 F.lit(False)), F.lit("bad_cmd"))
               .when(F.col("_d").isNull(), F.lit("bad_json")))
    return p.withColumn("reason", reason)


def _d_long(name: str) -> Column:
    return number_long(member(F.col("_d"), name))


def _d_int(name: str) -> Column:
    return integral_long(member(F.col("_d"), name))


def decode_messages(messages: DataFrame):
    """One typed row per message, repeats kept; returns ``(rows, rejects)``."""
    p = parse_messages(messages)
    valid = F.col("reason").isNull()
    is_price = valid & (F.col("cmd") == PRICE_COMMAND)
    is_stock = valid & (F.col("cmd") == STOCK_COMMAND)
    kind = F.when(is_price, "price").when(is_stock, "stock").otherwise("reject")
    rows = p.select(
        "msg_id", "received_at", "attempts", kind.alias("kind"), "reason",
        F.when(valid, _d_long("Sku")).alias("sku"),
        F.when(is_price, _d_long("MysqlID")).alias("mysql_id"),
        F.when(is_price, _d_long("PriceType")).alias("price_type"),
        F.when(is_price, _d_long("CurrencyID")).alias("currency_id"),
        F.when(is_stock, _d_long("Stocknum")).alias("stock_num"),
        F.when(valid, _d_long("LastUpTime")).alias("last_update_time"))
    rejects = keep_where(p, ~valid).select("msg_id", "received_at", "attempts",
                                      "body", "reason")
    return rows, rejects


def first_delivery(messages: DataFrame) -> DataFrame:
    """Each msg_id once, at its earliest arrival (redeliveries dropped)."""
    return messages.groupBy("msg_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
        F.min_by("topic", "received_at").alias("topic"),
        F.min("attempts").alias("attempts"))


def _message_ladder() -> Column:
    tiers = [F.struct(F.lit(n).alias("tier"),
                      _d_long(f"Number{n}").alias("qty"),
                      F.round(F.try_variant_get(member(F.col("_d"), f"Price{n}"),
                                                "$", "decimal(38,12)"), 6)
                       .try_cast(MONEY).alias("price"))
             for n in TIERS]
    return F.filter(F.array(*tiers),
                    lambda t: t["qty"].isNotNull() & (t["qty"] != 0)).cast(LADDER)


def price_messages(messages: DataFrame) -> DataFrame:
    """Valid ``c_price`` messages with typed fields and a tier ladder."""
    p = keep_where(parse_messages(messages),
                   F.col("reason").isNull() & (F.col("cmd") == PRICE_COMMAND))
    return p.select(
        "msg_id", "received_at",
        _d_int("Sku").alias("sku"),
        _d_int("MysqlID").alias("_int_mysql_id"),
        _d_long("MysqlID").alias("mysql_id"), _d_long("ProSellID").alias("pro_sell_id"),
        _d_long("PriceType").alias("price_type"),
        _d_long("CurrencyID").alias("currency_id"), _d_long("Status").alias("status"),
        _d_long("LastUpTime").alias("last_update_time"),
        _message_ladder().alias("tiers"))


def stock_messages(messages: DataFrame) -> DataFrame:
    """``c_stock`` messages with an integer Sku above 0, typed."""
    p = keep_where(parse_messages(messages),
                   F.col("reason").isNull() & (F.col("cmd") == STOCK_COMMAND))
    p = p.withColumn("sku", _d_int("Sku")).filter(F.col("sku") > 0)
    return p.select(
        "msg_id", "received_at", "sku",
        _d_long("Stocknum").alias("stock_num"),
        _d_long("Frozennum").alias("frozen_num"),
        _d_long("Virtualnum").alias("virtual_num"),
        _d_long("LastUpTime").alias("last_update_time"),
        F.try_to_timestamp(text_value(member(F.col("_d"), "LUptime"))).alias("luptime"))


STOCK_COLUMNS = ["sku", "stock_num", "frozen_num", "virtual_num",
                 "last_update_time", "luptime", "msg_id"]


def _pick_stock(messages: DataFrame, latest: bool) -> DataFrame:
    s = stock_messages(first_delivery(messages))
    row = F.struct(*[F.col(c) for c in STOCK_COLUMNS if c != "sku"])
    order = F.struct("received_at", "msg_id")
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return s.groupBy("sku").agg(pick.alias("_r")).select("sku", "_r.*") \
            .select(*STOCK_COLUMNS)


def upsert_stock(messages: DataFrame) -> DataFrame:
    """Current stock per SKU: the last stock message to arrive wins."""
    return _pick_stock(messages, latest=True)


def insert_if_absent_stock(messages: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """First write wins per SKU; rows already in ``existing`` are kept."""
    first = _pick_stock(messages, latest=False)
    if existing is None:
        return first
    fresh = first.join(existing.select("sku"), "sku", "left_anti")
    return existing.select(*STOCK_COLUMNS).unionByName(fresh)


PRICE_STATE_COLUMNS = ["mysql_id", "pro_sell_id", "sku", "price_type",
                       "currency_id", "status", "last_update_time", "tiers"]


def insert_if_absent_prices(messages: DataFrame,
                            existing: DataFrame | None = None) -> DataFrame:
    """First write wins per price-row id (MysqlID above 0), as a ladder."""
    p = price_messages(first_delivery(messages)) \
        .filter(F.col("_int_mysql_id") > 0) \
        .withColumn("mysql_id", F.col("_int_mysql_id"))
    row = F.struct(*[F.col(c) for c in PRICE_STATE_COLUMNS if c != "mysql_id"])
    first = p.groupBy("mysql_id").agg(
        F.min_by(row, F.struct("received_at", "msg_id")).alias("_r")) \
        .select("mysql_id", "_r.*").select(*PRICE_STATE_COLUMNS)
    if existing is None:
        return first
    fresh = first.join(existing.select("mysql_id"), "mysql_id", "left_anti")
    return existing.select(*PRICE_STATE_COLUMNS).unionByName(fresh)


HISTORY_COLUMNS = ["msg_id", "timeline", "day", "mysql_id", "pro_sell_id", "sku",
                   "price_type", "currency_id", "status", "last_update_time",
                   "tiers"]


def price_history_rows(messages: DataFrame) -> DataFrame:
    """History rows of every valid price message with an integer Sku."""
    p = price_messages(messages).filter(F.col("sku").isNotNull())
    return p.select("msg_id", F.col("received_at").alias("timeline"),
                    F.to_date("received_at").alias("day"), "mysql_id",
                    "pro_sell_id", "sku", "price_type", "currency_id", "status",
                    "last_update_time", "tiers")


def price_history_lookup(history: DataFrame, sku: int, start: datetime,
                         end: datetime) -> DataFrame:
    """One SKU's history within ``[start, end]``, oldest first, ranked.

    The rank is distributed: rows are numbered within their minute and
    offset by the row counts of earlier minutes (one small row per minute),
    so even the busiest SKU is never ranked in one task.
    """
    # The day bounds let a history stored by day read only those days.
    days = F.col("day").between(F.lit(start.date()), F.lit(end.date()))
    h = history.filter(days & (F.col("sku") == sku) &
                       F.col("timeline").between(F.lit(start), F.lit(end))) \
               .withColumn("_minute", F.date_trunc("minute", "timeline"))
    per_minute = h.groupBy("_minute").agg(F.count("*").alias("_n"))
    offsets = per_minute.select(
        "_minute", (F.sum("_n").over(Window.orderBy("_minute")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("_minute").orderBy("timeline", "msg_id")
    ranked = h.withColumn("_rn", F.row_number().over(w)).join(offsets, "_minute")
    return ranked.select((F.col("_rn") + F.col("_off")).cast("bigint").alias("rank"),
                         "msg_id", "timeline", "mysql_id", "price_type",
                         "currency_id", "tiers")


def latest_price_per_sku(history: DataFrame) -> DataFrame:
    """Last price message to arrive per (sku, price_type, currency_id)."""
    keys = ["sku", "price_type", "currency_id"]
    h = history.filter(F.col("sku").isNotNull() & F.col("price_type").isNotNull() &
                       F.col("currency_id").isNotNull())
    row = F.struct("msg_id", "timeline", "mysql_id", "tiers")
    return h.groupBy(*keys).agg(
        F.max_by(row, F.struct("timeline", "msg_id")).alias("_r")) \
        .select(*keys, "_r.*")


# ---------------------------------------------------------------- price rows

def _clean_price(c: Column) -> Column:
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")) | \
        (F.abs(c) < PRICE_EPSILON)
    return F.when(bad, F.lit(0).cast(MONEY)).otherwise(
        F.round(c, 6).try_cast(MONEY))


def clean_prices(rows: DataFrame, now: datetime) -> DataFrame:
    """Require an id and ``sku > 0``; fill defaults; zero impossible prices.

    Each tier is cleaned on its own; negative prices stay.
    """
    r = rows.filter(F.col("mysql_id").isNotNull() & (F.col("sku") > 0))
    zero = F.lit(0).cast("bigint")
    out = []
    for c in PRICE_ROW_COLUMNS:
        if c.startswith("price") and c != "price_type":
            out.append(_clean_price(F.col(c)).alias(c))
        elif c == "price_type":
            out.append(F.coalesce(F.col(c), F.lit(1).cast("bigint")).alias(c))
        elif c == "currency_id":
            out.append(F.coalesce(F.col(c), F.lit(2).cast("bigint")).alias(c))
        elif c == "last_update_time":
            out.append(F.coalesce(F.col(c), F.lit(epoch_seconds(now)).cast("bigint"))
                       .alias(c))
        elif c in ("mysql_id", "sku"):
            out.append(F.col(c))
        else:
            out.append(F.coalesce(F.col(c), zero).alias(c))
    return r.select(*out)


def active_prices(offers: DataFrame, skus: DataFrame, rows: DataFrame) -> DataFrame:
    """Price rows reached from active offers through their SKUs."""
    o = offers.filter(F.col("status") == 1).select(F.col("id").alias("offer_id"))
    s = skus.select(F.col("sku").alias("_sku"), F.col("pro_sell_id").alias("_osid"))
    linked = o.join(s, F.col("offer_id") == F.col("_osid"))
    joined = rows.join(linked, rows.sku == F.col("_sku"))
    cols = PRICE_ROW_COLUMNS[:1] + ["offer_id"] + PRICE_ROW_COLUMNS[1:]
    return joined.select(*cols)


def ladder_long(clean: DataFrame) -> DataFrame:
    """One row per tier with a non-zero quantity (tiers keep their numbers)."""
    tiers = F.array(*[F.struct(F.lit(n).cast("int").alias("tier"),
                               F.col(f"number{n}").alias("qty"),
                               F.col(f"price{n}").alias("price")) for n in TIERS])
    kept = F.filter(tiers, lambda t: t["qty"] != 0)
    return clean.select("mysql_id", "sku", "price_type", "currency_id",
                        F.inline(kept)) \
                .select("mysql_id", "tier", "sku", "price_type", "currency_id",
                        "qty", "price")


def encode_price_messages(clean: DataFrame) -> DataFrame:
    """``c_price`` queue messages of cleaned rows (id 0 skipped)."""
    names = {"mysql_id": "MysqlID", "pro_sell_id": "ProSellID", "sku": "Sku",
             "price_type": "PriceType", "currency_id": "CurrencyID",
             "status": "Status", "last_update_time": "LastUpTime",
             "op_admin_id": "OpAdminID"}
    fields = []
    for c in PRICE_ROW_COLUMNS:
        if c in names:
            fields.append(F.col(c).alias(names[c]))
        elif c.startswith("number"):
            fields.append(F.col(c).alias("Number" + c[6:]))
        else:
            fields.append(F.col(c).alias("Price" + c[5:]))
    msg = F.to_json(F.struct(F.lit(PRICE_COMMAND).alias("cmd"),
                             F.struct(*fields).alias("Data")))
    return clean.filter(F.col("mysql_id") != 0).select("mysql_id", msg.alias("value"))


def page_by_key(rows: DataFrame, key: str, after, size: int,
                columns: list[str]) -> DataFrame:
    """Rows with ``key > after`` in key order, the first ``size``, ranked.

    ``orderBy().limit()`` plans as a per-partition top-k, so at most
    ``size`` rows per partition ever leave the scan.
    """
    top = rows.filter(F.col(key) > after).select(*columns) \
              .orderBy(key).limit(size)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("bigint")
                      .alias("rank"), *columns)
