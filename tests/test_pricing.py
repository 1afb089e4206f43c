"""Queued price and stock messages, on messages written for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from partline.operators import pricing

T0 = datetime(2024, 5, 1)


def price(mysql_id, sku, **extra):
    data = {"MysqlID": mysql_id, "ProSellID": 7, "Sku": sku, "PriceType": 1, "CurrencyID": 2,
            "Number1": 10, "Price1": 1.2345675, "Number2": 0, "Price2": 9, "Number3": 100,
            "Price3": 0.5, "Status": 1, "LastUpTime": 1714521600}
    data.update(extra)
    return json.dumps({"cmd": "c_price", "Data": data})


def messages(spark):
    # Made-up queue messages; several are malformed on purpose.
    rows = [
        ("m1", "price_sync", 1, 0, "  " + price(5, 10000000000001) + " \n"),
        ("m1", "price_sync", 2, 60, price(5, 10000000000001)),
        ("m2", "price_sync", 1, 5, price(6, 1.5)),
        ("m3", "stock_sync", 1, 6, json.dumps({"cmd": "c_stock", "Data": {
            "Sku": 10000000000001, "Stocknum": 4, "Frozennum": 1, "Virtualnum": 0,
            "LastUpTime": 1714521600, "LUptime": "2024-05-01T08:00:00+08:00"}})),
        ("m4", "stock_sync", 1, 7, json.dumps({"cmd": "C_STOCK", "Data": {"Sku": 1}})),
        ("m5", "price_sync", 1, 8, '{"cmd": "c_price", "Data": {"Sku": 1'),
        ("m6", "price_sync", 1, 9, json.dumps({"cmd": "c_price", "Data": [1, 2]})),
        ("m7", "price_sync", 1, 10, price(0, None)),
    ]
    return spark.createDataFrame(
        [(m, t, a, T0 + timedelta(seconds=s), b) for m, t, a, s, b in rows],
        "msg_id string, topic string, attempts int, received_at timestamp, body string")


def test_decode_kinds_and_reasons(spark):
    rows, rejects = pricing.decode_messages(messages(spark))
    got = sorted((r.msg_id, r.attempts, r.kind, r.reason, r.sku) for r in rows.collect())
    assert got == [("m1", 1, "price", None, 10000000000001), ("m1", 2, "price", None, 10000000000001),
                   ("m2", 1, "price", None, 1), ("m3", 1, "stock", None, 10000000000001),
                   ("m4", 1, "reject", "bad_cmd", None), ("m5", 1, "reject", "bad_json", None),
                   ("m6", 1, "reject", "bad_json", None), ("m7", 1, "price", None, None)]
    assert sorted(r.msg_id for r in rejects.collect()) == ["m4", "m5", "m6"]


def test_history_rows_keep_redeliveries_and_integer_skus(spark):
    h = pricing.price_history_rows(messages(spark)).collect()
    assert sorted(r.msg_id for r in h) == ["m1", "m1"]
    tiers = [(t.tier, t.qty, t.price) for t in h[0].tiers]
    assert tiers == [(1, 10, Decimal("1.234568")), (3, 100, Decimal("0.5"))]


def test_stock_state_first_and_last_write(spark):
    last = pricing.upsert_stock(messages(spark)).collect()
    assert [(r.sku, r.stock_num, r.frozen_num, r.msg_id, r.luptime) for r in last] == [
        (10000000000001, 4, 1, "m3", datetime(2024, 5, 1, 0, 0))]
    first = pricing.insert_if_absent_prices(messages(spark)).collect()
    assert sorted((r.mysql_id, r.sku) for r in first) == [(5, 10000000000001), (6, None)]
