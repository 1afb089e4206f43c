"""JSON parsing and comparison, and jobs over tables stored as folders."""

from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from partline.functions.json import json_object, parse_object, same_json
from partline.operators.sites import absolute_url


def test_only_whole_objects_parse(spark):
    texts = {'{"id":3}': True, ' {"a":{"b":1}} ': True, '{"id":3} trailing': False, '{"id":3}} x': False,
             '{"a":1},{"b":2}': False, '{"a":1}] x': False, "[1]": False, "5": False, '{"id":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_object("t").isNotNull().alias("p"), json_object("t").isNotNull().alias("m")).collect()
    assert {r.t: (r.p, r.m) for r in rows} == {t: (ok, ok) for t, ok in texts.items()}


@pytest.mark.parametrize("a, b, same", [
    ("9007199254740993", "9007199254740992", False), ("5", "5.0", True), ("5", '"5"', False),
    ("123456789012345678901", "123456789012345678902", False)])
def test_numbers_compare_by_value(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string")
    assert row.select(same_json(F.parse_json("a"), F.parse_json("b"))).first()[0] is same


def test_relative_links_resolve(spark):
    base = "https://shop.test/a/b/c.html?x=1"
    links = ["?p=2", "../x", "../../../x", "./y", "z", "/q", "../u/../v"]
    rows = spark.createDataFrame([(base, h) for h in links], "b string, h string")
    got = rows.select("h", absolute_url(F.col("b"), F.col("h")).alias("link")).collect()
    assert {r.h: r.link for r in got} == {h: urljoin(base, h) for h in links}
