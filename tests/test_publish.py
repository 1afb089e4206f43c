"""Bulk-index lines, versioned publication and nested offers."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from partline.operators import export
from partline.plans import catalog_jobs, publish_jobs
from partline.sources import sinks


def test_bulk_lines_round_trip_to_documents(spark, odd_root):
    docs = catalog_jobs.house_catalog_build(spark, odd_root)
    lines = export.bulk_index_lines(docs, "house")
    by_doc = {}
    for r in lines.collect():
        by_doc.setdefault(r.doc_id, {})[r.line_no] = json.loads(r.line, parse_float=Decimal)
    rows = docs.collect()
    assert len(by_doc) == len(rows)
    for d in rows:
        got = by_doc[d.doc_id]
        assert got[1] == {"index": {"_index": "house", "_type": "product", "_id": d.doc_id}}
        want = d.asDict()
        del want["doc_id"]
        assert set(got[2]) == set(want)
        for k, v in want.items():
            assert got[2][k] == v, (k, got[2][k], v)


def test_bulk_file_keeps_action_before_document(spark, small_root, scratch_dir):
    docs = catalog_jobs.house_catalog_build(spark, small_root)
    out = os.path.join(scratch_dir, "bulk")
    sinks.write_lines(export.bulk_index_lines(docs, "house"), out, ["doc_id", "line_no"])
    text = [ln for f in sorted(os.listdir(out)) if f.startswith("part-")
            for ln in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
    assert len(text) == 2 * docs.count()
    for action, body in zip(text[0::2], text[1::2]):
        assert "index" in json.loads(action) and "index" not in json.loads(body)


def test_publication_switches_only_after_write(spark, small_root, scratch_dir):
    base = os.path.join(scratch_dir, "published")
    docs = spark.createDataFrame([("house", "1", 5), ("house", "1", 7), ("sup01", "2", 1)],
                                 "target string, doc_id string, pid bigint")
    first, summary = export.publish_catalog(spark, docs, base)
    got = {(r.target, r.attempted, r.written, r.rejected) for r in summary.collect()}
    assert got == {("house", 2, 1, 1), ("sup01", 1, 1, 0)}
    live = sinks.current_version(spark, base, "catalog")
    assert {(r.target, r.doc_id, r.pid) for r in live.collect()} == {("house", "1", 7), ("sup01", "2", 1)}
    bad = spark.createDataFrame([("house", "9", 1)], "target string, doc_id string, pid bigint") \
        .withColumn("pid", F.expr("raise_error('write failed')").cast("bigint"))
    try:
        export.publish_catalog(spark, bad, base)
    except Exception:
        pass
    live = sinks.current_version(spark, base, "catalog")
    assert live.count() == 2


def test_nested_offers_sorted(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    offers = spark.createDataFrame(
        [(30, 1, 7, 1), (10, 1, 8, 0), (20, 2, None, 1), (40, 0, 1, 1), (50, 9, 1, 1)],
        "id bigint, pro_id bigint, supplier_id bigint, status bigint")
    r = export.attach_children(products, offers, "id", "pro_id",
                               ["id", "supplier_id", "status"], "id").orderBy("parent").collect()
    assert [(x.parent, x.n, [o.id for o in x.items]) for x in r] == [(1, 2, [10, 30]), (2, 1, [20])]
