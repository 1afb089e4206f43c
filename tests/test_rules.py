"""Sync rules, typed-column decoding, shard union and endpoint probes on
small rows written for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from partline.operators import rules


def test_decode_enum_set_bit_bytes_json(spark):
    spec = {"tenum": ("enum", ["e1", "e2", "e3"]), "tset": ("set", ["a", "b", "c"]),
            "tbit": ("bit",), "raw": ("bytes",), "info": ("json",)}
    rows = spark.createDataFrame(
        [(1, 1, 3, bytearray(b"\x01"), bytearray("héllo".encode()), '{"first": "a"}'),
         (2, 5, 15, bytearray(b"\x00"), None, "not json"),
         (3, 0, 0, None, bytearray(b""), None)],
        "id int, tenum int, tset int, tbit binary, raw binary, info string")
    got = {r.id: r for r in rules.decode_columns(rows, spec).collect()}
    assert (got[1].tenum, got[1].tset, got[1].tbit, got[1].raw, got[1].info) == \
        ("e1", "a,b", 1, "héllo", '{"first":"a"}')
    # Ordinal out of range gives "", and a mask bit with no label is ignored.
    assert (got[2].tenum, got[2].tset, got[2].tbit, got[2].raw, got[2].info) == \
        ("", "a,b,c", 0, None, "not json")
    assert (got[3].tenum, got[3].tset, got[3].tbit, got[3].raw, got[3].info) == \
        ("", "", None, "", None)


def test_union_of_matching_shards(spark):
    for i in range(3):
        spark.createDataFrame([(i, f"t{i}")], "id int, title string") \
            .createOrReplaceTempView(f"test_river_{i:04d}")
    spark.createDataFrame([(9, "x")], "id int, title string").createOrReplaceTempView("other_river")
    out = rules.union_shards(spark, r"test_river_[0-9]{4}")
    assert sorted((r.id, r.source_table) for r in out.collect()) == [
        (0, "test_river_0000"), (1, "test_river_0001"), (2, "test_river_0002")]
