"""Sync rules and typed-column decoding of captured rows.

A :class:`partline.operators.changes.Rule` keeps whitelisted columns (none
listed keeps all), renames them and splits comma-separated list columns.
Captured rows carry database types as raw values: enumeration ordinals,
set bitmasks, bit strings, bytes and JSON text; :func:`decode_columns`
turns them into readable values with native expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.operators.changes import Rule


def apply_rule(rows: DataFrame, rule: Rule, keep: tuple[str, ...] = ()) -> DataFrame:
    """Whitelisted columns of ``rows`` under their document names.

    ``keep`` columns pass through unchanged in front (such as the change
    position).  A list column becomes ``array<string>`` split on commas; a
    NULL stays NULL.
    """
    names = [c for c in rows.columns if c not in keep]
    if rule.whitelist:
        names = [c for c in names if c in rule.whitelist]
    out = []
    for c in names:
        value = F.col(c)
        if c in rule.lists:
            value = F.split(value.cast("string"), ",")
        out.append(value.alias(rule.renames.get(c, c)))
    return rows.select(*[F.col(k) for k in keep], *out)


def enum_label(ordinal: Column, labels: list[str]) -> Column:
    """Label of a 1-based enumeration ordinal; ``""`` when out of range."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.coalesce(F.get(arr, ordinal.cast("int") - 1), F.lit(""))


def set_labels(mask: Column, labels: list[str]) -> Column:
    """Comma-joined labels of the bits set in a set bitmask (bit 0 first)."""
    arr = F.array(*[F.lit(x) for x in labels])
    m = mask.cast("bigint")
    picked = F.filter(arr, lambda x, i: F.getbit(m, i) == 1)
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(",", picked))


def bit_value(raw: Column) -> Column:
    """1 when a one-byte bit value is ``\\x01``, else 0."""
    return F.when(raw.cast("binary") == F.unhex(F.lit("01")), F.lit(1)) \
            .otherwise(F.lit(0)).cast("bigint")


def bytes_text(raw: Column) -> Column:
    """Bytes as text; invalid ones become replacement characters."""
    return F.make_valid_utf8(raw.cast("string"))


def json_text(raw: Column) -> Column:
    """Parsed and re-serialised JSON text; the raw value when it does not parse."""
    parsed = F.try_parse_json(raw.cast("string"))
    return F.when(parsed.isNotNull(), F.to_json(parsed)).otherwise(raw.cast("string"))


def decode_columns(rows: DataFrame, spec: dict) -> DataFrame:
    """Decode the columns named in ``spec``; others pass through.

    ``spec`` maps a column to ``("enum", labels)``, ``("set", labels)``,
    ``("bit",)``, ``("bytes",)`` or ``("json",)``.
    """
    out = []
    for c in rows.columns:
        kind = spec.get(c)
        col = F.col(c)
        if kind is None:
            out.append(col)
        elif kind[0] == "enum":
            out.append(F.when(col.isNull(), F.lit(None)).otherwise(
                enum_label(col, kind[1])).alias(c))
        elif kind[0] == "set":
            out.append(set_labels(col, kind[1]).alias(c))
        elif kind[0] == "bit":
            out.append(F.when(col.isNull(), F.lit(None)).otherwise(bit_value(col)).alias(c))
        elif kind[0] == "bytes":
            out.append(bytes_text(col).alias(c))
        elif kind[0] == "json":
            out.append(json_text(col).alias(c))
        else:
            raise ValueError(f"unknown column kind {kind[0]!r} for {c}")
    return rows.select(*out)


def matching_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Names of catalogue tables and views matching ``pattern`` anywhere."""
    rx = re.compile(pattern)
    return sorted(t.name for t in spark.catalog.listTables() if rx.search(t.name))


def union_shards(spark: SparkSession, pattern: str, tables: list[str] | None = None,
                 source_column: str = "source_table") -> DataFrame:
    """Rows of every same-schema table whose name matches ``pattern``
    (unanchored), merged into one frame that names each row's shard."""
    names = tables if tables is not None else matching_tables(spark, pattern)
    names = [n for n in names if re.search(pattern, n)]
    if not names:
        raise LookupError(f"no table matches {pattern!r}")
    frames = [spark.table(n).withColumn(source_column, F.lit(n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_doc_id(rows: DataFrame, id_columns: tuple[str, ...], name: str = "doc_id"):
    """Document id of configured columns joined with ``:``.

    A NULL part makes the id unusable, so such rows are returned apart as
    rejects (``concat_ws`` alone would skip the NULL).  Returns
    ``(rows_with_id, rejects)``.
    """
    parts = [F.col(c).cast("string") for c in id_columns]
    complete = F.lit(True)
    for p in parts:
        complete = complete & p.isNotNull()
    out = rows.withColumn(name, F.when(complete, F.concat_ws(":", *parts)))
    return out.filter(F.col(name).isNotNull()), out.filter(F.col(name).isNull())


# Columns upper-cased in catalogue documents after coercion.
UPPER_COLUMNS = ("p", "pro_sup_sno", "pro_name", "pro_maf")


def coerce_columns(rows: DataFrame, keep_strings: tuple[str, ...], now) -> DataFrame:
    """Query rows as search documents: names lower-cased; ``keep_strings``
    columns stay text (NULL becomes ""); every other column is read as a
    64-bit integer, else a double, and dropped when neither parses for any
    row; part-number and name columns are upper-cased; ``@timestamp`` is
    ``now``.  Spark columns have one type, so the per-value choice of the
    original becomes a per-column one.
    """
    lowered = rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns])
    keep = {c.lower() for c in keep_strings}
    text_cols = [c for c in lowered.columns if c in keep]
    other = [c for c in lowered.columns if c not in keep]
    as_long = {c: F.col(c).cast("string").try_cast("bigint") for c in other}
    as_double = {c: F.col(c).cast("string").try_cast("double") for c in other}
    seen = lowered.agg(*[F.count(as_long[c]).alias(f"l_{c}") for c in other],
                       *[F.count(as_double[c]).alias(f"d_{c}") for c in other]).first() \
        if other else None
    out = []
    for c in lowered.columns:
        if c in keep:
            v = F.coalesce(F.col(c).cast("string"), F.lit(""))
            out.append((F.upper(v) if c in UPPER_COLUMNS else v).alias(c))
        elif seen[f"l_{c}"] == seen[f"d_{c}"] and seen[f"l_{c}"] > 0:
            out.append(as_long[c].alias(c))
        elif seen[f"d_{c}"] > 0:
            out.append(as_double[c].alias(c))
    out.append(F.lit(now).cast("timestamp").alias("@timestamp"))
    return lowered.select(*out)
