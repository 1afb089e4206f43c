"""Bulk-index serialisation, versioned publication with a run summary, and
nested offers per product."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.sources.sinks import publish_version

DOC_TYPE = "product"


def bulk_index_lines(docs: DataFrame, target: str, doc_type: str = DOC_TYPE) -> DataFrame:
    """Two lines per document: the index action, then the document itself.

    Null fields are written as JSON null; decimals as JSON numbers.
    """
    action = F.to_json(F.struct(F.struct(
        F.lit(target).alias("_index"), F.lit(doc_type).alias("_type"),
        F.col("doc_id").alias("_id")).alias("index")))
    fields = [c for c in docs.columns if c not in ("doc_id", "target")]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    lines = F.array(F.struct(F.lit(1).alias("line_no"), action.alias("line")),
                    F.struct(F.lit(2).alias("line_no"), body.alias("line")))
    return docs.select("doc_id", F.inline(lines))


def bulk_action_lines(actions: DataFrame) -> DataFrame:
    """Bulk lines ``(seq, sub_seq, line_no, line)`` of index, update and delete
    actions: the action, then the document to index or the columns to change."""
    where = F.struct(F.col("target").alias("_index"), F.col("doc_id").alias("_id"))
    # Inside JSON text a line break can only stand between its parts.
    doc = F.regexp_replace("doc", r"[\r\n]+", " ")
    body = F.when(F.col("action") == "index", doc).when(F.col("action") == "update", F.concat(F.lit('{"doc":'), doc, F.lit("}")))
    lines = F.array(F.struct(F.lit(1).alias("line_no"), F.to_json(F.create_map("action", where)).alias("line")),
                    F.struct(F.lit(2).alias("line_no"), body.alias("line")))
    return actions.select("seq", "sub_seq", F.inline(lines)).where("line is not null")


def last_write_per_doc(docs: DataFrame, keys: list[str], order: str = "pid") -> DataFrame:
    """One document per key, as a bulk index by id leaves it (the row with the
    greatest ``order`` wins), with ``_attempts`` counting the rows sent."""
    cols = [c for c in docs.columns if c not in keys]
    return docs.groupBy(*keys).agg(
        F.count("*").alias("_attempts"),
        F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(*keys, "_attempts", "_r.*")


def publish_catalog(spark: SparkSession, docs: DataFrame, base: str,
                    name: str = "catalog") -> tuple[dict, DataFrame]:
    """Write every target's documents as a new version partitioned by
    ``target`` and publish it; returns the manifest entry and a per-target
    audit: attempted, written, rejected, start, end, duration and rate."""
    started = time.time()
    deduped = last_write_per_doc(docs, ["target", "doc_id"])
    entry = publish_version(spark, deduped, base, name, ["target"])
    ended = time.time()
    written = spark.read.parquet(entry["path"])
    seconds = max(ended - started, 1e-6)
    summary = written.groupBy("target").agg(
        F.sum("_attempts").alias("attempted"), F.count("*").alias("written")) \
        .select("target", "attempted", "written",
                (F.col("attempted") - F.col("written")).alias("rejected"),
                F.timestamp_micros(F.lit(int(started * 1e6))).alias("started_at"),
                F.timestamp_micros(F.lit(int(ended * 1e6))).alias("ended_at"),
                F.lit(round(seconds, 3)).alias("seconds"),
                F.round(F.col("written") / F.lit(seconds), 1).alias("docs_per_second"))
    return entry, summary


def attach_children(parents: DataFrame, children: DataFrame, parent_key: str,
                    child_ref: str, fields: list[str], order: str) -> DataFrame:
    """Each parent with at least one child, carrying its children's
    ``fields`` as a list sorted by ``order`` and their count."""
    kids = children.filter(F.col(child_ref).isNotNull()) \
        .join(parents.select(F.col(parent_key).alias(child_ref)), child_ref, "left_semi")
    item = F.struct(*[F.col(f) for f in fields])
    return kids.groupBy(F.col(child_ref).alias("parent")).agg(
        F.count("*").alias("n"),
        F.array_sort(F.collect_list(item),
                     lambda a, b: F.when(a[order] < b[order], -1)
                                   .when(a[order] > b[order], 1).otherwise(0)).alias("items"))
