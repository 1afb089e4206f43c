"""From raw documents to token ids, one stored stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.llm.bpe import decode_ids, encode_texts
from partline.llm.decontamination import without_leaks
from partline.llm.jobs import vocabulary
from partline.llm.line_dedup import dedup_lines
from partline.llm.links import store, unused_name
from partline.llm.near_duplicates import one_of_each
from partline.llm.repetition import repetition_rules


def _set_aside(docs: DataFrame, name: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``step``, which adds a column ``name``; one
    that ``docs`` has of that name is kept as it is."""
    columns = [unused_name(docs, name) if c.lower() == name.lower() else c for c in docs.columns]
    return step(docs.toDF(*columns)).select(columns).toDF(*docs.columns)


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return _set_aside(docs, "repetition", lambda rows: repetition_rules(rows).where("repetition.kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines seen earlier; those left without words go."""
    lines = _set_aside(docs, "lines_removed", lambda rows: dedup_lines(rows).where(r"lines_removed = 0 or text rlike '\\S'"))
    return lines.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and a digest of their decoding."""
    words = vocabulary()
    # Stored in between, so that no task needs two Python workers at once.  Those
    # would stay, with what they learned, beside the workers of later jobs.
    decoded = decode_ids(store(encode_texts(docs, words), "corpus"), words)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          F.sha2("decoded", 256).alias("text_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_readable),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; each one's
    result is stored in the shared folder of the session and read by the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, root), "corpus")
    return docs
