"""File sinks: CSV exports, append-only tables, newline-delimited text and
versioned publication."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.session import fresh_dir, state_root

MANIFEST = "_published"


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a CSV export (one header row per file when ``header``)."""
    df.write.mode("errorifexists").option("header", header) \
      .option("emptyValue", "").csv(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a Parquet table; earlier files are never rewritten."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows appended to a Parquet table so far; none before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_run(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append one run's rows to the lasting table ``table`` of the session's
    shared folder and read these rows back.

    Each run adds one partition ``run=<time>`` of its own, so earlier rows are
    never rewritten and a failed run leaves nothing half-written in another's.
    """
    path = f"{state_root(df.sparkSession)}/{table}/run={_stamp()}"
    append_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def quarantine(rejects: DataFrame, name: str) -> str:
    """Keep rejected rows with their reasons under ``quarantine/<name>`` of the
    session's shared folder, one folder for each run."""
    path = fresh_dir(rejects.sparkSession, f"quarantine/{name}")
    rejects.write.mode("errorifexists").parquet(path)
    return path


def write_lines(df: DataFrame, path: str, order: list[str], text_col: str = "line") -> str:
    """Newline-delimited text, lines kept in ``order`` within each file.

    Rows are range-partitioned on the leading order column so that every
    action line stays in the same file as, and directly before, its document.
    """
    df.repartitionByRange(F.col(order[0])).sortWithinPartitions(*order) \
      .select(text_col).write.mode("errorifexists").text(path)
    return path


def publish_version(spark: SparkSession, docs: DataFrame, base: str, name: str,
                    partition_by: list[str] | None = None) -> dict:
    """Write ``docs`` as a new version beside the live one, then publish it.

    The version folder is written completely first; only then is one row
    appended to the manifest ``base/_published``.  Readers take the newest
    manifest row of ``name``, so they switch to the new version only after it
    is whole, and a failed write leaves the live version in place.
    """
    version = _stamp()
    path = f"{base}/{name}/v={version}"
    w = docs.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    rows = spark.read.parquet(path).count()
    _point(spark, base, [(name, version, path, rows)])
    return {"name": name, "version": version, "path": path, "rows": rows}


def publish_targets(spark: SparkSession, docs: DataFrame, base: str, name: str) -> str:
    """Publish a new version of every target in ``docs``, named by its column
    ``target``; returns the folder written, one partition per target.

    All targets are written before the first is published, and the manifest
    gets all their rows in one file, so readers see them switch together.
    """
    version = _stamp()
    path = f"{base}/{name}/v={version}"
    docs.write.mode("errorifexists").partitionBy("target").parquet(path)
    written = spark.read.schema(docs.schema).parquet(path).groupBy("target").count().collect()
    if written:
        _point(spark, base, [(r["target"], version, f"{path}/target={r['target']}", r["count"]) for r in written])
    return path


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _point(spark: SparkSession, base: str, versions: list[tuple[str, str, str, int]]) -> None:
    """Point readers at new versions: one manifest row each with the rows written."""
    now = datetime.now(timezone.utc)
    spark.createDataFrame(
        [(*v, now) for v in versions],
        "name string, version string, path string, rows bigint, published_at timestamp",
    ).coalesce(1).write.mode("append").parquet(f"{base}/{MANIFEST}")


def current_version(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest published version of ``name``; LookupError if there is none."""
    try:
        manifest = spark.read.parquet(f"{base}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise LookupError(f"nothing is published under {base}") from error
    latest = manifest.filter(F.col("name") == name).orderBy(F.col("version").desc()).limit(1).collect()
    if not latest:
        raise LookupError(f"no published version of {name}")
    return spark.read.parquet(latest[0]["path"])


def upserted(batch: DataFrame, live: list[DataFrame], keys: list[str]) -> DataFrame:
    """The ``live`` documents with those of ``batch`` in place of the ones that
    share their ``keys``.  With none live it is the batch."""
    if not live:
        return batch
    kept = reduce(DataFrame.unionByName, live).join(batch.select(keys).distinct(), keys, "left_anti")
    return kept.select(batch.columns).unionByName(batch)


def live_versions(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    """The newest version of each of ``names`` that is published."""
    found = {}
    for name in names:
        try:
            found[name] = current_version(spark, base, name)
        except LookupError:
            continue
    return found


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared state folder and
    read it back.

    Use it when one intermediate result feeds several branches of a plan:
    every branch then scans the written files (with column pruning) instead
    of recomputing the joins behind them, and the lineage is cut, so a lost
    executor does not replay them either.
    """
    path = fresh_dir(spark, f"materialized/{purpose}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
