"""Supplier feed files: readiness, expected names and archive unpacking."""

from __future__ import annotations

import base64
import csv
import gzip
import io
import sys
import zipfile
import zlib
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partline.session import ship_with_tasks

# Feed file names: kind, UTC date, optional sequence, archive type.
FEED_NAME = r"^(stock|price)_([0-9]{8})(_[0-9]+)?\.(csv\.gz|zip)\z"
# A file must be this old before it is considered completely uploaded.
SETTLE = timedelta(minutes=10)


def manifest_at(listing: DataFrame, now: datetime) -> DataFrame:
    """Each path's latest listing row not after ``now`` (ties: larger id)."""
    seen = listing.filter(F.col("listed_at") <= F.lit(now))
    cols = ["file_id", "supplier_code", "name", "size_bytes", "modified_at", "listed_at"]
    return seen.groupBy("path").agg(
        F.max_by(F.struct(*cols), F.struct("listed_at", "file_id")).alias("_r")) \
        .select("path", "_r.*")


def ready_feeds(listing: DataFrame, now: datetime, sync_time: datetime,
                pulls: DataFrame | None = None) -> DataFrame:
    """Feed files complete and due for import at ``now``.

    A file is ready when its name is a dated feed name for today or
    yesterday (UTC), it is not empty, it has not changed for ten minutes,
    it changed after the last sync (less the settle time) and after the
    supplier's last pull (``pulls``: ``supplier_code, pulled_at``).
    """
    m = manifest_at(listing, now)
    days = [now.strftime("%Y%m%d"), (now - timedelta(days=1)).strftime("%Y%m%d")]
    cond = (F.col("name").rlike(FEED_NAME) &
            F.regexp_extract("name", FEED_NAME, 2).isin(*days) &
            (F.col("size_bytes") > 0) &
            (F.col("modified_at") <= F.lit(now - SETTLE)) &
            (F.col("modified_at") + F.expr("INTERVAL 10 MINUTES") > F.lit(sync_time)))
    r = m.filter(cond)
    if pulls is not None:
        r = r.join(pulls, "supplier_code", "left") \
             .filter(F.col("pulled_at").isNull() | (F.col("modified_at") > F.col("pulled_at")))
    return r.select("path", "supplier_code", "name", "size_bytes", "modified_at")


def pull_times(imported: DataFrame) -> DataFrame:
    """Pull time per supplier: when the newest of its imported files last changed.
    A file still being uploaded during the import is newer, so it stays due."""
    return imported.groupBy("supplier_code").agg(F.max("modified_at").alias("pulled_at"))


def dated_name(template: Column, ts: Column) -> Column:
    """Expand ``%Y %y %m %d %H %i %s`` in a name template at instant ``ts``.

    A ``%<n>d`` token (such as ``%-1d``) shifts the date by n days for
    every token of the template and stands for the shifted day.
    """
    shift = F.coalesce(F.regexp_extract(template, r"%(-?[0-9]+)d", 1).try_cast("int"),
                       F.lit(0))
    t = F.timestamp_add("DAY", shift, ts)
    out = F.regexp_replace(template, r"%-?[0-9]+d", "%d")
    for token, fmt in (("%Y", "yyyy"), ("%y", "yy"), ("%m", "MM"), ("%d", "dd"),
                       ("%H", "HH"), ("%i", "mm"), ("%s", "ss")):
        out = F.replace(out, F.lit(token), F.date_format(t, fmt))
    return out


def name_templates(listing: DataFrame) -> DataFrame:
    """Dated name templates seen per supplier: the date becomes ``%Y%m%d``
    and sequence suffixes are dropped."""
    named = listing.filter(F.col("name").rlike(FEED_NAME))
    tmpl = F.concat(F.regexp_extract("name", FEED_NAME, 1), F.lit("_%Y%m%d."),
                    F.regexp_extract("name", FEED_NAME, 4))
    return named.select("supplier_code", tmpl.alias("template")).distinct()


def expected_names(templates: DataFrame, now: datetime) -> DataFrame:
    """Today's and yesterday's expected names of every template."""
    shifted = F.regexp_replace("template", "%d", "%-1d")
    both = templates.select("supplier_code", "template", F.lit(0).alias("days_back")) \
        .unionByName(templates.select("supplier_code", shifted.alias("template"),
                                      F.lit(1).alias("days_back")))
    return both.select("supplier_code", "template", "days_back",
                       dated_name(F.col("template"), F.lit(now).cast("timestamp"))
                       .alias("expected_name"))


def _unzip_lines(batches, member: str | None, header: bool):
    import pandas as pd
    for pdf in batches:
        paths, lines = [], []
        record = io.StringIO()
        writer = csv.writer(record, lineterminator="")
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or (member and info.filename != member):
                        continue
                    text = zf.read(info).decode("utf-8", errors="replace")
                    # A quoted field may hold line breaks, so records are not lines.
                    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
                    for row in rows[1:] if header else rows:
                        record.seek(0)
                        record.truncate()
                        writer.writerow(row)
                        paths.append(path)
                        lines.append(record.getvalue())
        yield pd.DataFrame({"path": paths, "line": lines})


def _archive_text(name: str, content: str) -> str:
    """The CSV text of an archive; ``ValueError`` says why there is none."""
    try:
        data = base64.b64decode("".join(content.split()), validate=True)
        if not data:
            raise ValueError("archive is empty")
        if name.endswith(".csv.gz"):
            return gzip.decompress(data).decode("utf-8-sig", errors="replace")
        if name.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                members = [m for m in zf.namelist() if m.endswith(".csv")]
                if len(members) != 1:
                    raise ValueError("not one CSV file in the archive")
                if zf.testzip() is not None:
                    raise ValueError("archive does not unpack completely")
                return zf.read(members[0]).decode("utf-8-sig", errors="replace")
    except (OSError, EOFError, zlib.error, zipfile.BadZipFile, base64.binascii.Error, NotImplementedError, RuntimeError) as err:
        raise ValueError("archive does not unpack completely") from err
    raise ValueError("not a feed archive by its name")


def _archive_rows(batches):
    import pandas as pd
    csv.field_size_limit(sys.maxsize)
    columns = ["part_no", "stock", "price"]
    for pdf in batches:
        for archive, supplier, name, content in zip(pdf["archive_id"], pdf["supplier_code"], pdf["name"], pdf["content"]):
            rows = [(0, None, None, None, None)]
            try:
                records = csv.reader(io.StringIO(_archive_text(name, content), newline=""))
                header = [field.strip() for field in next(records, [])]
                at = [header.index(c) if c in header else sys.maxsize for c in columns]
                for number, record in enumerate(records, 1):
                    part, stock, price = (record[i].strip() if i < len(record) else None for i in at)
                    rows.append((number, part, stock, price, None if part else "no part number"))
            except (ValueError, csv.Error) as err:
                rows = [(0, None, None, None, str(err))]
            out = pd.DataFrame(rows, columns=["record_no", *columns, "reason"], dtype=object)
            out.insert(0, "supplier_code", supplier)
            out.insert(0, "archive_id", archive)
            yield out


def archive_records(archives: DataFrame) -> DataFrame:
    """Typed records of feed archives, whose ``content`` is a file in base64.

    Each archive gives a row with ``record_no`` 0, and one for each record of
    its CSV file after the header.  ``reason`` says why an archive or a record
    is rejected; a rejected archive has no records.  Stock and price are null
    where they are missing or not plain numbers.
    """
    ship_with_tasks()
    rows = archives.select("archive_id", "supplier_code", "name", "content").mapInPandas(
        _archive_rows, "archive_id bigint, supplier_code string, record_no bigint, part_no string, stock string, "
                       "price string, reason string")
    return rows.withColumns({
        "stock": F.when(F.col("stock").rlike(r"\A[0-9]+\z"), F.col("stock").try_cast("bigint")),
        "price": F.when(F.col("price").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("price").try_cast("decimal(15,6)"))})


def read_feed_archives(spark: SparkSession, folder: str, schema: str,
                       member: str | None = None, header: bool = True,
                       timestamp_format: str | None = None) -> DataFrame:
    """Rows of every ``*.csv.gz`` and ``*.zip`` feed under ``folder``.

    Gzip files are read by the CSV source directly (one task per file, as
    gzip does not split).  Zip archives are read as binary files and
    unpacked in Arrow batches; their records are parsed with ``from_csv`` on
    the JVM.  ``schema`` is a DDL string; a ``source_path`` column is added.
    """
    ship_with_tasks()
    csv_options = {"escape": '"', "multiLine": "true"}
    if timestamp_format:
        csv_options["timestampFormat"] = timestamp_format
    gz = spark.read.schema(schema).option("header", header).options(**csv_options) \
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv.gz") \
        .csv(folder).withColumn("source_path", F.col("_metadata.file_path"))
    zips = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip") \
        .option("recursiveFileLookup", "true").load(folder).select("path", "content")
    lines = zips.mapInPandas(lambda it: _unzip_lines(it, member, header),
                             "path string, line string")
    parsed = lines.select(F.from_csv("line", schema, csv_options).alias("_r"),
                          F.col("path").alias("source_path")).select("_r.*", "source_path")
    return gz.unionByName(parsed)
