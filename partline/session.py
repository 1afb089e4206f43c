"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All job times are UTC instants; make date/hour truncation agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and published tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    (tests, a laptop) without that setting gets a fresh private folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster session")
    root = tempfile.mkdtemp(prefix="partline-state-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the state root for one run of one job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{state_root(spark)}/{purpose}/run-{stamp}"


def epoch_seconds(ts: datetime) -> int:
    """Epoch seconds of an aware datetime (naive values are taken as UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def utc(text: str) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC instant."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def ship_with_tasks() -> None:
    """Pickle this package's functions by value into the tasks that use them.

    The Arrow-batched steps (page extraction, archive reading, stateful
    streams) then run on executors that do not have the package installed.
    """
    import partline
    cloudpickle.register_pickle_by_value(partline)
