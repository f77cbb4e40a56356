"""Spark session helpers: a local session for tests and tools, and the
shared folders that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ledgerline.warehouse.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ledgerline") -> SparkSession:
    """A local session configured the way the library expects: UTC session
    time zone, adaptive execution on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the queries that are made and run inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or
    the checkpoint folder already set on the context).

    On a local master with neither, a fresh temporary folder becomes the
    checkpoint folder; on a cluster the setting must exist, because a
    machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables: ``ledgerline.warehouse.dir`` if
    set, else a folder under the shared checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(shared_root(spark), "warehouse")


def fresh_warehouse(spark: SparkSession, label: str) -> str:
    """A new, empty warehouse folder for one self-contained run."""
    return os.path.join(warehouse_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
