"""Scanning the warehouse tables stored as Parquet, one folder or file per
table under a root path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet`` when it
    exists, else ``<root>/<name>``."""
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scans a whole table. Filters and projections applied later are pushed
    into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one warehouse root:
    ``Tables(spark, root).gl_postings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
