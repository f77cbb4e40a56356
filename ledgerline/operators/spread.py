"""Dealing rows out to tasks, so that a task holds a bounded number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: With this many rows of the marts, sorts and sums of a task take a few hundred MB.
TASK_ROWS = 250_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, in more partitions the more ``rows`` it has, about.
    ``spark.sql.shuffle.partitions`` is the least number.

    With a number Spark keeps all partitions. It would merge them by their compressed
    size, which for rows as alike as an account's days says little about memory."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // TASK_ROWS)), *keys)
