"""A left equi-join that stays balanced when one key holds a large share of
the right side.

Adaptive execution splits a skewed partition of either side of an inner join,
but of a left outer join only on the left. So the rows with a match come from an
inner join, and those without one from an anti join with the distinct keys. The
plan is the same for every size, and no row is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """``left LEFT JOIN right ON left_keys = right_keys`` (SQL equality, so
    NULL keys never match). Column names of the two sides must differ."""
    cond = [F.col(a) == F.col(b) for a, b in zip(left_keys, right_keys)]
    alone = left.join(right.select(*right_keys).distinct(), cond, "left_anti")
    return left.join(right, cond).unionByName(alone, allowMissingColumns=True)
