"""Running totals over whole tables, computed slice by slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved


def running_total(df: DataFrame, groups: list[str], order: list[str], weight: Column, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``weight`` over the rows of the
    same group up to and including this one, in the given order.

    Rows are dealt out by range, so a group of any size spreads over many tasks;
    each slice sums its own rows and then adds what earlier slices hold. The
    dealt rows are saved first: a slice that is computed again must not change.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = saved(df.withColumn("_weight", weight).repartitionByRange(slices, *groups, *order)
                  .withColumn("_slice", F.spark_partition_id()))
    keys = [*groups, "_slice"]
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*keys).agg(F.sum("_weight").alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(before, keys).withColumn(name, F.col("_before") + F.sum("_weight").over(within))
            .drop("_weight", "_slice", "_before"))
