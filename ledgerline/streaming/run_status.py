"""The run status table maintained from a stream of run-log events.

Per run the status needs the least start, the greatest end and the last
event by time; all three are mergeable aggregates, so a stateful streaming
aggregation keeps one row per run with no watermark (late events still
count) and emits the changed runs each micro-batch. A batch appends them to the
table, whose readers take the row of a run that was written last; now and then
the table is rewritten without the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.runlog import duration
from ledgerline.operators.temporal import latest_per_key
from ledgerline.plans.warehouse import Warehouse, new_id

TABLE = "run_status"
MAX_APPENDS = 20
COLUMNS = ["log_id", "table_name", "start_time", "end_time", "status", "message", "duration"]


def run_aggregates(events: DataFrame) -> DataFrame:
    t = F.coalesce(F.col("end_time"), F.col("start_time"))
    return events.groupBy("log_id").agg(
        F.min("table_name").alias("table_name"), F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.max(F.struct(t.isNotNull().alias("has_t"), t.alias("t"), F.col("event_id"), F.col("status"),
                       F.col("message"))).alias("last"))


def status_rows(aggs: DataFrame) -> DataFrame:
    return aggs.select("log_id", "table_name", "start_time", "end_time", F.col("last.status").alias("status"),
                       F.col("last.message").alias("message"),
                       duration(F.col("end_time"), F.col("start_time")).alias("duration"),
                       F.lit(new_id()).alias("written"))


def merge_status(wh: Warehouse, changed: DataFrame) -> None:
    wh.append(status_rows(changed), TABLE)
    if len(wh.version(TABLE).folders) > MAX_APPENDS:
        wh.overwrite(latest(wh), TABLE)
    wh.drop_replaced()


def latest(wh: Warehouse) -> DataFrame:
    return latest_per_key(wh.read(TABLE), ["log_id"], ["written"])


def start_run_status_stream(spark: SparkSession, events: DataFrame, wh: Warehouse, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_status(wh, batch)

    w = (run_aggregates(events).writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_status(wh: Warehouse) -> DataFrame:
    return latest(wh).select(*COLUMNS)
