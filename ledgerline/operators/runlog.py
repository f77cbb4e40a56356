"""Run history from the append-only run-log event table.

Each event has an ``event_id``, the run it belongs to (``log_id``), the
target table, a status, a message and start/end times. Runs open with
'In Progress' (loads) or 'STARTED' (procedures) and end with 'Success',
'Failed', 'No Data', 'COMPLETED' or 'FAILED'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

UNFINISHED = ("In Progress", "STARTED")
SUCCEEDED = ("Success", "COMPLETED")
FAILED = ("Failed", "FAILED")
NO_DATA = ("No Data",)


def duration(end, start) -> F.Column:
    """end - start as a day-to-second interval; NULL unless both are set."""
    return F.when(end.isNotNull() & start.isNotNull(), end - start)


def event_durations(events: DataFrame) -> DataFrame:
    """Every event with its duration; negative durations are kept."""
    return events.select("*", duration(F.col("end_time"), F.col("start_time")).alias("duration"))


def run_history(events: DataFrame) -> DataFrame:
    """One row per run: least start, greatest end, and the status and message
    of the last event by event time (end time, else start time; ties to the
    larger event id). Repeated events change nothing. A single grouped
    aggregate, partially aggregated before the shuffle."""
    t = F.coalesce(F.col("end_time"), F.col("start_time"))
    last = F.max(F.struct(t.isNotNull().alias("has_t"), t.alias("t"), F.col("event_id"),
                          F.col("status"), F.col("message")))
    g = events.groupBy("log_id").agg(
        F.min("table_name").alias("table_name"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        last.alias("last"))
    return g.select("log_id", "table_name", "start_time", "end_time",
                    F.col("last.status").alias("status"), F.col("last.message").alias("message"),
                    duration(F.col("end_time"), F.col("start_time")).alias("duration"))


def run_summary_by_table(history: DataFrame) -> DataFrame:
    """Per table: runs by last status, and the summed run time."""
    s = F.col("status")
    return history.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s.isin(*SUCCEEDED)).alias("succeeded"),
        F.count_if(s.isin(*FAILED)).alias("failed"),
        F.count_if(s.isin(*NO_DATA)).alias("no_data"),
        F.count_if(s.isin(*UNFINISHED)).alias("unfinished"),
        F.sum("duration").alias("total_duration"))
