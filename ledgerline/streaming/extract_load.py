"""Loading extract files as they land, each file exactly once.

Each micro-batch holds whole files (one Parquet file of lines per extract
file). Keyed tables remember for every value which file supplied it, so a late file
changes only what no later one has set: the result is the same whatever order files
arrive in, and a batch reads and writes only the slices that its keys fall into. Loan
rows that a table lacks are appended. Posting files together replace the posting
table, which is written as one slice per file. Applying a batch again after a
restart changes nothing.
A currency file with a code that is not a number fails as a whole and changes
no table. Rejected lines go to ``quarantine``; per-file counts to ``file_loads``; one
run is logged per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleanse import checked, typed
from ledgerline.operators.reconcile import upsert_in_any_order, with_sources
from ledgerline.plans import stored
from ledgerline.plans.loads import bad_currency_codes
from ledgerline.plans.warehouse import RunLog, Warehouse, new_id, now
from ledgerline.schemas import ALL_TARGETS, LOAN_TARGETS
from ledgerline.sources.extracts import file_facts, records

FILE_LOADS = "file_loads"
QUARANTINE = "quarantine"


def apply_rows(wh: Warehouse, target: str, rows: DataFrame) -> None:
    """Brings the accepted rows of a batch's files into a keyed or loan table."""
    spec = ALL_TARGETS[target]
    nothing = wh.spark.createDataFrame([], spec.schema)
    if target in LOAN_TARGETS:
        stored.add_missing(wh, spec, rows, nothing, 0)
    else:
        stored.merge(wh, spec, rows, with_sources(nothing, spec), 0, upsert_in_any_order)


def apply_files(wh: Warehouse, batch: DataFrame) -> None:
    """Applies the files of one micro-batch."""
    recs = wh.stage(records(batch), "batch-records")
    # From the raw lines, so that a file with nothing but a header counts too.
    files = {r.file_name: r.target for r in file_facts(batch).select("file_name", "target").collect()}
    sizes = {r.file_name: r.n for r in batch.where(F.col("line_no") != 1).groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    log = RunLog(wh)
    start = now()
    for target in sorted({t for t in files.values() if t is not None}):
        spec = ALL_TARGETS[target]
        failed: set[str] = set()
        if target in LOAN_TARGETS:
            acc = typed(recs, target).withColumn("_ok", F.lit(True))
            rejected = acc.limit(0)
        else:
            c = checked(recs, target)
            if target == "md_currency_d":
                failed = {r.file_name for r in bad_currency_codes(c).select("file_name").distinct().collect()}
                c = c.where(~F.col("file_name").isin(*failed)) if failed else c
            acc = c.where(F.col("reason").isNull())
            rejected = c.where(F.col("reason").isNotNull())
        file_slices = [(f,) for f, t in files.items() if t == target]
        if spec.keys is None and target not in LOAN_TARGETS:
            # Posting files together replace the posting table, so the table
            # is their per-file slices: a file's rows are written once, and
            # nothing else is rewritten.
            acc = wh.stage(acc.select(*spec.columns, "file_name"), f"accepted-{target}")
            wh.replace_slices(acc, spec.name, ["file_name"], file_slices)
        else:
            keep = [*spec.columns, *[f"_s_{x}" for x in spec.columns], "file_name"]
            acc = wh.stage(acc.select(*keep), f"accepted-{target}")
            apply_rows(wh, target, acc)
        if target not in LOAN_TARGETS:
            q = rejected.select("line_no", F.lit(target).alias("target"), "reason", "line_text", "file_name")
            wh.replace_slices(q, QUARANTINE, ["file_name"], [(f,) for f, t in files.items() if t == target])
        counts = {r.file_name: r.n for r in acc.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        stats = [(f, target, sizes.get(f, 0), counts.get(f, 0), sizes.get(f, 0) - counts.get(f, 0))
                 for f, t in files.items() if t == target]
        df = wh.spark.createDataFrame(stats, "file_name string, target string, data_lines bigint, "
                                             "accepted bigint, rejected bigint")
        wh.replace_slices(df.select("target", "data_lines", "accepted", "rejected", "file_name"),
                          FILE_LOADS, ["file_name"], [(s[0],) for s in stats])
        for s in stats:
            run = new_id()
            log.event(run, spec.name, "In Progress", f"load {s[0]}", start, None)
            if s[0] in failed:
                log.event(run, spec.name, "Failed", f"{s[0]}: currency codes are not numeric", start, now())
                continue
            log.event(run, spec.name, "Success", f"loaded {s[0]}: {s[3]} accepted, {s[4]} rejected", start, now())
    log.flush()
    wh.drop_staged()
    wh.drop_replaced()


def seed_tables(wh: Warehouse, current: dict[str, DataFrame]) -> None:
    """Stores the tables as they were before any file is applied; posting files
    replace theirs, so it isn't needed."""
    for target, df in current.items():
        spec = ALL_TARGETS[target]
        if wh.exists(spec.name) or (spec.keys is None and target not in LOAN_TARGETS):
            continue
        rows = df.select(*spec.columns) if target in LOAN_TARGETS else with_sources(df, spec)
        stored.store(wh, spec, rows, df.count())


def start_extract_stream(spark: SparkSession, lines: DataFrame, wh: Warehouse, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Starts loading the files of ``lines`` (a streaming DataFrame of
    extract lines, whole files per micro-batch)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_files(wh, batch)

    w = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def file_loads(wh: Warehouse) -> DataFrame:
    return wh.read(FILE_LOADS).select("file_name", "target", "data_lines", "accepted", "rejected")
