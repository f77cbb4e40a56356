"""Raw extract files on a file system, read into the extract-lines shape,
and CSV export of result tables.

``read_extract_files`` reads every file of a folder as (file_name, line_no,
line bytes): the text source splits on LF only and keeps each line's bytes
undecoded, so a trailing CR and Windows-1251 bytes survive; the charset is
then decided per file by the extract reader. The line reader drops a UTF-8
byte-order mark at the start of a file, so the text is unchanged but the
mark itself is not seen. Line numbers are computed
without gathering a file into one task: rows are counted per file split,
the counts become per-file offsets (a small table: one row per split), and
each row adds its position within its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of every file under
    ``path``; line 1 of each file is its header."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").cast("binary").alias("line")))
    per_split = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "block", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file_name", "block").orderBy("pos")
    numbered = raw.join(offsets, ["file_name", "block"], "inner")
    return numbered.select("file_name", (F.col("offset") + F.row_number().over(within)).cast("int").alias("line_no"),
                           "line")


def format_field(c: F.Column, dtype: T.DataType) -> F.Column:
    """Plain text of a value: ISO dates, decimals in plain notation with
    their full scale, NULL as an empty field."""
    if isinstance(dtype, T.DateType):
        s = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.DecimalType):
        # A cast may write zero as 0E-8, depending on the session.
        s = F.replace(F.format_number(c, dtype.scale), F.lit(","), F.lit(""))
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit(""))


def csv_lines(df: DataFrame, sep: str = ";") -> DataFrame:
    """(line, _o): a header line (``_o`` 0) and one unquoted line per row."""
    header = df.sparkSession.createDataFrame([(sep.join(df.columns), 0)], "line string, _o int")
    body = df.select(F.concat_ws(sep, *[format_field(F.col(f.name), f.dataType) for f in df.schema.fields])
                     .alias("line"), F.lit(1).alias("_o"))
    return header.unionByName(body)


def export_csv(df: DataFrame, path: str, sep: str = ";", single_file: bool = True) -> bool:
    """Writes ``df`` as UTF-8 text with a header line, LF line ends and no
    quoting, replacing an older export. Returns False and writes nothing
    when ``df`` is empty. ``single_file`` puts the header on top of one
    file, for report-sized output only."""
    if df.isEmpty():
        return False
    lines = csv_lines(df, sep)
    if single_file:
        lines = lines.coalesce(1).sortWithinPartitions("_o")
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)
    return True
