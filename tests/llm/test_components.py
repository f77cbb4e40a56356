import time

from pyspark.sql import functions as F

from ledgerline.llm.components import saved


def test_saved_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        names = {files.apply(i).getName() for i in range(files.size())}
        return {n for n in names if n.startswith("shuffle_")}
    before = shuffles()
    rows = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    left = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < left:
        time.sleep(0.2)
    assert not shuffles() - before
    assert rows.count() == 7
