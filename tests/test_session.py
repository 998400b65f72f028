"""Stored tables and the files that they leave behind."""

import os

from pyspark.sql import functions as F

from namelens.session import SHUFFLE_CLEANUP, checkpoint_dir, discard, stored


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getName() for f in (blocks.getAllFiles().apply(i) for i in range(blocks.getAllFiles().size()))
                     if f.getName().startswith("shuffle_")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    assert files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert counts.count() == 100


def test_only_stored_tables_are_discarded(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/given")
    given, own = spark.read.parquet(f"{scratch}/given"), stored(spark.range(3), "discarded")
    folder = own.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert os.path.exists(folder) and checkpoint_dir(spark)
    discard(given, own, own)
    assert not os.path.exists(folder)
    assert given.count() == 3
