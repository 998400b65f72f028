"""Edge cases of records, statistics, sinks and streams, on small made-up rows."""

import math

from pyspark.sql import functions as F

from namelens.operators import history, stats
from namelens.plans import history_jobs, records_jobs
from namelens.sources import records, sinks
from namelens.sources.keyed_table import CurrentRecords
from namelens.streaming import file_metrics, fix_counts, fix_windows

from conftest import bag

TABLES = ("source_snapshots", "commits", "commit_changes", "extract_records", "fix_count_records")


def test_streams_read_tables_stored_as_part_files(spark, sf0001, scratch):
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    counts = history_jobs.fix_counts_per_file(spark, scratch)
    streamed = fix_counts.fix_counts_stream(spark, scratch)
    assert bag(streamed.collect()) == bag(counts.select(*streamed.columns).collect())
    assert bag(file_metrics.file_metrics_stream(spark, scratch).collect()) == bag(
        records_jobs.metrics_table(spark, sf0001).collect())
    assert bag(fix_windows.fix_ratio_stream_windows(spark, scratch).collect()) == bag(
        fix_windows.fix_ratio_stream_windows(spark, sf0001).collect())


def test_a_carriage_return_is_no_digit(spark):
    lines = spark.createDataFrame([("r", "B.java:3:12\r"), ("r", "B.java:3:12")], "run string, line string")
    assert records.bug_count_records(lines).count() == 1


def test_csv_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" A.java",), ("B.java ",)], "name string")
    sinks.write_csv(df, f"{scratch}/csv")
    assert bag(sinks.read_csv(spark, f"{scratch}/csv", df.schema).collect()) == bag(df.collect())


def test_perfect_correlation_of_two_rows_is_certain(spark):
    df = spark.createDataFrame([(1.0, 2), (math.nan, 2), (0.5, 2)], "r double, n long")
    got = df.where("not isnan(r)").select(stats.p_value_expr(F.col("r"), F.col("n"))).collect()
    assert [r[0] for r in got] == [0.0, None]


def test_published_run_names_stay_text(spark, scratch):
    CurrentRecords(spark, scratch).publish(spark.createDataFrame([("007", "A.java:1:2")], "run string, line string"))
    assert CurrentRecords(spark, scratch).current().first()["run"] == "007"


def test_metrics_are_written_by_default(spark, sf0001):
    from namelens.session import checkpoint_dir
    expected = records_jobs.file_metrics(spark, sf0001)
    written = spark.read.option("header", True).csv(f"{checkpoint_dir(spark)}/namelens-file-metrics-*")
    assert written.columns == expected.columns and written.count() >= expected.count()
