"""Weekly commit and fix-commit counts per repository, from a commit stream.

Repeated commit rows are dropped by key (repo, commit_id) before counting, and
windows are calendar weeks starting Monday 00:00 UTC (epoch day 4).  Without a
lateness bound the deduplication state keeps every key, so a row arriving any
time later still lands in its own window and a repeat never counts twice;
``max_lateness`` bounds that state when the source promises a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.functions.fixes import is_fix
from namelens.session import work_dir
from namelens.sources import tables
from namelens.sources.keyed_table import KeyedTable
from namelens.streaming.common import run_available, table_stream

# Spark's windows are aligned to the epoch, a Thursday; four days later is Monday.
WEEK_START_OFFSET = "4 days"


def weekly_counts(commits: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Streaming (or batch) aggregation: repo, week_start, commits, fix_commits."""
    src = commits
    if max_lateness:
        src = src.withWatermark("committed_at", max_lateness)
    distinct = src.dropDuplicates(["repo", "commit_id"])
    week = F.window("committed_at", "7 days", "7 days", WEEK_START_OFFSET)
    return (distinct.withColumn("is_fix", is_fix("message"))
            .groupBy("repo", week.alias("w"))
            .agg(F.count("*").alias("commits"), F.sum(F.col("is_fix").cast("long")).alias("fix_commits"))
            .select("repo", F.col("w.start").alias("week_start"), "commits", "fix_commits"))


def fix_ratio_stream_windows(spark: SparkSession, tables_dir: str, root: str | None = None,
                             source: str | None = None, max_lateness: str | None = None) -> DataFrame:
    """Run the weekly counts over the commit stream and return the result table."""
    base = root or work_dir(spark, "fix-windows")
    stream = table_stream(spark, tables_dir, "commits", tables.COMMITS, source)
    result = KeyedTable(spark, f"{base}/result", ["repo", "week_start"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        result.replace(batch, f"batch-{batch_id}")

    writer = weekly_counts(stream, max_lateness).writeStream.outputMode("complete").foreachBatch(publish)
    run_available(spark, writer, f"{base}/checkpoint")
    return result.read()
