"""From source snapshots and commit history to the metrics table, in one job.

The steps of the record-based flow are composed lazily instead of meeting on
disk: the history side counts fix commits per Java file (the fix counter's
records), the extraction side produces declarations and calls per enclosing
method (the extractor's records), and the metrics join brings them together.
``run`` is the repository.

``key='filename'`` pools same-named files of a repository, as the record
files (which name files by basename) force; ``key='path'`` keeps every file
apart, which large corpora with many ``Utils.java`` need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.operators import extraction as X
from namelens.operators import forecast
from namelens.operators import history as H
from namelens.operators import metrics as M
from namelens.sources import tables


def repository_metrics_frames(snapshots: DataFrame, commits: DataFrame, changes: DataFrame,
                              key: str = "filename", how: str = "inner") -> DataFrame:
    """Metrics of every Java file from its text and its repository's history."""
    files = H.java_files(snapshots)
    counts = H.fix_counts_per_file(snapshots, commits, changes)
    pruned = X.pruned_nodes(files)
    ids = X.scope_declarations(pruned)
    calls = X.scope_calls(pruned)
    k = ("run", key)
    bugs = counts.select(F.col("repo").alias("run"), "path", "filename",
                         F.col("fix_count").alias("bug_fixes"),
                         F.col("size_bytes").alias("file_size"))
    out = M.file_metrics(bugs, ids.withColumnRenamed("repo", "run"),
                         calls.withColumnRenamed("repo", "run"), how=how, key=k)
    if key == "path":
        out = out.withColumn("filename", F.substring_index("path", "/", -1))
    return out.select("run", "filename", *([] if key == "filename" else ["path"]),
                      "bug_fixes", "file_size", *M.METRIC_COLUMNS)


def repository_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Java file: fix commits, size and the six naming metrics, computed
    from the snapshots and history alone."""
    return repository_metrics_frames(tables.source_snapshots(spark, tables_dir),
                                     tables.commits(spark, tables_dir),
                                     tables.commit_changes(spark, tables_dir))


def repository_metrics_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``repository_metrics`` keyed by full path: every Java file keeps its own
    naming metrics, however many files of its repository share its basename."""
    return repository_metrics_frames(tables.source_snapshots(spark, tables_dir),
                                     tables.commits(spark, tables_dir),
                                     tables.commit_changes(spark, tables_dir), key="path")


def fix_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Java file: fixes in 2022 and 2023, the number forecast for the two years after
    them from past fixes, size and names, and the number that came."""
    history = [tables.source_snapshots(spark, tables_dir), tables.commits(spark, tables_dir),
               tables.commit_changes(spark, tables_dir)]
    metrics = repository_metrics_frames(*history, key="path").withColumnRenamed("run", "repo")
    return forecast.fix_forecast(metrics, H.fix_commit_paths(*history))
