"""Per-file fix counts kept current from commit and change streams.

Fix commits and Java change rows meet in a stream-stream inner join on
(repo, commit_id) whose state keeps both sides, so a commit counts once its
commit row and a change row have both arrived, in either order and however
late.  The (repo, path, commit_id) pairs are then deduplicated in the stream's
own state (RocksDB, on disk), so each micro-batch holds only pairs never seen
before.  Each batch adds a row for every file that it touches, the number of its new
fix commits, to a table of changes; a replayed batch adds nothing.  A file's count is
the sum of its changes, so the work of a batch depends on the batch alone, however
long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namelens.functions.fixes import is_fix
from namelens.functions.gitpath import unquote_path
from namelens.operators.history import java_files
from namelens.session import work_dir
from namelens.sources import tables
from namelens.sources.keyed_table import BatchStore
from namelens.streaming.common import run_available, table_stream

KEY = ["repo", "path"]
CHANGES = T.StructType([T.StructField("repo", T.StringType()), T.StructField("path", T.StringType()),
                        T.StructField("new_fixes", T.LongType())])


def fix_pairs_stream(commits: DataFrame, changes: DataFrame, files: DataFrame) -> DataFrame:
    """Streaming (repo, path, commit_id) of fix commits changing a Java file."""
    fixes = commits.where(is_fix("message")).select("repo", "commit_id")
    java_changes = (changes.select("repo", "commit_id", unquote_path("path").alias("path"))
                    .join(files.select(*KEY), KEY, "left_semi"))
    return java_changes.join(fixes, ["repo", "commit_id"], "inner").select("repo", "path", "commit_id")


def fix_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                      commits_source: str | None = None, changes_source: str | None = None) -> DataFrame:
    """Run the stream over everything available and return (repo, path, fix_count)
    for every Java file of the snapshot."""
    base = root or work_dir(spark, "fix-counts-stream")
    files = java_files(tables.source_snapshots(spark, tables_dir)).select(*KEY)
    commits = table_stream(spark, tables_dir, "commits", tables.COMMITS, commits_source)
    changes = table_stream(spark, tables_dir, "commit_changes", tables.COMMIT_CHANGES, changes_source)
    store = BatchStore(spark, f"{base}/changes")

    def absorb(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.groupBy(*KEY).agg(F.count("*").alias("new_fixes")), f"batch-{batch_id}")

    new_pairs = fix_pairs_stream(commits, changes, files).dropDuplicates(["repo", "path", "commit_id"])
    run_available(spark, new_pairs.writeStream.outputMode("append").foreachBatch(absorb), f"{base}/checkpoint")
    counts = store.read(CHANGES).groupBy(*KEY).agg(F.sum("new_fixes").alias("fix_count"))
    return (files.join(counts, KEY, "left")
            .select(*KEY, F.coalesce("fix_count", F.lit(0)).cast("long").alias("fix_count")))
