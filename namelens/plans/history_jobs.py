"""Jobs over source snapshots and commit history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.operators import history as H
from namelens.session import cut_lineage, reused, stored, work_dir
from namelens.sources import sinks, tables
from namelens.sources.files import files_in
from namelens.sources.keyed_table import CurrentRecords, KeyedTable


def _history(spark: SparkSession, tables_dir: str):
    return (tables.source_snapshots(spark, tables_dir), tables.commits(spark, tables_dir),
            tables.commit_changes(spark, tables_dir))


def scan_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java source files (repo, path, filename, file_size, content)."""
    return H.java_files(tables.source_snapshots(spark, tables_dir))


def scan_commit_log(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """One row per distinct commit with its distinct unquoted changed paths;
    change rows of commits missing from the log go to ``quarantine``."""
    commits, changes = tables.commits(spark, tables_dir), tables.commit_changes(spark, tables_dir)
    sinks.quarantine(H.orphan_changes(commits, changes), quarantine or work_dir(spark, "orphan-changes"))
    return H.commit_log(commits, changes)


def filter_fix_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fix commits (repo, commit_id) under the default rules."""
    return H.fix_commits(tables.commits(spark, tables_dir)).select("repo", "commit_id")


# Extra patterns of the example run of the custom fix filter.
CUSTOM_FIX_PATTERNS = ("revert", "crash(es|ed)?")


def filter_fix_commits_custom(spark: SparkSession, tables_dir: str,
                              extra_patterns=CUSTOM_FIX_PATTERNS) -> DataFrame:
    """Fix commits under the default rules plus caller patterns."""
    return H.fix_commits_with(tables.commits(spark, tables_dir), extra_patterns)


def fix_commit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fix_commit_paths(*_history(spark, tables_dir))


def folder_fix_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java files, bytes and distinct fix commits under every folder."""
    return H.folder_fix_totals(*_history(spark, tables_dir))


def files_fixed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of Java files that at least two fix commits changed together."""
    return H.files_fixed_together(cut_lineage(fix_commit_paths(spark, tables_dir)))


def fix_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long bug fixes hold before the same file needs its next one."""
    return H.fix_survival(fix_commit_paths(spark, tables_dir), tables.commits(spark, tables_dir))


def fix_counts_per_file(spark: SparkSession, tables_dir: str,
                        records_root: str | None = None, extra_patterns=()) -> DataFrame:
    """Every Java file with its fix-commit count, 0 when none; ``extra_patterns`` add to
    the default fix keywords.

    The counts are also published under ``records_root``, by default a fresh
    work folder, as the fix counter's 'filename:fix_count:size_bytes' records, one folder per
    repository; the new publication replaces the earlier one as the current
    output (see ``CurrentRecords``).
    """
    counts = stored(H.fix_counts_per_file(*_history(spark, tables_dir), extra_patterns), "fix-counts")
    CurrentRecords(spark, records_root or work_dir(spark, "bug-records")).publish(
        H.bug_count_lines(counts).withColumnRenamed("repo", "run"))
    return counts


def checkout_fix_counts(checkouts: DataFrame, commits: DataFrame, changes: DataFrame,
                        records_path: str | None = None, extra_patterns=()) -> DataFrame:
    """Fix counts and sizes of the Java files that lie in checkout folders.

    ``checkouts`` has a row (repo, folder) for each checkout.  Files are found and measured
    in the folders: empty ones, names that start with ``_`` and folders that start with
    ``.`` count as well.  The 'filename:bug_fixes:file_size' lines go to ``records_path``,
    by default a fresh work folder.
    """
    files = files_in(checkouts.select("repo", "folder")).drop("folder")
    counts = stored(H.checkout_fix_counts(files, commits, changes, extra_patterns), "checkout-fixes")
    sinks.write_colon_records(counts, ["filename", "bug_fixes", "file_size"],
                              records_path or work_dir(counts.sparkSession, "bug-records"))
    return counts


def fixes_on_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fixes_on_missing_files(*_history(spark, tables_dir))


def fix_keyword_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fix_keyword_breakdown(tables.commits(spark, tables_dir))


def top_fix_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_fix_files(H.fix_counts_per_file(*_history(spark, tables_dir)))


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.basename_collisions(tables.source_snapshots(spark, tables_dir))


def monthly_fix_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.monthly_fix_ratio(tables.commits(spark, tables_dir))


def fix_commit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fix_commit_ratio(tables.commits(spark, tables_dir))


def commit_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.commit_log_quality(tables.commits(spark, tables_dir),
                                tables.commit_changes(spark, tables_dir))


# The instant that splits the history into the initial load and the merge.
UPSERT_SPLIT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _combine_counts(current: DataFrame, updates: DataFrame) -> DataFrame:
    joined = updates.alias("u").join(current.alias("c"), ["repo", "path"], "left")
    return joined.select(
        "repo", "path",
        (F.coalesce(F.col("c.fix_count"), F.lit(0)) + F.col("u.fix_count")).alias("fix_count"),
        F.greatest(F.col("c.last_fix_at"), F.col("u.last_fix_at")).alias("last_fix_at"))


def fix_counts_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                      split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """Per-file fix counts kept in a keyed table: the commits before ``split``
    are loaded first, the rest merged in as an upsert.  Both steps are
    idempotent per batch id, so re-running the job changes nothing."""
    snapshots, commits, changes = _history(spark, tables_dir)
    table = KeyedTable(spark, root or work_dir(spark, "fix-counts"), ["repo", "path"])
    files = H.java_files(snapshots).select("repo", "path")
    early = F.col("committed_at") < F.lit(split)
    # The fix-change rows are computed once and split by commit time; a lost
    # cached block is recomputed from the lineage.
    with reused(H.fix_changes(commits, changes)) as fix_rows:
        first_counts = H.fix_counts_per_path(fix_rows.where(early))
        first = (files.join(first_counts, ["repo", "path"], "left")
                 .select("repo", "path",
                         F.coalesce("fix_count", F.lit(0)).cast("long").alias("fix_count"),
                         "last_fix_at"))
        table.load(first, "before-" + split.isoformat())
        second = (H.fix_counts_per_path(fix_rows.where(~early))
                  .join(files, ["repo", "path"], "left_semi"))
        table.merge(second, "from-" + split.isoformat(), _combine_counts)
    return table.read().select("repo", "path", "fix_count", "last_fix_at")
