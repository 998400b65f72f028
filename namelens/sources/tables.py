"""Readers for the five raw tables, each with an explicit schema.

The tables are Parquet files named after the table inside one folder; the
folder is always an argument.  Reading with a fixed schema keeps column types
stable and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_SNAPSHOTS = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("parent_ids", T.ArrayType(T.StringType())),
    T.StructField("authored_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

COMMIT_CHANGES = T.StructType([
    T.StructField("repo", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
])

EXTRACT_RECORDS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("line", T.StringType()),
])

FIX_COUNT_RECORDS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "source_snapshots": SOURCE_SNAPSHOTS,
    "commits": COMMITS,
    "commit_changes": COMMIT_CHANGES,
    "extract_records": EXTRACT_RECORDS,
    "fix_count_records": FIX_COUNT_RECORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def source_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_snapshots")


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commits")


def commit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commit_changes")


def extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_records")


def fix_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fix_count_records")
