"""Shared helpers of the corpus operators: saved intermediate tables and text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.session import discard, stored as saved


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder; a table may be one file or a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def plain_text(column: str = "text"):
    """The text as a string, a null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
