"""Validation of the extractor and fix-counter text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.sources.records import DECIMAL


def records_quality_report(extract: DataFrame, fix_counts: DataFrame) -> DataFrame:
    """Per (run, output): lines, blank, malformed, fused and repeated lines.

    Expected layouts: ``all_ids`` two fields, ``method_ids`` and ``method_map``
    three, ``bugs`` (the fix counter) three with two decimal integers, so its
    noise line counts as malformed.  ``fused`` counts ``all_ids`` lines of more
    than two fields; ``repeated`` is lines minus distinct lines.
    """
    lines = (extract.select("run", "output", "line")
             .unionByName(fix_counts.select("run", F.lit("bugs").alias("output"), "line")))
    parts = F.split("line", ":", -1)
    n = F.size(parts)
    well_formed = (
        F.when(F.col("output") == "all_ids", n == 2)
        .when(F.col("output").isin("method_ids", "method_map"), n == 3)
        .when(F.col("output") == "bugs",
              (n == 3) & F.get(parts, 1).rlike(DECIMAL) & F.get(parts, 2).rlike(DECIMAL))
        .otherwise(F.lit(False)))
    blank = F.col("line") == ""
    flagged = lines.select(
        "run", "output", "line", blank.alias("blank"),
        (~blank & ~well_formed).alias("malformed"),
        ((F.col("output") == "all_ids") & (n > 2)).alias("fused"))
    return flagged.groupBy("run", "output").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("blank").cast("long")).alias("blank"),
        F.sum(F.col("malformed").cast("long")).alias("malformed"),
        F.sum(F.col("fused").cast("long")).alias("fused"),
        (F.count("*") - F.count_distinct("line")).alias("repeated"))


RECORDS_QUALITY_REPORT_SQL = """
WITH l AS (
  SELECT run, output, line FROM extract_records
  UNION ALL SELECT run, 'bugs' AS output, line FROM fix_count_records
), f AS (
  SELECT run, output, line, line = '' AS blank, len(string_split(line, ':')) AS n,
         string_split(line, ':') AS parts FROM l
)
SELECT run, output, count(*) AS lines, sum(blank::BIGINT) AS blank,
       sum((NOT blank AND NOT CASE
             WHEN output = 'all_ids' THEN n = 2
             WHEN output IN ('method_ids', 'method_map') THEN n = 3
             WHEN output = 'bugs' THEN n = 3 AND regexp_full_match(parts[2], '[0-9]+')
                                         AND regexp_full_match(parts[3], '[0-9]+')
             ELSE false END)::BIGINT) AS malformed,
       sum((output = 'all_ids' AND n > 2)::BIGINT) AS fused,
       count(*) - count(DISTINCT line) AS repeated
FROM f GROUP BY run, output"""
