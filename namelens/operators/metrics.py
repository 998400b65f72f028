"""Per-file naming metrics and the metrics table.

Six metrics describe a file (keyed by run and basename):

* ``id_avg``        mean length of the *enclosing method* name over all
                    ``method_ids`` records (a method with many declarations
                    weighs more); ``name_field='identifier'`` uses the declared
                    name instead
* ``id_unique``     distinct (method, identifier) pairs
* ``method_avg``    mean callee length over all ``method_map`` records
* ``method_unique`` distinct (caller, callee) pairs
* ``token_avg``     mean token length of the same name field, every record's
                    tokens counted, empty tokens included
* ``token_unique``  distinct tokens (case-sensitive; the empty token counts)

Each metric family is one aggregation with a single distinct aggregate, which
Catalyst plans as a partial aggregation on (key, distinct value) followed by a
final one on the key -- repeated records collapse map-side before any shuffle.
The three per-file aggregates come out hash-partitioned on the same key, so
joining them to the bug records costs a shuffle of the bug side only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.functions.names import name_length, name_tokens

KEY = ("run", "filename")
METRIC_COLUMNS = ("id_avg", "id_unique", "method_avg", "method_unique",
                  "token_avg", "token_unique")
FILE_METRICS_COLUMNS = ("run", "filename", "bug_fixes", "file_size") + METRIC_COLUMNS


def id_avg(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    """Mean code-point length of ``name_field`` over all declaration records."""
    return (method_ids.groupBy(*key)
            .agg(F.avg(name_length(name_field)).alias("id_avg")))


def id_unique(method_ids: DataFrame, key=KEY) -> DataFrame:
    """Number of distinct (method, identifier) pairs."""
    return (method_ids.groupBy(*key)
            .agg(F.count_distinct("method", "identifier").alias("id_unique")))


def id_metrics(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    """``id_avg`` and ``id_unique`` in one aggregation."""
    return (method_ids.groupBy(*key)
            .agg(F.avg(name_length(name_field)).alias("id_avg"),
                 F.count_distinct("method", "identifier").alias("id_unique")))


def method_avg(method_calls: DataFrame, key=KEY) -> DataFrame:
    return (method_calls.groupBy(*key)
            .agg(F.avg(name_length("callee")).alias("method_avg")))


def method_unique(method_calls: DataFrame, key=KEY) -> DataFrame:
    return (method_calls.groupBy(*key)
            .agg(F.count_distinct("method", "callee").alias("method_unique")))


def call_metrics(method_calls: DataFrame, key=KEY) -> DataFrame:
    """``method_avg`` and ``method_unique`` in one aggregation."""
    return (method_calls.groupBy(*key)
            .agg(F.avg(name_length("callee")).alias("method_avg"),
                 F.count_distinct("method", "callee").alias("method_unique")))


def record_tokens(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    """One row per token of ``name_field`` per record, repeats included."""
    return method_ids.select(*key, F.explode(name_tokens(name_field)).alias("token"))


def token_metrics(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    """``token_avg`` and ``token_unique``; files whose names have no token get no row."""
    return (record_tokens(method_ids, name_field, key).groupBy(*key)
            .agg(F.avg(name_length("token")).alias("token_avg"),
                 F.count_distinct("token").alias("token_unique")))


def token_avg(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    return token_metrics(method_ids, name_field, key).select(*key, "token_avg")


def token_unique(method_ids: DataFrame, name_field: str = "method", key=KEY) -> DataFrame:
    return token_metrics(method_ids, name_field, key).select(*key, "token_unique")


def file_metrics(bug_counts: DataFrame, method_ids: DataFrame, method_calls: DataFrame,
                 name_field: str = "method", how: str = "inner", key=KEY) -> DataFrame:
    """Join each bug record to the six metrics of its file.

    ``how='inner'`` keeps only bug records whose file has declarations, calls
    and at least one token; ``how='left'`` keeps every bug record with null
    metrics.  Repeated bug records give repeated rows; the result is never
    deduplicated.  ``name_field`` picks the name that ``id_avg`` and the token
    metrics measure: the enclosing ``method`` or the declared ``identifier``.
    """
    ids = id_metrics(method_ids, name_field, key)
    calls = call_metrics(method_calls, key)
    toks = token_metrics(method_ids, name_field, key)
    bugs = bug_counts.select(*key, "bug_fixes", "file_size")
    out = bugs.join(ids, list(key), how).join(calls, list(key), how).join(toks, list(key), how)
    return out.select(*key, "bug_fixes", "file_size", *METRIC_COLUMNS)


def pool_runs(frames: Mapping[str, DataFrame], column: str = "run") -> DataFrame:
    """One table from the tables of several projects: the bag union by column
    name, each row tagged with its project's name in ``column`` (replacing a
    column of that name).  Statistics over the result pool all projects."""
    tagged = [df.withColumn(column, F.lit(name)) for name, df in frames.items()]
    if not tagged:
        raise ValueError("pool_runs needs at least one table")
    first = tagged[0].columns
    pooled = reduce(lambda a, b: a.unionByName(b), tagged)
    return pooled.select(column, *[c for c in first if c != column])


def simple_avg_len(identifiers: DataFrame, key=KEY) -> DataFrame:
    """Mean code-point length of the second field of ``all_ids`` lines."""
    return identifiers.groupBy(*key).agg(F.avg(name_length("name")).alias("avg_len"))


def simple_unique(identifiers: DataFrame, key=KEY) -> DataFrame:
    """Number of distinct whole ``all_ids`` lines."""
    return identifiers.groupBy(*key).agg(F.count_distinct("line").alias("unique"))


def simple_metrics(bug_counts: DataFrame, identifiers: DataFrame, key=KEY) -> DataFrame:
    """The two-metric table: each bug record with ``avg_len`` and ``unique``."""
    per_file = (identifiers.groupBy(*key)
                .agg(F.avg(name_length("name")).alias("avg_len"),
                     F.count_distinct("line").alias("unique")))
    return (bug_counts.select(*key, "bug_fixes").join(per_file, list(key), "inner")
            .select(*key, "bug_fixes", "avg_len", "unique"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, stating what the queries
# return.  DuckDB has no lookaround, so the tokenizer inserts '_' at every
# camel-case boundary and splits on '_'.

RECORDS_SQL = """
WITH ids AS (
  SELECT run, split_part(line, ':', 1) AS filename, split_part(line, ':', 2) AS method,
         split_part(line, ':', 3) AS identifier
  FROM extract_records
  WHERE output = 'method_ids' AND len(string_split(line, ':')) = 3
), calls AS (
  SELECT run, split_part(line, ':', 1) AS filename, split_part(line, ':', 2) AS method,
         split_part(line, ':', 3) AS callee
  FROM extract_records
  WHERE output = 'method_map' AND len(string_split(line, ':')) = 3
), bugs AS (
  SELECT run, split_part(line, ':', 1) AS filename,
         CAST(split_part(line, ':', 2) AS BIGINT) AS bug_fixes,
         CAST(split_part(line, ':', 3) AS BIGINT) AS file_size
  FROM fix_count_records
  WHERE NOT regexp_matches(line, 'Already up-to-date.')
    AND len(string_split(line, ':')) = 3
    AND regexp_full_match(split_part(line, ':', 2), '[0-9]+')
    AND regexp_full_match(split_part(line, ':', 3), '[0-9]+')
)"""


def tokens_sql(expr: str) -> str:
    """DuckDB expression for the token list of the name ``expr``."""
    s = f"rtrim({expr}, '_')"
    for pattern in ("([a-z])([A-Z])", "([A-Z0-9])([A-Z][a-z])", "([a-zA-Z])([0-9])",
                    "([0-9])([a-z])"):
        s = f"regexp_replace({s}, '{pattern}', '\\1_\\2', 'g')"
    return f"(CASE WHEN rtrim({expr}, '_') = '' THEN []::VARCHAR[] ELSE string_split({s}, '_') END)"


def _metrics_sql(name_field: str, join: str) -> str:
    return RECORDS_SQL + f""",
idm AS (
  SELECT run, filename, avg(length({name_field})) AS id_avg,
         count(DISTINCT (method, identifier)) AS id_unique
  FROM ids GROUP BY run, filename
), callm AS (
  SELECT run, filename, avg(length(callee)) AS method_avg,
         count(DISTINCT (method, callee)) AS method_unique
  FROM calls GROUP BY run, filename
), toks AS (
  SELECT run, filename, unnest({tokens_sql(name_field)}) AS token FROM ids
), tokm AS (
  SELECT run, filename, avg(length(token)) AS token_avg, count(DISTINCT token) AS token_unique
  FROM toks GROUP BY run, filename
)
SELECT b.run, b.filename, b.bug_fixes, b.file_size, i.id_avg, i.id_unique,
       c.method_avg, c.method_unique, t.token_avg, t.token_unique
FROM bugs b
{join} JOIN idm i ON b.run = i.run AND b.filename = i.filename
{join} JOIN callm c ON b.run = c.run AND b.filename = c.filename
{join} JOIN tokm t ON b.run = t.run AND b.filename = t.filename
"""


FILE_METRICS_SQL = _metrics_sql("method", "")
FILE_METRICS_LEFT_SQL = _metrics_sql("method", "LEFT")
FILE_METRICS_BY_IDENTIFIER_SQL = _metrics_sql("identifier", "")

ID_AVG_SQL = RECORDS_SQL + """
SELECT run, filename, avg(length(method)) AS id_avg FROM ids GROUP BY run, filename"""

ID_UNIQUE_SQL = RECORDS_SQL + """
SELECT run, filename, count(DISTINCT (method, identifier)) AS id_unique
FROM ids GROUP BY run, filename"""

METHOD_AVG_SQL = RECORDS_SQL + """
SELECT run, filename, avg(length(callee)) AS method_avg FROM calls GROUP BY run, filename"""

METHOD_UNIQUE_SQL = RECORDS_SQL + """
SELECT run, filename, count(DISTINCT (method, callee)) AS method_unique
FROM calls GROUP BY run, filename"""

TOKEN_AVG_SQL = RECORDS_SQL + f""",
toks AS (SELECT run, filename, unnest({tokens_sql('method')}) AS token FROM ids)
SELECT run, filename, avg(length(token)) AS token_avg FROM toks GROUP BY run, filename"""

TOKEN_UNIQUE_SQL = RECORDS_SQL + f""",
toks AS (SELECT run, filename, unnest({tokens_sql('method')}) AS token FROM ids)
SELECT run, filename, count(DISTINCT token) AS token_unique FROM toks GROUP BY run, filename"""

IDENTIFIER_LINES_SQL = """
WITH idl AS (
  SELECT run, split_part(line, ':', 1) AS filename, split_part(line, ':', 2) AS name, line
  FROM extract_records
  WHERE output = 'all_ids' AND len(string_split(line, ':')) >= 2
)"""

SIMPLE_AVG_LEN_SQL = IDENTIFIER_LINES_SQL + """
SELECT run, filename, avg(length(name)) AS avg_len FROM idl GROUP BY run, filename"""

SIMPLE_UNIQUE_SQL = IDENTIFIER_LINES_SQL + """
SELECT run, filename, count(DISTINCT line) AS "unique" FROM idl GROUP BY run, filename"""

SIMPLE_METRICS_SQL = IDENTIFIER_LINES_SQL + """,
bugs AS (
  SELECT run, split_part(line, ':', 1) AS filename,
         CAST(split_part(line, ':', 2) AS BIGINT) AS bug_fixes
  FROM fix_count_records
  WHERE len(string_split(line, ':')) = 3
    AND regexp_full_match(split_part(line, ':', 2), '[0-9]+')
), per_file AS (
  SELECT run, filename, avg(length(name)) AS avg_len, count(DISTINCT line) AS "unique"
  FROM idl GROUP BY run, filename
)
SELECT b.run, b.filename, b.bug_fixes, p.avg_len, p."unique"
FROM bugs b JOIN per_file p ON b.run = p.run AND b.filename = p.filename"""

NAME_TOKENS_SQL = f"""
WITH three AS (
  SELECT line FROM extract_records
  WHERE output IN ('method_ids', 'method_map') AND len(string_split(line, ':')) = 3
), names AS (
  SELECT DISTINCT split_part(line, ':', 2) AS name FROM three
  UNION
  SELECT DISTINCT split_part(line, ':', 3) AS name FROM three
)
SELECT name, {tokens_sql('name')} AS tokens FROM names"""
