"""Parsers for the colon-delimited text records of the extractor and fix counter.

``extract_records`` holds the lines of three extractor outputs per run:

* ``all_ids``    -- ``file:name``, one per declared name
* ``method_ids`` -- ``file:method:identifier``, a declaration and its enclosing method
* ``method_map`` -- ``file:method:callee``, a call and its enclosing method

``fix_count_records`` holds ``file:fix_count:size_bytes`` lines, preceded per run
by a noise line from updating the checkout.

Every parser is a per-line projection and filter, so it is a narrow
transformation: no shuffle, and Catalyst pushes the ``output`` filter into the
Parquet scan.  Each parser also has a ``*_rejects`` twin that returns the lines
it refused with a reason, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelens.functions.names import split_fields

# The fix counter's checkout-update noise, as a regular expression: the dot is
# a wildcard and matching is case-sensitive.  The newer wording
# 'Already up to date.' does not match it.
NOISE_PATTERN = "Already up-to-date."

DECIMAL = r"^[0-9]+\z"


def _three_fields(df: DataFrame, output: str, names: tuple[str, str, str]) -> DataFrame:
    parts = split_fields("line")
    return (
        df.where(F.col("output") == output)
        .select("run", "line", parts.alias("_f"))
        .select(
            "run", "line",
            F.size("_f").alias("_n"),
            *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)],
        )
    )


def _valid_three(names: tuple[str, str, str]) -> Column:
    ok = F.col("_n") == 3
    for n in names:
        ok = ok & (F.col(n) != "")
    return ok


def _reason_three(names: tuple[str, str, str]) -> Column:
    empty = F.lit(False)
    for n in names:
        empty = empty | (F.col(n) == "")
    return (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("_n") != 3, F.concat(F.lit("fields="), F.col("_n").cast("string")))
        .when(empty, F.lit("empty field"))
    )


_METHOD_IDS = ("filename", "method", "identifier")
_METHOD_MAP = ("filename", "method", "callee")


def method_id_records(extract: DataFrame) -> DataFrame:
    """``method_ids`` lines as (run, filename, method, identifier); repeats kept."""
    return (_three_fields(extract, "method_ids", _METHOD_IDS)
            .where(_valid_three(_METHOD_IDS))
            .select("run", *_METHOD_IDS))


def method_id_rejects(extract: DataFrame) -> DataFrame:
    """``method_ids`` lines that are not three non-empty fields, with a reason."""
    return (_three_fields(extract, "method_ids", _METHOD_IDS)
            .where(~_valid_three(_METHOD_IDS))
            .select("run", "line", _reason_three(_METHOD_IDS).alias("reason")))


def method_call_records(extract: DataFrame) -> DataFrame:
    """``method_map`` lines as (run, filename, method, callee); repeats kept."""
    return (_three_fields(extract, "method_map", _METHOD_MAP)
            .where(_valid_three(_METHOD_MAP))
            .select("run", *_METHOD_MAP))


def method_call_rejects(extract: DataFrame) -> DataFrame:
    return (_three_fields(extract, "method_map", _METHOD_MAP)
            .where(~_valid_three(_METHOD_MAP))
            .select("run", "line", _reason_three(_METHOD_MAP).alias("reason")))


def record_names(extract: DataFrame) -> DataFrame:
    """(run, name) for the method and third fields of every ``method_ids`` and
    ``method_map`` line of exactly three fields, repeats kept."""
    parts = split_fields("line")
    three = extract.where(F.col("output").isin("method_ids", "method_map")
                          & (F.size(parts) == 3))
    return three.select("run", F.explode(F.array(F.get(parts, 1), F.get(parts, 2))).alias("name"))


def method_id_fields(extract: DataFrame) -> DataFrame:
    """``method_ids`` lines of exactly three fields as (run, filename, method,
    identifier), empty fields kept: the records the metrics count."""
    return (_three_fields(extract, "method_ids", _METHOD_IDS).where(F.col("_n") == 3)
            .select("run", *_METHOD_IDS))


def method_call_fields(extract: DataFrame) -> DataFrame:
    """``method_map`` lines of exactly three fields as (run, filename, method,
    callee), empty fields kept."""
    return (_three_fields(extract, "method_map", _METHOD_MAP).where(F.col("_n") == 3)
            .select("run", *_METHOD_MAP))


def is_noise(line: Column | str, pattern: str = NOISE_PATTERN) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(pattern)


def drop_noise_lines(fix_counts: DataFrame, pattern: str = NOISE_PATTERN) -> DataFrame:
    """Fix-counter lines without a match of the noise pattern, repeats and
    malformed lines kept unchanged."""
    return fix_counts.where(~is_noise("line", pattern)).select("run", "line")


def _bug_parts(fix_counts: DataFrame, pattern: str) -> DataFrame:
    parts = split_fields("line")
    return (
        drop_noise_lines(fix_counts, pattern)
        .select("run", "line", parts.alias("_f"))
        .select(
            "run", "line", F.size("_f").alias("_n"),
            F.get(F.col("_f"), 0).alias("filename"),
            F.get(F.col("_f"), 1).alias("_fixes"),
            F.get(F.col("_f"), 2).alias("_size"),
        )
        .withColumn("bug_fixes", F.when(F.col("_fixes").rlike(DECIMAL),
                                        F.col("_fixes").try_cast("long")))
        .withColumn("file_size", F.when(F.col("_size").rlike(DECIMAL),
                                        F.col("_size").try_cast("long")))
    )


def _bug_valid() -> Column:
    return ((F.col("_n") == 3) & (F.col("filename") != "")
            & F.col("bug_fixes").isNotNull() & F.col("file_size").isNotNull())


def bug_count_records(fix_counts: DataFrame, pattern: str = NOISE_PATTERN) -> DataFrame:
    """Fix-counter lines as (run, filename, bug_fixes, file_size) after the
    noise line is removed; lines that are not three fields with two decimal
    integers are skipped.  Repeated lines give repeated rows."""
    return (_bug_parts(fix_counts, pattern).where(_bug_valid())
            .select("run", "filename", "bug_fixes", "file_size"))


def bug_fields(fix_counts: DataFrame, pattern: str = NOISE_PATTERN) -> DataFrame:
    """Bug lines of exactly three fields whose last two are decimal integers,
    as (run, filename, bug_fixes, file_size), noise removed: the bug records
    the metrics table joins (an empty filename is kept)."""
    ok = (F.col("_n") == 3) & F.col("bug_fixes").isNotNull() & F.col("file_size").isNotNull()
    return (_bug_parts(fix_counts, pattern).where(ok)
            .select("run", "filename", "bug_fixes", "file_size"))


def bug_count_rejects(fix_counts: DataFrame, pattern: str = NOISE_PATTERN) -> DataFrame:
    """Lines that are neither noise nor valid bug records, with a reason."""
    return (
        _bug_parts(fix_counts, pattern).where(~_bug_valid())
        .select(
            "run", "line",
            F.when(F.col("line") == "", F.lit("blank"))
            .when(F.col("_n") != 3, F.concat(F.lit("fields="), F.col("_n").cast("string")))
            .when(F.col("filename") == "", F.lit("empty filename"))
            .otherwise(F.lit("not an integer")).alias("reason"),
        )
    )


def bug_fix_lines(fix_counts: DataFrame) -> DataFrame:
    """Fix-counter lines of three fields whose second is an integer, as
    (run, filename, bug_fixes), the layout the two-metric job reads."""
    parts = split_fields("line")
    return (
        fix_counts.select("run", parts.alias("_f"))
        .where((F.size("_f") == 3) & F.get(F.col("_f"), 1).rlike(DECIMAL))
        .select("run", F.get(F.col("_f"), 0).alias("filename"),
                F.get(F.col("_f"), 1).try_cast("long").alias("bug_fixes"))
        .where(F.col("bug_fixes").isNotNull())
    )


def identifier_lines(extract: DataFrame) -> DataFrame:
    """``all_ids`` lines of two or more fields as (run, filename, name, line).

    Fused enum and annotation records are taken as written, so their name is
    the text up to the second ':'.
    """
    parts = split_fields("line")
    return (
        extract.where(F.col("output") == "all_ids")
        .select("run", "line", parts.alias("_f"))
        .where(F.size("_f") >= 2)
        .select("run", F.get(F.col("_f"), 0).alias("filename"),
                F.get(F.col("_f"), 1).alias("name"), "line")
    )


def distinct_records(extract: DataFrame) -> DataFrame:
    """One row per distinct (run, output, line); exact comparison."""
    return extract.select("run", "output", "line").distinct()


# A fused all_ids line is 'F:name1F:name2F:...' where F is the file part, the
# text up to and including the first '.java'.


def _regex_quote(text: Column) -> Column:
    """Java-regex literal for ``text`` (as Pattern.quote builds it)."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                    F.lit("\\E"))


def repaired_identifier_columns(extract: DataFrame) -> DataFrame:
    """All ``all_ids`` lines with the file part, the name pieces and a verdict."""
    at = F.instr("line", ".java")
    shaped = (at > 0) & (F.substring("line", at + 5, 1) == ":")
    head = F.substring("line", F.lit(1), at + 4)
    rest = F.substring("line", at + 6, 1 << 30)
    # Cut the rest before every further 'F:'.
    pieces = F.split(F.col("_rest"), _regex_quote(F.concat(F.col("_head"), F.lit(":"))), -1)
    return (
        extract.where(F.col("output") == "all_ids")
        .select("run", "line",
                F.when(shaped, head).alias("_head"),
                F.when(shaped, rest).alias("_rest"))
        .withColumn("_pieces", F.when(F.col("_head").isNotNull(), pieces))
        .withColumn(
            "_ok",
            F.col("_head").isNotNull()
            & ~F.exists("_pieces", lambda p: p.contains(":") | p.contains(".")),
        )
    )


def repair_fused_records(extract: DataFrame) -> DataFrame:
    """Split fused ``all_ids`` lines into one (run, filename, pos, name) row per
    declared name; an unfused line gives one row with pos 1."""
    return (
        repaired_identifier_columns(extract).where(F.col("_ok"))
        .select("run", F.col("_head").alias("filename"),
                F.posexplode("_pieces").alias("_p", "name"))
        .select("run", "filename", (F.col("_p") + 1).cast("int").alias("pos"), "name")
    )


def repair_fused_rejects(extract: DataFrame) -> DataFrame:
    """``all_ids`` lines that cannot be split, with a reason."""
    return (
        repaired_identifier_columns(extract).where(~F.col("_ok"))
        .select("run", "line",
                F.when(F.col("line") == "", F.lit("blank"))
                .when(F.col("_head").isNull(), F.lit("no '.java:' file part"))
                .otherwise(F.lit("piece holds ':' or '.'")).alias("reason"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, stating what the
# parsers return.

def _three_field_sql(output: str, names: tuple[str, str, str]) -> str:
    fields = ", ".join(f"split_part(line, ':', {i + 1}) AS {n}" for i, n in enumerate(names))
    non_empty = " AND ".join(f"split_part(line, ':', {i + 1}) <> ''" for i in range(3))
    return (f"SELECT run, {fields} FROM extract_records "
            f"WHERE output = '{output}' AND len(string_split(line, ':')) = 3 AND {non_empty}")


METHOD_ID_RECORDS_SQL = _three_field_sql("method_ids", _METHOD_IDS)
METHOD_CALL_RECORDS_SQL = _three_field_sql("method_map", _METHOD_MAP)

NOISE_FREE_LINES_SQL = f"""
SELECT run, line FROM fix_count_records WHERE NOT regexp_matches(line, '{NOISE_PATTERN}')"""

BUG_COUNT_RECORDS_SQL = f"""
SELECT run, split_part(line, ':', 1) AS filename,
       CAST(split_part(line, ':', 2) AS BIGINT) AS bug_fixes,
       CAST(split_part(line, ':', 3) AS BIGINT) AS file_size
FROM fix_count_records
WHERE NOT regexp_matches(line, '{NOISE_PATTERN}')
  AND len(string_split(line, ':')) = 3 AND split_part(line, ':', 1) <> ''
  AND regexp_full_match(split_part(line, ':', 2), '[0-9]+')
  AND regexp_full_match(split_part(line, ':', 3), '[0-9]+')"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT run, output, line FROM extract_records"

IDENTIFIER_RECORDS_SQL = """
SELECT run, split_part(line, ':', 1) AS filename, split_part(line, ':', 2) AS name, line
FROM extract_records
WHERE output = 'all_ids' AND len(string_split(line, ':')) >= 2"""
