"""Writers: colon records, comma-separated tables and single-file delivery.

All writers run on the executors, one file per partition; nothing is collected
to the driver.  Like Spark's own writers they refuse an existing path unless
the caller asks for ``mode='append'`` or ``mode='overwrite'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def colon_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One text line per row: the columns joined with ':' (no escaping)."""
    return df.select(F.concat_ws(":", *[F.col(c).cast("string") for c in columns]).alias("value"))


def write_colon_records(df: DataFrame, columns: Sequence[str], path: str,
                        mode: str = "errorifexists") -> None:
    """Write colon records as text; ``mode='append'`` adds to earlier output."""
    colon_lines(df, columns).write.mode(mode).text(path)


# Nulls are written as \N so that they stay apart from empty strings, which
# are written as "".
NULL_MARK = "\\N"


def _strings(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def escape_breaks(text: Column) -> Column:
    """Write line breaks as \\n and \\r, and a backslash as two."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def restore_breaks(text: Column) -> Column:
    """Undo :func:`escape_breaks`."""
    pieces = F.transform(F.split(text, r"\\\\", -1), lambda piece: F.replace(
        F.replace(piece, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(pieces, "\\")


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Comma-separated text, a header line in every file when ``header``.

    Every row is one line, whatever its strings hold (see ``escape_breaks``), so readers can
    split large files.
    """
    (_strings(df, escape_breaks).write.mode(mode).option("header", header).option("escape", '"')
     .option("nullValue", NULL_MARK).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read text of ``write_csv`` back with explicit column types."""
    rows = (spark.read.schema(schema).option("header", header).option("escape", '"')
            .option("nullValue", NULL_MARK).option("mode", "FAILFAST").csv(path))
    return _strings(rows, restore_breaks)


def write_single_file(df: DataFrame, path: str, header: bool = True,
                      mode: str = "errorifexists") -> None:
    """Deliver a small result as one CSV file (all rows, one writer task).

    Only for results whose size is known to be small, such as a report; large
    tables should keep one file per partition.
    """
    write_csv(df.repartition(1), path, header=header, mode=mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save an intermediate table as Parquet."""
    df.write.mode(mode).parquet(path)


def quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows (with their reason) to the folder ``path``, so they can
    be inspected instead of silently dropped."""
    rejects.write.mode("append").parquet(path)
