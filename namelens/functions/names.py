"""Column expressions over names: fields of colon records, basenames, tokens.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation.  Lengths count code points (Spark's ``length``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width, ASCII-only camel-case boundaries, ORed with the snake-case
# separator '_':  lower|Upper, Upper|UpperLower, digit|UpperLower,
# letter|digit, digit|lower.
CAMEL_BOUNDARIES = (
    "(?<=[a-z])(?=[A-Z])",
    "(?<=[A-Z])(?=[A-Z][a-z])",
    "(?<=[0-9])(?=[A-Z][a-z])",
    "(?<=[a-zA-Z])(?=[0-9])",
    "(?<=[0-9])(?=[a-z])",
)
TOKEN_SPLIT = "_|" + "|".join(CAMEL_BOUNDARIES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a colon record into all of its fields; there is no escaping."""
    return F.split(_col(line), ":", -1)


def field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a colon record, null when it is missing."""
    return F.get(split_fields(line), index)


def basename(path: Column | str) -> Column:
    """Last '/'-separated component of a path."""
    return F.substring_index(_col(path), "/", -1)


def name_length(name: Column | str) -> Column:
    """Length in code points."""
    return F.length(_col(name))


def strip_trailing_underscores(name: Column | str) -> Column:
    return F.regexp_replace(_col(name), r"_+\z", "")


def name_tokens(name: Column | str) -> Column:
    """Snake-case and camel-case tokens of a name, in order.

    Trailing underscores are dropped first; leading and inner empty pieces are
    kept (``_init`` -> ['', 'init'], ``a__b`` -> ['a', '', 'b']) and a name of
    only underscores has no token.  The tokens joined equal the name without
    its underscores.
    """
    stripped = strip_trailing_underscores(name)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, TOKEN_SPLIT, -1))
