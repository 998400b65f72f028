"""Unquoting of paths that git prints in its C-style quoted form.

git quotes a path that holds non-ASCII bytes, control characters, a double
quote or a backslash: the path is wrapped in double quotes, each such byte is
written as a three-digit octal escape and a few characters get a letter escape
(``\\t``, ``\\n``, ``\\"``, ``\\\\``).  ``"src/\\303\\206rende.java"`` is
``src/Ærende.java``.

The decoding is built from Spark SQL expressions only: the quoted body is cut
into escapes and literal runs, each piece is turned into URL percent-encoding
(an octal escape becomes one ``%XX`` byte), and ``try_url_decode`` rebuilds the
UTF-8 string.  Unquoted paths pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# git's letter escapes and the characters they stand for.
LETTER_ESCAPES = {
    "a": "\x07", "b": "\x08", "t": "\t", "n": "\n", "v": "\x0b", "f": "\x0c",
    "r": "\r", '"': '"', "\\": "\\",
}

_PIECES = r"(?s)\\[0-7]{3}|\\.|[^\\]+"


def _piece_to_percent(piece: Column) -> Column:
    escaped_char = F.substring(piece, 2, 1)
    letter = F.lit(None).cast("string")
    for key, value in LETTER_ESCAPES.items():
        letter = F.when(escaped_char == key, F.lit(value)).otherwise(letter)
    return (
        F.when(piece.rlike(r"^\\[0-7]{3}$"),
               F.concat(F.lit("%"), F.lpad(F.conv(F.substring(piece, 2, 3), 8, 16), 2, "0")))
        .when(piece.startswith("\\"), F.url_encode(F.coalesce(letter, escaped_char)))
        .otherwise(F.url_encode(piece))
    )


def is_quoted(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)


def unquote_path(path: Column | str) -> Column:
    """The path as git would print it unquoted; unquoted input is returned as is."""
    c = F.col(path) if isinstance(path, str) else path
    body = F.substring(c, F.lit(2), F.length(c) - 2)
    pieces = F.regexp_extract_all(body, F.lit(_PIECES), 0)
    encoded = F.array_join(F.transform(pieces, _piece_to_percent), "")
    decoded = F.try_url_decode(encoded)
    return F.when(is_quoted(c), F.coalesce(decoded, c)).otherwise(c)
