"""Bug-fix commit patterns as column predicates.

A commit is a fix when some line of its message (lines split at LF only)
matches, ignoring ASCII case, one of the three default patterns:

* ``start_fix`` -- the line starts with ``fix``
* ``space_fix`` -- a whitespace character (space, tab, CR, VT, FF) then ``fix``
* ``bug``       -- ``bug`` anywhere

So 'debug' and 'Add fixture' are fixes; 'hotfix', 'prefix' and '(fix) x' are
not.  The patterns are Java regular expressions evaluated by ``rlike``; the
flags ``(?imd)`` give ASCII case folding, ``^`` at every line start and LF as
the only line terminator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three default fix rules, named, as Java regular expressions.
DEFAULT_RULES = {
    "start_fix": "^fix",
    "space_fix": "[ \\t\\r\\x0B\\f]fix",
    "bug": "bug",
}

_FLAGS = "(?imd)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_rule(message: Column | str, rule: str) -> Column:
    """Whether some message line matches the named default rule."""
    return F.coalesce(_col(message).rlike(_FLAGS + DEFAULT_RULES[rule]), F.lit(False))


def is_fix(message: Column | str) -> Column:
    """Whether the message marks a bug fix under the default rules."""
    pattern = _FLAGS + "(?:" + "|".join(DEFAULT_RULES.values()) + ")"
    return F.coalesce(_col(message).rlike(pattern), F.lit(False))


def is_fix_with(message: Column | str, extra_patterns: Sequence[str] = ()) -> Column:
    """Default rules plus caller patterns (Java regex, ASCII case ignored).

    Extra patterns are tested on each LF-separated line separately, so no match
    spans two lines; the defaults are always kept.
    """
    result = is_fix(message)
    if extra_patterns:
        lines = F.split(F.coalesce(_col(message), F.lit("")), "\n", -1)
        for pattern in extra_patterns:
            result = result | F.exists(lines, _line_matcher("(?i)" + pattern))
    return result


def _line_matcher(pattern: str):
    def matches(line: Column) -> Column:
        return line.rlike(pattern)
    return matches
