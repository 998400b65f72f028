"""Commit history from the text that git prints, without git itself.

The files hold the output of::

    git -c core.quotePath=false log --name-only --format=%x1e%H%x1f%B%x1f

that is, for each commit a record separator (U+001E), the hash, a unit separator (U+001F), the
message, another one, and the changed paths on lines of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.sources.files import text_lines

RECORD, UNIT = "\x1e", "\x1f"


def commits_from_log(logs: DataFrame) -> DataFrame:
    """One row per commit: repo, commit_id, message and its sorted paths.

    ``logs`` has a row (repo, folder) for each file, or folder of files.  A message is one
    value whatever line breaks it holds, and large files are read by many tasks.
    """
    fields = F.split("line", UNIT, -1)
    paths = F.filter(F.split(F.get("fields", F.lit(2)), "\n", -1), lambda path: path != "")
    return (text_lines(logs.select("repo", "folder"), RECORD).where("line <> ''")
            .select("repo", fields.alias("fields"))
            .select("repo", F.get("fields", F.lit(0)).alias("commit_id"), F.get("fields", F.lit(1)).alias("message"),
                    F.array_sort(paths).alias("paths")))
