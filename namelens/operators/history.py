"""Commit history: clean commits and changes, fix commits and per-file fix counts.

History is keyed by (repo, commit_id); a repeated commit row counts once.
Change paths are unquoted from git's C-style form before they are compared,
byte for byte, with the snapshot's paths.  A file's fix count is the number of
distinct fix commits of its repository with a change row for exactly its path,
with no rename following: deleted files and history before a rename are not
seen (``fixes_on_missing_files`` reports that part).

Scale notes.  Fix commits are reduced first (a filter on the commit table),
then joined to the changes on (repo, commit_id) and aggregated per
(repo, path) *before* meeting the file table, so a hot path changed by a third
of all commits collapses in the partial aggregation instead of skewing a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelens.functions.fixes import DEFAULT_RULES, is_fix, is_fix_with, matches_rule
from namelens.functions.gitpath import unquote_path
from namelens.functions.names import basename

COMMIT_KEY = ["repo", "commit_id"]
FILE_KEY = ["repo", "path"]


def java_files(snapshots: DataFrame, suffix: str = ".java") -> DataFrame:
    """Source files whose path ends in ``suffix`` (case-sensitive) and whose
    content is stored: (repo, path, filename, file_size, content)."""
    return (snapshots.where(F.col("path").endswith(suffix) & F.col("content").isNotNull())
            .select("repo", "path", basename("path").alias("filename"),
                    F.col("size_bytes").alias("file_size"), "content"))


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per (repo, commit_id); rows with the same key are copies."""
    return commits.dropDuplicates(COMMIT_KEY)


def unquoted_changes(changes: DataFrame) -> DataFrame:
    """Change rows with git-quoted paths decoded."""
    return changes.withColumn("path", unquote_path("path"))


def distinct_change_paths(changes: DataFrame) -> DataFrame:
    """Distinct (repo, commit_id, path) with unquoted paths; status ignored."""
    return unquoted_changes(changes).select("repo", "commit_id", "path").distinct()


def with_fix_flag(commits: DataFrame) -> DataFrame:
    return commits.withColumn("is_fix", is_fix("message"))


def fix_commits(commits: DataFrame, extra_patterns=()) -> DataFrame:
    """Distinct fix commits (repo, commit_id, committed_at) under the default rules and
    the caller's extra patterns."""
    return (distinct_commits(commits.where(is_fix_with("message", extra_patterns)))
            .select("repo", "commit_id", "committed_at"))


def fix_commits_with(commits: DataFrame, extra_patterns=()) -> DataFrame:
    return fix_commits(commits, extra_patterns).select("repo", "commit_id")


def fix_changes(commits: DataFrame, changes: DataFrame, extra_patterns=()) -> DataFrame:
    """Distinct (repo, path, commit_id, committed_at) of fix commits' change
    rows; changes of commits missing from ``commits`` drop out."""
    fixes = fix_commits(commits, extra_patterns)
    paths = distinct_change_paths(changes)
    return paths.join(fixes, COMMIT_KEY, "inner").select("repo", "path", "commit_id",
                                                         "committed_at")


def fix_commit_paths(snapshots: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Each Java file paired with each distinct fix commit that changed its path."""
    files = java_files(snapshots).select(*FILE_KEY)
    return (fix_changes(commits, changes).join(files, FILE_KEY, "left_semi")
            .select("repo", "path", "commit_id", "committed_at"))


def fix_counts_per_path(fix_change_rows: DataFrame) -> DataFrame:
    """(repo, path, fix_count, last_fix_at) from distinct fix change rows."""
    return (fix_change_rows.groupBy(*FILE_KEY)
            .agg(F.count("*").alias("fix_count"), F.max("committed_at").alias("last_fix_at")))


def fix_counts_per_file(snapshots: DataFrame, commits: DataFrame, changes: DataFrame,
                        extra_patterns=()) -> DataFrame:
    """Every Java file with its number of fix commits, 0 when none; ``extra_patterns``
    add to the default fix keywords."""
    files = java_files(snapshots).select("repo", "path", "filename", "file_size")
    counts = fix_counts_per_path(fix_changes(commits, changes, extra_patterns)).select(*FILE_KEY, "fix_count")
    return (files.join(counts, FILE_KEY, "left")
            .select("repo", "path", "filename",
                    F.coalesce("fix_count", F.lit(0)).cast("long").alias("fix_count"),
                    F.col("file_size").alias("size_bytes")))


def checkout_fix_counts(files: DataFrame, commits: DataFrame, changes: DataFrame,
                        extra_patterns=(), suffix: str = ".java") -> DataFrame:
    """The source files found in checkout folders with their number of fix commits.

    ``files`` has repo, path and file_size, as ``sources.files.files_in`` lists them.
    """
    counts = fix_counts_per_path(fix_changes(commits, changes, extra_patterns)).select(*FILE_KEY, "fix_count")
    return (files.where(F.col("path").endswith(suffix)).join(counts, FILE_KEY, "left")
            .select(*FILE_KEY, basename("path").alias("filename"),
                    F.coalesce("fix_count", F.lit(0)).cast("long").alias("bug_fixes"), "file_size"))


def bug_count_lines(fix_counts: DataFrame) -> DataFrame:
    """The fix counter's record per file: 'filename:fix_count:size_bytes'."""
    return fix_counts.select("repo", F.concat_ws(":", "filename", F.col("fix_count").cast("string"),
                                                 F.col("size_bytes").cast("string")).alias("line"))


def _folders(path: str) -> Column:
    """All folders that hold a path, '' for the checkout root."""
    parts = F.split(path, "/", -1)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                                        lambda depth: F.array_join(F.slice(parts, 1, depth), "/")))


def folder_fix_totals(snapshots: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Files, bytes and distinct fix commits under every folder of every repository.

    Commits are first made distinct per folder, so the root of a large repository is
    aggregated by many tasks.
    """
    folder = ["repo", "folder"]
    totals = (java_files(snapshots).select("repo", F.explode(_folders("path")).alias("folder"), "file_size")
              .groupBy(*folder).agg(F.count("*").alias("files"), F.sum("file_size").alias("size_bytes")))
    fixes = (fix_commit_paths(snapshots, commits, changes)
             .select("repo", F.explode(_folders("path")).alias("folder"), "commit_id", "committed_at")
             .groupBy(*folder, "commit_id").agg(F.max("committed_at").alias("fixed_at"))
             .groupBy(*folder).agg(F.count("*").alias("fix_commits"), F.max("fixed_at").alias("last_fix_at")))
    return totals.join(fixes, folder, "left").select(
        *folder, "files", "size_bytes", F.coalesce("fix_commits", F.lit(0)).cast("long").alias("fix_commits"),
        "last_fix_at")


def files_fixed_together(fix_paths: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of files that at least ``least`` fix commits changed together.

    ``fix_paths`` has distinct (repo, path, commit_id) rows.  Files with fewer fix commits
    leave before the pairs of each commit are built.
    """
    counts = fix_paths.groupBy(*FILE_KEY).agg(F.count("*").alias("fixes")).where(F.col("fixes") >= least)
    rows = fix_paths.select(*COMMIT_KEY, "path").join(counts.select(*FILE_KEY), FILE_KEY, "left_semi")
    side = lambda name: counts.select("repo", F.col("path").alias(f"path_{name}"), F.col("fixes").alias(f"fixes_{name}"))
    pairs = (rows.withColumnRenamed("path", "path_a").join(rows.withColumnRenamed("path", "path_b"), COMMIT_KEY)
             .where("path_a < path_b").groupBy("repo", "path_a", "path_b").agg(F.count("*").alias("together"))
             .where(F.col("together") >= least))
    return (pairs.join(side("a"), ["repo", "path_a"]).join(side("b"), ["repo", "path_b"])
            .withColumn("either", F.expr("fixes_a + fixes_b - together"))
            .select("repo", "path_a", "path_b", "together", "either", (F.col("together") / F.col("either")).alias("share")))


def fix_survival(fix_paths: DataFrame, commits: DataFrame) -> DataFrame:
    """How long fixes hold until the same file needs its next one, as a survival curve.

    Per repo and number of whole days at which a next fix came: at_risk (fixes that lasted at
    least so long), refixed (those followed by another just then) and surviving, the
    Kaplan-Meier estimate.  The last fix of a file is still open at the repository's latest
    commit and counts as at risk up to then.
    """
    latest = commits.groupBy("repo").agg(F.max("committed_at").alias("latest"))
    following = F.lead("committed_at").over(Window.partitionBy(*FILE_KEY).orderBy("committed_at"))
    lengths = (fix_paths.withColumn("following", following).join(latest, "repo")
               .select("repo", F.col("following").isNotNull().alias("ended"),
                       F.expr("(unix_micros(coalesce(following, latest)) - unix_micros(committed_at)) div 86400000000")
                       .alias("days"))
               .groupBy("repo", "days").agg(F.count("*").alias("fixes"), F.count_if("ended").alias("refixed")))
    # One row a day is left of each repository.
    longer = Window.partitionBy("repo").orderBy(F.desc("days"))
    shorter = Window.partitionBy("repo").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("fixes").over(longer)).where("refixed > 0")
            .withColumn("surviving", F.product(1 - F.col("refixed") / F.col("at_risk")).over(shorter))
            .select("repo", "days", "at_risk", "refixed", "surviving"))


def fixes_on_missing_files(snapshots: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Fix commits on '.java' paths that are not in the snapshot of their repo."""
    present = snapshots.select(*FILE_KEY)
    return (fix_changes(commits, changes).where(F.col("path").endswith(".java"))
            .join(present, FILE_KEY, "left_anti")
            .groupBy(*FILE_KEY).agg(F.count("*").alias("fix_count")))


def top_fix_files(fix_counts: DataFrame, k: int = 10) -> DataFrame:
    """Per repo, the ``k`` files with most fix commits (ties by path).

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so a repository with millions of files ships only ``k`` rows per
    map task.
    """
    w = Window.partitionBy("repo").orderBy(F.col("fix_count").desc(), F.col("path").asc())
    return (fix_counts.where(F.col("fix_count") > 0)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("repo", F.col("rank").cast("int"), "path", "fix_count"))


def basename_collisions(snapshots: DataFrame) -> DataFrame:
    """Basenames held by two or more Java files of one repository."""
    return (java_files(snapshots).groupBy("repo", "filename")
            .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("files") >= 2))


def commit_log(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per distinct commit with its sorted, distinct, unquoted changed
    paths (blank paths dropped); change rows of unknown commits drop out."""
    paths = (unquoted_changes(changes).where(F.trim("path") != "")
             .groupBy(*COMMIT_KEY)
             .agg(F.array_sort(F.collect_set("path")).alias("paths")))
    return (distinct_commits(commits).join(paths, COMMIT_KEY, "left")
            .select("repo", "commit_id", "parent_ids", "authored_at", "committed_at", "message",
                    F.coalesce("paths", F.array().cast("array<string>")).alias("paths")))


def orphan_changes(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Change rows whose commit is absent from ``commits`` (quarantine)."""
    return changes.join(commits.select(*COMMIT_KEY), COMMIT_KEY, "left_anti")


def fix_keyword_breakdown(commits: DataFrame) -> DataFrame:
    """Per repo and rule, the number of distinct commits matching it."""
    flagged = distinct_commits(commits).select(
        "repo", *[matches_rule("message", r).alias(r) for r in DEFAULT_RULES])
    any_rule = F.lit(False)
    for r in DEFAULT_RULES:
        any_rule = any_rule | F.col(r)
    sums = flagged.withColumn("any", any_rule).groupBy("repo").agg(
        *[F.sum(F.col(r).cast("long")).alias(r) for r in [*DEFAULT_RULES, "any"]])
    rules = [*DEFAULT_RULES, "any"]
    stack = "stack({}, {}) as (rule, commits)".format(
        len(rules), ", ".join(f"'{r}', `{r}`" for r in rules))
    return sums.selectExpr("repo", stack)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def monthly_fix_ratio(commits: DataFrame) -> DataFrame:
    """Per repo and UTC calendar month of commit time: commits and fix commits."""
    month = F.trunc(utc_date("committed_at"), "month")
    return (with_fix_flag(distinct_commits(commits))
            .groupBy("repo", month.alias("month"))
            .agg(F.count("*").alias("commits"), F.sum(F.col("is_fix").cast("long")).alias("fix_commits")))


def percent_text(matched: Column, total: Column) -> Column:
    """``matched / total * 100`` rounded half-even to two decimals, as text.

    Integer arithmetic keeps the rounding exact: no binary or scaled-decimal
    intermediate can turn a value just below a tie into a tie.
    """
    n = matched * 10_000
    q = F.floor(n / total).cast("long")
    r = n - q * total
    rounded = (F.when(2 * r > total, q + 1)
               .when((2 * r == total) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return F.concat((rounded / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((rounded % 100).cast("string"), 2, "0"))


def fix_commit_ratio(commits: DataFrame) -> DataFrame:
    """Per repo: fix commits, all commits, their percentage and the printed line
    '<matched> out of <total> = <percentage>%' (two decimals, half-even)."""
    agg = (with_fix_flag(distinct_commits(commits)).groupBy("repo")
           .agg(F.sum(F.col("is_fix").cast("long")).alias("matched"), F.count("*").alias("total")))
    pct = F.try_divide(F.col("matched").cast("double"), F.col("total")) * 100
    text = percent_text(F.col("matched"), F.col("total"))
    return (agg.withColumn("percentage", pct)
            .withColumn("summary", F.concat(F.col("matched").cast("string"), F.lit(" out of "),
                                            F.col("total").cast("string"), F.lit(" = "), text,
                                            F.lit("%")))
            .select("repo", "matched", "total", "percentage", "summary"))


def before_parent(commits: DataFrame) -> DataFrame:
    """Distinct commits committed earlier than a parent found in the same repo."""
    c = distinct_commits(commits)
    edges = c.select("repo", "commit_id", "committed_at",
                     F.explode("parent_ids").alias("parent_id"))
    parents = c.select("repo", F.col("commit_id").alias("parent_id"),
                       F.col("committed_at").alias("parent_at"))
    return (edges.join(parents, ["repo", "parent_id"], "inner")
            .where(F.col("committed_at") < F.col("parent_at"))
            .select("repo", "commit_id").distinct())


def commit_log_quality(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per repo: repeated, orphaned, quoted and out-of-order history rows."""
    c_stats = commits.groupBy("repo").agg(
        F.count("*").alias("commit_rows"),
        F.count_distinct("commit_id").alias("_distinct_commits"))
    distinct_c = distinct_commits(commits)
    empty = (distinct_c.where(F.col("message") == "").groupBy("repo")
             .agg(F.count("*").alias("empty_messages")))
    orphans = (orphan_changes(commits, changes).groupBy("repo")
               .agg(F.count("*").alias("orphan_change_rows")))
    # Repeated change rows compare nulls as equal, as a distinct does.
    distinct_ch = (changes.select("repo", "commit_id", "path", "status").distinct()
                   .groupBy("repo").agg(F.count("*").alias("_distinct_changes")))
    ch_stats = changes.groupBy("repo").agg(
        F.count("*").alias("change_rows"),
        F.sum(F.col("path").startswith('"').cast("long")).alias("quoted_paths"))
    late = before_parent(commits).groupBy("repo").agg(F.count("*").alias("before_parent"))
    repos = commits.select("repo").unionByName(changes.select("repo")).distinct()
    out = (repos.join(c_stats, "repo", "left").join(ch_stats, "repo", "left")
           .join(distinct_ch, "repo", "left").join(orphans, "repo", "left")
           .join(empty, "repo", "left").join(late, "repo", "left"))
    z = F.lit(0).cast("long")
    return out.select(
        "repo",
        F.coalesce("commit_rows", z).alias("commit_rows"),
        F.coalesce("change_rows", z).alias("change_rows"),
        F.coalesce(F.col("commit_rows") - F.col("_distinct_commits"), z).alias("repeated_commit_rows"),
        F.coalesce(F.col("change_rows") - F.col("_distinct_changes"), z).alias("repeated_change_rows"),
        F.coalesce("orphan_change_rows", z).alias("orphan_change_rows"),
        F.coalesce("quoted_paths", z).alias("quoted_paths"),
        F.coalesce("empty_messages", z).alias("empty_messages"),
        F.coalesce("before_parent", z).alias("before_parent"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

UNQUOTE_SQL = r"""CASE WHEN starts_with(path, '"') AND ends_with(path, '"') AND length(path) >= 2
  THEN url_decode(array_to_string(list_transform(
    regexp_extract_all(substr(path, 2, length(path) - 2), '\\[0-7]{3}|\\.|[^\\]+'),
    lambda t: CASE
      WHEN regexp_full_match(t, '\\[0-7]{3}')
        THEN '%' || printf('%02X', (ascii(t[2]) - 48) * 64 + (ascii(t[3]) - 48) * 8 + (ascii(t[4]) - 48))
      WHEN t[1] = '\' THEN url_encode(CASE t[2] WHEN 'a' THEN chr(7) WHEN 'b' THEN chr(8)
        WHEN 't' THEN chr(9) WHEN 'n' THEN chr(10) WHEN 'v' THEN chr(11) WHEN 'f' THEN chr(12)
        WHEN 'r' THEN chr(13) ELSE t[2] END)
      ELSE url_encode(t) END), ''))
  ELSE path END"""

IS_FIX_SQL = r"""regexp_matches(message, '(^|\n|[ \t\r\x0B\f])fix|bug', 'i')"""

HISTORY_SQL = f"""
WITH files AS (
  SELECT repo, path, regexp_extract(path, '[^/]*$') AS filename, size_bytes
  FROM source_snapshots WHERE ends_with(path, '.java') AND content IS NOT NULL
), dcommits AS (
  SELECT DISTINCT ON (repo, commit_id) * FROM commits
), fixes AS (
  SELECT repo, commit_id, committed_at FROM dcommits WHERE {IS_FIX_SQL}
), changes AS (
  SELECT DISTINCT repo, commit_id, {UNQUOTE_SQL} AS path FROM commit_changes
), fix_changes AS (
  SELECT c.repo, c.path, c.commit_id, f.committed_at
  FROM changes c JOIN fixes f ON c.repo = f.repo AND c.commit_id = f.commit_id
), counts AS (
  SELECT f.repo, f.path, f.filename, f.size_bytes,
         count(fc.commit_id) AS fix_count, max(fc.committed_at) AS last_fix_at
  FROM files f LEFT JOIN fix_changes fc ON f.repo = fc.repo AND f.path = fc.path
  GROUP BY ALL
)"""

SOURCE_FILES_SQL = """
SELECT repo, path, regexp_extract(path, '[^/]*$') AS filename, size_bytes AS file_size, content
FROM source_snapshots WHERE ends_with(path, '.java') AND content IS NOT NULL"""

FIX_COUNTS_PER_FILE_SQL = HISTORY_SQL + """
SELECT repo, path, filename, fix_count, size_bytes FROM counts"""

FIX_COMMIT_PATHS_SQL = HISTORY_SQL + """
SELECT fc.repo, fc.path, fc.commit_id, fc.committed_at
FROM fix_changes fc SEMI JOIN files f ON f.repo = fc.repo AND f.path = fc.path"""

FOLDER_FIX_TOTALS_SQL = HISTORY_SQL + """,
folders AS (
  SELECT DISTINCT repo, path, array_to_string(string_split(path, '/')[1:depth], '/') AS folder
  FROM (SELECT repo, path, unnest(range(len(string_split(path, '/')))) AS depth FROM files)),
sizes AS (
  SELECT d.repo, folder, count(*) AS files, CAST(sum(s.size_bytes) AS BIGINT) AS size_bytes
  FROM folders d JOIN source_snapshots s USING (repo, path) GROUP BY ALL),
folder_fixes AS (
  SELECT d.repo, folder, count(DISTINCT commit_id) AS fix_commits, max(committed_at) AS last_fix_at
  FROM folders d JOIN fix_changes USING (repo, path) GROUP BY ALL)
SELECT repo, folder, files, size_bytes, coalesce(fix_commits, 0) AS fix_commits, last_fix_at
FROM sizes LEFT JOIN folder_fixes USING (repo, folder)"""

FILES_FIXED_TOGETHER_SQL = HISTORY_SQL + """,
held AS (SELECT fc.* FROM fix_changes fc SEMI JOIN files f ON f.repo = fc.repo AND f.path = fc.path),
totals AS (SELECT repo, path, count(*) AS fixes FROM held GROUP BY ALL),
pairs AS (
  SELECT a.repo, a.path AS path_a, b.path AS path_b, count(*) AS together
  FROM held a JOIN held b ON a.repo = b.repo AND a.commit_id = b.commit_id AND a.path < b.path
  GROUP BY ALL HAVING count(*) >= 2)
SELECT p.repo, path_a, path_b, together, a.fixes + b.fixes - together AS either_one,
       together / (a.fixes + b.fixes - together) AS share
FROM pairs p JOIN totals a ON a.repo = p.repo AND a.path = path_a
             JOIN totals b ON b.repo = p.repo AND b.path = path_b"""

FIX_SURVIVAL_SQL = HISTORY_SQL + """,
lengths AS (
  SELECT fc.repo, lead(committed_at) OVER (PARTITION BY fc.repo, fc.path ORDER BY committed_at) AS following,
         (epoch_us(coalesce(following, latest)) - epoch_us(committed_at)) // 86400000000 AS days
  FROM fix_changes fc SEMI JOIN files f ON f.repo = fc.repo AND f.path = fc.path
  JOIN (SELECT repo, max(committed_at) AS latest FROM commits GROUP BY repo) l ON l.repo = fc.repo),
steps AS (
  SELECT repo, days, count(following) AS refixed,
         (SELECT count(*) FROM lengths o WHERE o.repo = l.repo AND o.days >= l.days) AS at_risk
  FROM lengths l GROUP BY repo, days)
SELECT repo, days, at_risk, refixed,
       product(1 - refixed / at_risk) OVER (PARTITION BY repo ORDER BY days) AS surviving
FROM steps WHERE refixed > 0"""

FIXES_ON_MISSING_FILES_SQL = HISTORY_SQL + """
SELECT repo, path, count(*) AS fix_count FROM fix_changes fc
WHERE ends_with(path, '.java')
  AND NOT EXISTS (SELECT 1 FROM source_snapshots s WHERE s.repo = fc.repo AND s.path = fc.path)
GROUP BY repo, path"""

TOP_FIX_FILES_SQL = HISTORY_SQL + """
SELECT repo, CAST(rank AS INTEGER) AS rank, path, fix_count FROM (
  SELECT repo, path, fix_count,
         row_number() OVER (PARTITION BY repo ORDER BY fix_count DESC, path) AS rank
  FROM counts WHERE fix_count > 0)
WHERE rank <= 10"""

FIX_COUNTS_UPSERT_SQL = HISTORY_SQL + """
SELECT repo, path, fix_count, last_fix_at FROM counts"""

BASENAME_COLLISIONS_SQL = HISTORY_SQL + """
SELECT repo, filename, count(*) AS files, list_sort(list(path)) AS paths
FROM files GROUP BY repo, filename HAVING count(*) >= 2"""

FILTER_FIX_COMMITS_SQL = HISTORY_SQL + """
SELECT repo, commit_id FROM fixes"""

FILTER_FIX_COMMITS_CUSTOM_SQL = HISTORY_SQL + r"""
SELECT repo, commit_id FROM dcommits
WHERE {IS_FIX} OR regexp_matches(message, 'revert|crash(es|ed)?', 'i')""".replace("{IS_FIX}", IS_FIX_SQL)

FIX_KEYWORD_BREAKDOWN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (repo, commit_id) repo, message FROM commits),
f AS (
  SELECT repo,
         regexp_matches(message, '(^|\n)fix', 'i') AS start_fix,
         regexp_matches(message, '[ \t\r\x0B\f]fix', 'i') AS space_fix,
         regexp_matches(message, 'bug', 'i') AS bug
  FROM d)
SELECT repo, rule, commits FROM (
  SELECT repo, sum(start_fix::BIGINT) AS start_fix, sum(space_fix::BIGINT) AS space_fix,
         sum(bug::BIGINT) AS bug, sum((start_fix OR space_fix OR bug)::BIGINT) AS "any"
  FROM f GROUP BY repo)
UNPIVOT (commits FOR rule IN (start_fix, space_fix, bug, "any"))"""

MONTHLY_FIX_RATIO_SQL = HISTORY_SQL + """
SELECT repo, CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS commits, sum(({IS_FIX})::BIGINT) AS fix_commits
FROM dcommits GROUP BY ALL""".replace("{IS_FIX}", IS_FIX_SQL)

FIX_COMMIT_RATIO_SQL = HISTORY_SQL + """,
r AS (SELECT repo, sum(({IS_FIX})::BIGINT) AS matched, count(*) AS total FROM dcommits GROUP BY repo),
q AS (SELECT *, matched * 10000 // total AS fl, matched * 10000 % total AS rem FROM r),
h AS (SELECT *, CASE WHEN 2 * rem > total OR (2 * rem = total AND fl % 2 = 1) THEN fl + 1 ELSE fl END AS rd FROM q)
SELECT repo, matched, total, matched / total * 100 AS percentage,
       matched || ' out of ' || total || ' = ' || (rd // 100) || '.' || lpad(CAST(rd % 100 AS VARCHAR), 2, '0') || '%' AS summary
FROM h""".replace("{IS_FIX}", IS_FIX_SQL)

COMMIT_LOG_SQL = HISTORY_SQL + """,
p AS (
  SELECT repo, commit_id, list_sort(list(DISTINCT path)) AS paths FROM changes
  WHERE trim(path) <> '' GROUP BY repo, commit_id)
SELECT d.repo, d.commit_id, d.parent_ids, d.authored_at, d.committed_at, d.message,
       coalesce(p.paths, []::VARCHAR[]) AS paths
FROM dcommits d LEFT JOIN p ON d.repo = p.repo AND d.commit_id = p.commit_id"""

COMMIT_LOG_QUALITY_SQL = HISTORY_SQL + """,
repos AS (SELECT repo FROM commits UNION SELECT repo FROM commit_changes),
cs AS (SELECT repo, count(*) AS commit_rows, count(DISTINCT commit_id) AS dc FROM commits GROUP BY repo),
chs AS (SELECT repo, count(*) AS change_rows, sum(starts_with(path, '"')::BIGINT) AS quoted_paths
        FROM commit_changes GROUP BY repo),
dch AS (SELECT repo, count(*) AS dch FROM (SELECT DISTINCT repo, commit_id, path, status FROM commit_changes) GROUP BY repo),
orph AS (SELECT repo, count(*) AS orphan_change_rows FROM commit_changes ch
         WHERE NOT EXISTS (SELECT 1 FROM commits c WHERE c.repo = ch.repo AND c.commit_id = ch.commit_id)
         GROUP BY repo),
em AS (SELECT repo, count(*) AS empty_messages FROM dcommits WHERE message = '' GROUP BY repo),
bp AS (SELECT repo, count(DISTINCT commit_id) AS before_parent FROM (
         SELECT c.repo, c.commit_id FROM (SELECT repo, commit_id, committed_at, unnest(parent_ids) AS parent_id FROM dcommits) c
         JOIN dcommits p ON p.repo = c.repo AND p.commit_id = c.parent_id
         WHERE c.committed_at < p.committed_at) GROUP BY repo)
SELECT r.repo, coalesce(commit_rows, 0) AS commit_rows, coalesce(change_rows, 0) AS change_rows,
       coalesce(commit_rows - dc, 0) AS repeated_commit_rows, coalesce(change_rows - dch, 0) AS repeated_change_rows,
       coalesce(orphan_change_rows, 0) AS orphan_change_rows, coalesce(quoted_paths, 0) AS quoted_paths,
       coalesce(empty_messages, 0) AS empty_messages, coalesce(before_parent, 0) AS before_parent
FROM repos r LEFT JOIN cs USING (repo) LEFT JOIN chs USING (repo) LEFT JOIN dch USING (repo)
LEFT JOIN orph USING (repo) LEFT JOIN em USING (repo) LEFT JOIN bp USING (repo)"""

WEEKLY_FIX_RATIO_SQL = HISTORY_SQL + """
SELECT repo,
       CAST(TIMESTAMP '1970-01-05 00:00:00' + to_days(CAST(floor((epoch(committed_at) - 345600) / 604800) * 7 AS INTEGER)) AS TIMESTAMP) AS week_start,
       count(*) AS commits, sum(({IS_FIX})::BIGINT) AS fix_commits
FROM dcommits GROUP BY ALL""".replace("{IS_FIX}", IS_FIX_SQL)

FIX_COUNTS_STREAM_SQL = HISTORY_SQL + """
SELECT repo, path, fix_count FROM counts"""
