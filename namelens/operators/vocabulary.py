"""Name vocabulary and call-graph summaries over the extractor records.

Distinct counts that share a grouping key are computed by pre-aggregating on
the finer key first (a partial aggregation collapses repeats map-side), then
rolling up, instead of expanding every row once per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelens.functions.names import name_length, name_tokens
from namelens.operators.metrics import RECORDS_SQL, tokens_sql


def callee_frequency(calls: DataFrame) -> DataFrame:
    """Per (run, callee): calls, distinct files and distinct (file, method) callers."""
    per_caller = calls.groupBy("run", "callee", "filename", "method").agg(F.count("*").alias("c"))
    per_file = per_caller.groupBy("run", "callee", "filename").agg(
        F.sum("c").alias("calls"), F.count("*").alias("callers"))
    return per_file.groupBy("run", "callee").agg(
        F.sum("calls").alias("calls"), F.count("*").alias("files"),
        F.sum("callers").alias("callers"))


def caller_fan_out(calls: DataFrame) -> DataFrame:
    """Per (run, filename, method): call edges and distinct callees."""
    return calls.groupBy("run", "filename", "method").agg(
        F.count("*").alias("calls"), F.count_distinct("callee").alias("distinct_callees"))


def declared_and_called_names(ids: DataFrame, calls: DataFrame) -> DataFrame:
    """(run, filename, name): identifiers of declarations and callee names."""
    return (ids.select("run", "filename", F.col("identifier").alias("name"))
            .unionByName(calls.select("run", "filename", F.col("callee").alias("name"))))


def token_vocabulary(ids: DataFrame, calls: DataFrame) -> DataFrame:
    """Per (run, token): occurrences over all records and distinct files; the
    empty token is left out."""
    toks = (declared_and_called_names(ids, calls)
            .select("run", "filename", F.explode(name_tokens("name")).alias("token"))
            .where(F.col("token") != ""))
    return toks.groupBy("run", "token").agg(
        F.count("*").alias("occurrences"), F.count_distinct("filename").alias("files"))


def name_length_histogram(ids: DataFrame, calls: DataFrame) -> DataFrame:
    """Per (run, role, length): number of records with a name of that length."""
    names = (ids.select("run", F.lit("method").alias("role"), F.col("method").alias("name"))
             .unionByName(ids.select("run", F.lit("identifier").alias("role"),
                                     F.col("identifier").alias("name")))
             .unionByName(calls.select("run", F.lit("callee").alias("role"),
                                       F.col("callee").alias("name"))))
    return (names.groupBy("run", "role", name_length("name").cast("int").alias("length"))
            .agg(F.count("*").alias("names")))


def all_record_names(ids: DataFrame, calls: DataFrame) -> DataFrame:
    """(run, name) for the method and third field of every record."""
    return (ids.select("run", F.col("method").alias("name"))
            .unionByName(ids.select("run", F.col("identifier").alias("name")))
            .unionByName(calls.select("run", F.col("method").alias("name")))
            .unionByName(calls.select("run", F.col("callee").alias("name"))))


def inconsistent_names(names: DataFrame) -> DataFrame:
    """Names that one run spells in several ways, such as userName and user_name.

    ``names`` has (run, filename, name) rows.  Names are compared without underscores and
    without the case of A to Z.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    form = ["run", "folded"]
    used = (names.withColumn("folded", F.translate("name", upper + "_", upper.lower())).where("folded <> ''")
            .select(*form, "filename", "name").distinct())
    spellings = (used.select(*form, "name").distinct().groupBy(*form)
                 .agg(F.sort_array(F.collect_list("name")).alias("spellings")).where(F.size("spellings") > 1))
    files = (used.groupBy(*form, "filename").agg(F.count("*").alias("n")).groupBy(*form)
             .agg(F.count("*").alias("files"), F.count_if(F.col("n") > 1).alias("mixed_files")))
    return spellings.join(files, form).select(*form, "spellings", "files", "mixed_files")


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lowered(name) -> Column:
    """A name with A to Z in lower case."""
    return F.translate(name, UPPER, UPPER.lower())


def fix_prone_words(ids: DataFrame, calls: DataFrame, bugs: DataFrame) -> DataFrame:
    """Words in names that go with more bug fixes than the size of their files explains.

    The fixes of a run are expected to spread over its bug records by file size.  Per word of
    the identifiers and callees: the runs, bug records and fixes of the files that have it,
    their expected fixes, and lift, the fixes over the expected ones.
    """
    file = ["run", "filename"]
    words = (declared_and_called_names(ids, calls)
             .select(*file, F.explode(name_tokens("name")).alias("token")).where("token <> ''")
             .select(*file, lowered("token").alias("word")).distinct())
    # Repeated and same-named records of a file are one row before words multiply them.
    files = bugs.groupBy(*file).agg(F.count("*").alias("files"), F.sum("bug_fixes").alias("fixes"),
                                    F.sum(F.col("file_size").cast("double")).alias("size"))
    totals = files.groupBy("run").agg(F.sum("fixes").alias("all_fixes"), F.sum("size").alias("all_size"))
    expected = F.coalesce(F.try_divide(F.col("all_fixes") * F.col("size"), F.col("all_size")), F.lit(0.0))
    files = files.join(totals, "run").select(*file, "files", "fixes", expected.alias("expected"))
    sums = [F.sum(c).alias(c) for c in ("files", "fixes", "expected")]
    return (words.join(files, file).groupBy("word", "run").agg(*sums)
            .groupBy("word").agg(F.count("*").alias("runs"), *sums)
            .select("word", "runs", "files", "fixes", "expected", F.try_divide("fixes", "expected").alias("lift")))


def unusual_names(ids: DataFrame, calls: DataFrame, bugs: DataFrame) -> DataFrame:
    """How foreign each file's names are to the rest of its run, beside its bug records.

    ``words`` counts the words of the file's distinct names.  ``surprise`` is their mean
    information in bits, where a word's chance comes from the run's other files, with one
    added to each of the run's words so that new ones have a chance too.
    """
    file = ["run", "filename"]
    names = [df.select(*file, F.explode(F.array("method", last)).alias("name"))
             for df, last in ((ids, "identifier"), (calls, "callee"))]
    used = (names[0].union(names[1]).distinct().select(*file, F.explode(name_tokens("name")).alias("token"))
            .where("token <> ''").groupBy(*file, lowered("token").alias("word")).agg(F.count("*").alias("own")))
    words = used.groupBy("run", "word").agg(F.sum("own").alias("everywhere"))
    runs = words.groupBy("run").agg(F.sum("everywhere").alias("run_words"), F.count("*").alias("vocabulary"))
    sizes = used.groupBy(*file).agg(F.sum("own").alias("words"))
    # log2 of the file's own denominator is the same for all its words.
    elsewhere = (used.join(words, ["run", "word"]).groupBy(*file)
                 .agg(F.sum(F.col("own") * F.log2(F.col("everywhere") - F.col("own") + 1)).alias("known")))
    files = (sizes.join(elsewhere, file).join(runs, "run")
             .select(*file, "words", (F.log2(F.col("run_words") - F.col("words") + F.col("vocabulary"))
                                      - F.col("known") / F.col("words")).alias("surprise")))
    return bugs.join(files, file).select(*file, "bug_fixes", "file_size", "words", "surprise")


SKETCH_BITS = 14  # a sketch holds up to 2^14 hashes: exact below, then 0.8% standard error


def vocabulary_sketches(ids: DataFrame, calls: DataFrame) -> DataFrame:
    """One summary of the distinct name tokens of each run: run and sketch (theta).

    Sketches are small, whatever the size of the run, and any set of them can be joined.
    """
    tokens = all_record_names(ids, calls).select("run", F.explode(name_tokens("name")).alias("token"))
    # The sketch doesn't count empty strings, so each token gets a mark in front.
    return tokens.groupBy("run").agg(F.theta_sketch_agg(F.concat(F.lit("_"), "token"), SKETCH_BITS).alias("sketch"))


def pooled_vocabulary(sketches: DataFrame) -> DataFrame:
    """Distinct tokens of every two runs, together and in common, from their sketches alone."""
    side = lambda name: sketches.select(F.col("run").alias(f"run_{name}"), F.col("sketch").alias(name),
                                        F.theta_sketch_estimate("sketch").alias(f"tokens_{name}"))
    return side("a").join(side("b"), F.col("run_a") < F.col("run_b")).select(
        "run_a", "run_b", "tokens_a", "tokens_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(SKETCH_BITS))).alias("tokens_pooled"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("tokens_shared"))


def approx_token_unique(ids: DataFrame, calls: DataFrame, rsd: float = 0.01,
                        exact_below: int = 1000) -> DataFrame:
    """Estimated distinct tokens per run (empty token included).

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) bounds memory
    per run; runs whose estimate is below ``exact_below`` are recounted
    exactly, so small vocabularies are never approximated.
    """
    toks = all_record_names(ids, calls).select("run", F.explode(name_tokens("name")).alias("token"))
    est = toks.groupBy("run").agg(F.approx_count_distinct("token", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("run")
    exact = (toks.join(small, "run", "left_semi").groupBy("run")
             .agg(F.count_distinct("token").alias("exact")))
    return (est.join(exact, "run", "left")
            .select("run", F.coalesce("exact", "est").cast("long").alias("tokens_approx")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), appended to the records CTEs of the metrics module.

def _tok(expr: str) -> str:
    return tokens_sql(expr)


CALLEE_FREQUENCY_SQL = RECORDS_SQL + """
SELECT run, callee, count(*) AS calls, count(DISTINCT filename) AS files,
       count(DISTINCT (filename, method)) AS callers
FROM calls GROUP BY run, callee"""

CALLER_FAN_OUT_SQL = RECORDS_SQL + """
SELECT run, filename, method, count(*) AS calls, count(DISTINCT callee) AS distinct_callees
FROM calls GROUP BY run, filename, method"""

TOKEN_VOCABULARY_SQL = RECORDS_SQL + f""",
names AS (SELECT run, filename, identifier AS name FROM ids
          UNION ALL SELECT run, filename, callee AS name FROM calls),
toks AS (SELECT run, filename, unnest({_tok('name')}) AS token FROM names)
SELECT run, token, count(*) AS occurrences, count(DISTINCT filename) AS files
FROM toks WHERE token <> '' GROUP BY run, token"""

NAME_LENGTH_HISTOGRAM_SQL = RECORDS_SQL + """,
names AS (SELECT run, 'method' AS role, method AS name FROM ids
          UNION ALL SELECT run, 'identifier', identifier FROM ids
          UNION ALL SELECT run, 'callee', callee FROM calls)
SELECT run, role, CAST(length(name) AS INTEGER) AS length, count(*) AS names
FROM names GROUP BY ALL"""

APPROX_TOKEN_UNIQUE_SQL = RECORDS_SQL + f""",
names AS (SELECT run, method AS name FROM ids UNION ALL SELECT run, identifier FROM ids
          UNION ALL SELECT run, method FROM calls UNION ALL SELECT run, callee FROM calls),
toks AS (SELECT run, unnest({_tok('name')}) AS token FROM names)
SELECT run, count(DISTINCT token) AS tokens_approx FROM toks GROUP BY run"""

INCONSISTENT_NAMES_SQL = RECORDS_SQL + """,
names AS (SELECT run, filename, method AS name FROM ids UNION SELECT run, filename, identifier FROM ids
          UNION SELECT run, filename, method FROM calls UNION SELECT run, filename, callee FROM calls),
used AS (SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM names),
per_file AS (SELECT run, folded, filename, count(*) AS n FROM used GROUP BY ALL),
files AS (SELECT run, folded, count(*) AS files, count(*) FILTER (n > 1) AS mixed_files FROM per_file GROUP BY ALL)
SELECT run, folded, list_sort(list(DISTINCT name)) AS spellings, any_value(files) AS files,
       any_value(mixed_files) AS mixed_files
FROM used JOIN files USING (run, folded) WHERE folded <> ''
GROUP BY run, folded HAVING count(DISTINCT name) > 1"""

_LOWER_WORDS_SQL = RECORDS_SQL + f""",
toks AS (SELECT run, filename, unnest({_tok('name')}) AS token
         FROM (SELECT DISTINCT run, filename, name FROM %s)),
words AS (SELECT run, filename, translate(token, '{UPPER}', '{UPPER.lower()}') AS word FROM toks WHERE token <> '')"""

FIX_PRONE_WORDS_SQL = _LOWER_WORDS_SQL % """(
  SELECT run, filename, identifier AS name FROM ids UNION ALL SELECT run, filename, callee FROM calls)""" + """,
shares AS (SELECT *, coalesce(sum(bug_fixes) OVER (PARTITION BY run) * file_size::DOUBLE
                              / nullif(sum(file_size) OVER (PARTITION BY run), 0), 0) AS share FROM bugs)
SELECT word, count(DISTINCT b.run) AS runs, count(*) AS files, sum(bug_fixes)::BIGINT AS fixes,
       sum(share) AS expected, sum(bug_fixes) / nullif(sum(share), 0) AS lift
FROM (SELECT DISTINCT * FROM words) w JOIN shares b ON w.run = b.run AND w.filename = b.filename
GROUP BY word"""

UNUSUAL_NAMES_SQL = _LOWER_WORDS_SQL % """(
  SELECT run, filename, method AS name FROM ids UNION ALL SELECT run, filename, identifier FROM ids
  UNION ALL SELECT run, filename, method FROM calls UNION ALL SELECT run, filename, callee FROM calls)""" + """,
everywhere AS (SELECT run, word, count(*) AS c FROM words GROUP BY run, word),
run_sizes AS (SELECT run, sum(c) AS n, count(*) AS v FROM everywhere GROUP BY run),
own AS (SELECT run, filename, word, count(*) AS c FROM words GROUP BY ALL),
file_sizes AS (SELECT run, filename, count(*) AS n FROM words GROUP BY ALL),
files AS (
  SELECT o.run, o.filename, any_value(f.n) AS words,
         sum(-o.c * log2((e.c - o.c + 1) / (r.n - f.n + r.v))) / any_value(f.n) AS surprise
  FROM own o JOIN everywhere e USING (run, word) JOIN run_sizes r USING (run)
  JOIN file_sizes f ON f.run = o.run AND f.filename = o.filename GROUP BY ALL)
SELECT b.run, b.filename, bug_fixes, file_size, words, surprise
FROM bugs b JOIN files f ON b.run = f.run AND b.filename = f.filename"""

POOLED_VOCABULARY_SQL = RECORDS_SQL + f""",
names AS (SELECT run, method AS name FROM ids UNION SELECT run, identifier FROM ids
          UNION SELECT run, method FROM calls UNION SELECT run, callee FROM calls),
toks AS (SELECT DISTINCT run, unnest({_tok('name')}) AS token FROM names),
sizes AS (SELECT run, count(*) AS n FROM toks GROUP BY run),
shared AS (SELECT a.run AS run_a, b.run AS run_b, count(*) AS n
           FROM toks a JOIN toks b ON a.token = b.token AND a.run < b.run GROUP BY ALL)
SELECT a.run AS run_a, b.run AS run_b, a.n AS tokens_a, b.n AS tokens_b,
       a.n + b.n - coalesce(s.n, 0) AS tokens_pooled, coalesce(s.n, 0) AS tokens_shared
FROM sizes a JOIN sizes b ON a.run < b.run LEFT JOIN shared s ON s.run_a = a.run AND s.run_b = b.run"""
