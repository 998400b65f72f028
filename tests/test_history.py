import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from namelens.functions.fixes import is_fix, is_fix_with
from namelens.functions.gitpath import unquote_path
from namelens.operators import history as H
from namelens.plans import history_jobs
from namelens.sources import tables

UTC = dt.timezone.utc


def test_fix_patterns(spark):
    cases = [("Fix NPE", True), ("Small fixes", True), ("Tidy\n\nfixes #1", True),
             ("Add debug log", True), ("Add fixture", True), ("Add prefix", False),
             ("hotfix", False), ("(fix) x", False), ("", False), ("BUG in parser", True),
             ("line one\r\nFIX two", True), ("tab\tfix", True), ("a fix", False)]
    df = spark.createDataFrame([(m,) for m, _ in cases], "message string")
    got = [r.f for r in df.select(is_fix("message").alias("f")).collect()]
    assert got == [f for _, f in cases]


def test_custom_patterns_only_add(spark):
    msgs = ["Revert change", "app crashed", "crash\nes", "Fix x", "nothing"]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    got = [r.f for r in df.select(is_fix_with("message", ["revert", "crash(es|ed)?"]).alias("f")).collect()]
    assert got == [True, True, True, True, False]
    base = [r.f for r in df.select(is_fix_with("message", []).alias("f")).collect()]
    assert base == [False, False, False, True, False]


def git_unquote_model(path):
    """Decode git's C-style quoted path byte by byte."""
    if not (len(path) >= 2 and path[0] == '"' and path[-1] == '"'):
        return path
    body, out, i = path[1:-1], bytearray(), 0
    letters = {"a": 7, "b": 8, "t": 9, "n": 10, "v": 11, "f": 12, "r": 13, '"': 34, "\\": 92}
    while i < len(body):
        ch = body[i]
        if ch == "\\" and i + 3 < len(body) + 1 and body[i + 1:i + 4].isdigit() and len(body[i + 1:i + 4]) == 3:
            out.append(int(body[i + 1:i + 4], 8))
            i += 4
        elif ch == "\\" and i + 1 < len(body):
            out.append(letters.get(body[i + 1], ord(body[i + 1])))
            i += 2
        else:
            out += ch.encode("utf-8")
            i += 1
    return out.decode("utf-8", errors="replace")


def test_unquote_paths(spark):
    paths = ['"src/\\303\\206rende.java"', 'plain/Path.java', '"a b\\tc\\"d\\\\e.java"',
             '"100%+x.java"', '"Gr\\303\\266\\303\\237e.java"', '"', 'src/"odd".java']
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r.p for r in df.select(unquote_path("path").alias("p")).collect()]
    assert got == [git_unquote_model(p) for p in paths]
    assert got[0] == "src/Ærende.java"


def history_frames(spark):
    t = dt.datetime(2023, 5, 1, tzinfo=UTC)
    snap = spark.createDataFrame([
        ("r", "src/A.java", 10, "class A {}"), ("r", "src/Ærende.java", 5, "class B {}"),
        ("r", "lib/x.jar", 99, None), ("r", "README.md", 3, "x"), ("r", "src/C.JAVA", 1, "x"),
        ("q", "src/A.java", 7, "class A {}")], tables.SOURCE_SNAPSHOTS)
    commits = spark.createDataFrame([
        ("r", "c1", [], t, t, "Fix crash"), ("r", "c1", [], t, t, "Fix crash"),
        ("r", "c2", ["c1"], t, t - dt.timedelta(days=3), "Add feature"),
        ("r", "c3", ["c2"], t, t + dt.timedelta(days=400), "debug output"),
        ("q", "c9", [], t, t, "bug")], tables.COMMITS)
    changes = spark.createDataFrame([
        ("r", "c1", "src/A.java", "M"), ("r", "c1", "src/A.java", "M"),
        ("r", "c2", "src/A.java", "M"), ("r", "c3", '"src/\\303\\206rende.java"', None),
        ("r", "c3", "src/Gone.java", "D"), ("r", "c7", "src/A.java", "M"),
        ("q", "c9", "src/Other.java", "A")], tables.COMMIT_CHANGES)
    return snap, commits, changes


def test_fix_counts_per_file(spark):
    snap, commits, changes = history_frames(spark)
    got = {(r.repo, r.path): (r.fix_count, r.size_bytes, r.filename)
           for r in H.fix_counts_per_file(snap, commits, changes).collect()}
    assert got == {("r", "src/A.java"): (1, 10, "A.java"), ("r", "src/Ærende.java"): (1, 5, "Ærende.java"),
                   ("q", "src/A.java"): (0, 7, "A.java")}
    missing = {(r.repo, r.path): r.fix_count for r in H.fixes_on_missing_files(snap, commits, changes).collect()}
    assert missing == {("r", "src/Gone.java"): 1, ("q", "src/Other.java"): 1}


def test_extra_patterns_count_in_the_files(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    snap = spark.createDataFrame([("r", "A.java", 5, "class A {}")], tables.SOURCE_SNAPSHOTS)
    commits = spark.createDataFrame([("r", c, [], at, at, message) for c, message in
                                     [("c1", "Fix x"), ("c2", "Revert y"), ("c3", "Add z")]], tables.COMMITS)
    changes = spark.createDataFrame([("r", c, "A.java", "M") for c in ("c1", "c2", "c3")], tables.COMMIT_CHANGES)
    count = lambda *extra: H.fix_counts_per_file(snap, commits, changes, extra).first().fix_count
    assert (count(), count("revert")) == (1, 2)


def test_commit_log_and_quality(spark):
    snap, commits, changes = history_frames(spark)
    log = {r.commit_id: r.paths for r in H.commit_log(commits, changes).collect()}
    assert log == {"c1": ["src/A.java"], "c2": ["src/A.java"], "c3": ["src/Gone.java", "src/Ærende.java"],
                   "c9": ["src/Other.java"]}
    q = {r.repo: r for r in H.commit_log_quality(commits, changes).collect()}
    r = q["r"]
    assert (r.commit_rows, r.repeated_commit_rows, r.change_rows, r.repeated_change_rows) == (4, 1, 6, 1)
    assert (r.orphan_change_rows, r.quoted_paths, r.empty_messages, r.before_parent) == (1, 1, 0, 1)


def test_ratio_summary_half_even(spark):
    rows = []
    t = dt.datetime(2020, 1, 1, tzinfo=UTC)
    # 1 of 8 is 12.5% exactly; 1 of 6 is 16.666..%; 3 of 8 is 37.5%.
    for repo, fixes, total in (("a", 1, 8), ("b", 1, 6), ("c", 3, 8), ("d", 0, 3)):
        for i in range(total):
            rows.append((repo, f"{repo}{i}", [], t, t, "fix" if i < fixes else "other"))
    df = spark.createDataFrame(rows, tables.COMMITS)
    got = {r.repo: r.summary for r in H.fix_commit_ratio(df).collect()}
    assert got == {"a": "1 out of 8 = 12.50%", "b": "1 out of 6 = 16.67%", "c": "3 out of 8 = 37.50%",
                   "d": "0 out of 3 = 0.00%"}
    cents = {r.repo: r.s for r in df.groupBy("repo").agg(F.lit(1).alias("m"), F.lit(8).alias("t"))
             .select("repo", H.percent_text(F.lit(1), F.lit(800)).alias("s")).collect()}
    assert set(cents.values()) == {"0.12"}


def test_monthly_and_breakdown(spark):
    snap, commits, changes = history_frames(spark)
    months = {(r.repo, str(r.month)): (r.commits, r.fix_commits)
              for r in H.monthly_fix_ratio(commits).collect()}
    assert months[("r", "2023-05-01")] == (1, 1)
    assert months[("r", "2023-04-01")] == (1, 0)
    rules = {(r.repo, r.rule): r.commits for r in H.fix_keyword_breakdown(commits).collect()}
    assert rules[("r", "start_fix")] == 1 and rules[("r", "bug")] == 1 and rules[("r", "any")] == 2
    assert rules[("q", "space_fix")] == 0 and len(rules) == 8


def test_top_files_rank_ties_by_path(spark):
    rows = [("r", f"p{i}.java", "x", c, 1) for i, c in enumerate([3, 3, 1, 0, 5])]
    df = spark.createDataFrame(rows, "repo string, path string, filename string, fix_count long, size_bytes long")
    got = [(r.rank, r.path) for r in H.top_fix_files(df, k=3).orderBy("rank").collect()]
    assert got == [(1, "p4.java"), (2, "p0.java"), (3, "p1.java")]


def test_upsert_matches_batch_and_is_idempotent(spark, sf0001, scratch):
    first = {tuple(r) for r in history_jobs.fix_counts_upsert(spark, sf0001, root=scratch).collect()}
    again = {tuple(r) for r in history_jobs.fix_counts_upsert(spark, sf0001, root=scratch).collect()}
    assert first == again
    snap, commits, changes = (tables.source_snapshots(spark, sf0001), tables.commits(spark, sf0001),
                              tables.commit_changes(spark, sf0001))
    batch = {(r.repo, r.path): r.fix_count for r in H.fix_counts_per_file(snap, commits, changes).collect()}
    assert {(r[0], r[1]): r[2] for r in first} == batch
