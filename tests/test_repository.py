"""The end-to-end job against the record route it replaces, and path keying."""

from collections import Counter

from namelens.operators import extraction as X
from namelens.operators import history as H
from namelens.operators import metrics as M
from namelens.plans import repository
from namelens.sources import records as R
from namelens.sources import tables


def rows_of(df, columns):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.select(*columns).collect())


def test_repository_metrics_equals_record_route(spark, sf001):
    """Writing the extractor and fix-counter records as text, parsing them back
    and running the record-based metrics job gives the one-plan result."""
    snap = tables.source_snapshots(spark, sf001)
    commits = tables.commits(spark, sf001)
    changes = tables.commit_changes(spark, sf001)
    pruned = X.pruned_nodes(H.java_files(snap))
    extract = X.name_records(pruned)
    fix_lines = (H.bug_count_lines(H.fix_counts_per_file(snap, commits, changes))
                 .withColumnRenamed("repo", "run"))
    via_records = M.file_metrics(R.bug_fields(fix_lines), R.method_id_fields(extract),
                                 R.method_call_fields(extract))
    direct = repository.repository_metrics_frames(snap, commits, changes)
    columns = M.FILE_METRICS_COLUMNS
    got = rows_of(direct, columns)
    assert got == rows_of(via_records, columns)
    assert sum(got.values()) > 0


def test_path_keying_splits_shared_basenames(spark):
    # Two made-up files that share a basename, with one fix commit on each.
    utils_a = "class Utils { void run() { int a = 0; go(); } }"
    utils_b = "class Utils { void longerName() { int b = 0, c = 1; stop(); stop(); } }"
    snap = spark.createDataFrame(
        [("r", "a/Utils.java", len(utils_a), utils_a), ("r", "b/Utils.java", len(utils_b), utils_b)],
        tables.SOURCE_SNAPSHOTS)
    import datetime as dt
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame(
        [("r", "1" * 40, [], t, t, "fix a"), ("r", "2" * 40, [], t, t, "bug in b"),
         ("r", "3" * 40, [], t, t, "bug in b again")], tables.COMMITS)
    changes = spark.createDataFrame(
        [("r", "1" * 40, "a/Utils.java", "M"), ("r", "2" * 40, "b/Utils.java", "M"),
         ("r", "3" * 40, "b/Utils.java", "M")], tables.COMMIT_CHANGES)
    by_path = {r.path: r for r in
               repository.repository_metrics_frames(snap, commits, changes, key="path").collect()}
    assert set(by_path) == {"a/Utils.java", "b/Utils.java"}
    a, b = by_path["a/Utils.java"], by_path["b/Utils.java"]
    assert (a.filename, a.bug_fixes, a.id_unique, a.method_unique, a.id_avg) == \
        ("Utils.java", 1, 1, 1, 3.0)
    assert (b.filename, b.bug_fixes, b.id_unique, b.method_unique, b.id_avg) == \
        ("Utils.java", 2, 2, 1, 10.0)
    pooled = repository.repository_metrics_frames(snap, commits, changes).collect()
    assert sorted(r.bug_fixes for r in pooled) == [1, 2]
    assert {(r.id_unique, r.method_unique, r.id_avg) for r in pooled} == {(3, 2, 23 / 3)}


def test_path_keying_agrees_where_basenames_are_unique(spark, sf001):
    snap = tables.source_snapshots(spark, sf001)
    commits = tables.commits(spark, sf001)
    changes = tables.commit_changes(spark, sf001)
    shared = {(r.repo, r.filename) for r in H.basename_collisions(snap).collect()}
    metric_columns = ["run", "filename", "bug_fixes", "file_size", *M.METRIC_COLUMNS]
    by_path = repository.repository_metrics_frames(snap, commits, changes, key="path")
    by_name = repository.repository_metrics_frames(snap, commits, changes)
    keep = lambda rows: Counter(r for r in rows if (r[0], r[1]) not in shared)
    assert keep(rows_of(by_path, metric_columns).elements()) == \
        keep(rows_of(by_name, metric_columns).elements())
    assert by_path.count() >= by_name.count()
