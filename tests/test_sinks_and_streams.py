import datetime as dt
import os

from pyspark.sql import functions as F

from namelens.operators import history as H
from namelens.plans import records_jobs
from namelens.sources import sinks, tables
from namelens.streaming import file_metrics as fm_stream
from namelens.streaming import fix_counts as fc_stream
from namelens.streaming import fix_windows

from conftest import bag


def test_csv_round_trip_many_files(spark, sf001, scratch):
    metrics = records_jobs.file_metrics(spark, sf001)
    back = records_jobs.metrics_csv_export(spark, sf001, path=os.path.join(scratch, "csv"))
    assert bag(back.collect()) == bag(metrics.collect())
    odd = spark.createDataFrame([("a,b", 'q"uote', None), ("", "line\nbreak\r\n", 1.0000000000000002),
                                 ("\\N", "\\n\\\\n\\\n ", 0.1), (None, "\\", 2.0)],
                                "s string, t string, d double").repartition(2)
    out = os.path.join(scratch, "odd")
    sinks.write_csv(odd, out)
    back = sinks.read_csv(spark, out, odd.schema)
    assert bag(back.collect()) == bag(odd.collect())


def test_metrics_export_keeps_names_with_line_breaks(spark, scratch):
    # Made up for the test: a file name that holds a line break.
    name = "A\n\\nB.java"
    records = [("r", out, f"{name}:getIt:x") for out in ("method_ids", "method_map")]
    spark.createDataFrame(records, tables.EXTRACT_RECORDS).write.parquet(f"{scratch}/extract_records.parquet")
    spark.createDataFrame([("r", f"{name}:2:10")], tables.FIX_COUNT_RECORDS).write.parquet(
        f"{scratch}/fix_count_records.parquet")
    assert [r.filename for r in records_jobs.metrics_csv_export(spark, scratch).collect()] == [name]


def test_colon_records_append(spark, scratch):
    df = spark.createDataFrame([("A.java", 3, 10)], "f string, n long, s long")
    out = os.path.join(scratch, "bugs")
    sinks.write_colon_records(df, ["f", "n", "s"], out)
    sinks.write_colon_records(df, ["f", "n", "s"], out, mode="append")
    assert [r.value for r in spark.read.text(out).collect()] == ["A.java:3:10", "A.java:3:10"]


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files in ``folder``, in row order."""
    rows = df.collect()
    step = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], df.schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:06d}"))
    return [os.path.join(folder, f"part{i:06d}") for i in range(0, len(rows), step)]


def stage(spark, parts_dirs, target, upto):
    """Expose the first ``upto`` part folders' files in the stream folder."""
    os.makedirs(target, exist_ok=True)
    for d in parts_dirs[:upto]:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                dst = os.path.join(target, os.path.basename(d) + "-" + name)
                if not os.path.exists(dst):
                    os.link(os.path.join(d, name), dst)


def test_weekly_windows_survive_restart(spark, sf0001, scratch):
    commits = tables.commits(spark, sf0001)
    # Repeat a few rows and add a row a year late, so both paths are exercised.
    late = commits.limit(3).withColumn("committed_at", F.col("committed_at") - F.expr("INTERVAL 365 DAYS")) \
        .withColumn("commit_id", F.concat(F.lit("late"), F.col("commit_id")))
    data = commits.unionByName(commits.limit(5)).unionByName(late)
    parts = split_into_files(spark, data, os.path.join(scratch, "parts"), 4)
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "state")
    stage(spark, parts, src, 2)
    fix_windows.fix_ratio_stream_windows(spark, sf0001, root=root, source=src)
    stage(spark, parts, src, len(parts))
    got = fix_windows.fix_ratio_stream_windows(spark, sf0001, root=root, source=src)
    again = fix_windows.fix_ratio_stream_windows(spark, sf0001, root=root, source=src)
    expected = fix_windows.weekly_counts(data)
    assert bag(got.collect()) == bag(expected.collect())
    assert bag(again.collect()) == bag(expected.collect())
    assert all(r.week_start.weekday() == 0 for r in got.collect())


def test_fix_counts_stream_equals_batch(spark, sf0001, scratch):
    commits = tables.commits(spark, sf0001)
    changes = tables.commit_changes(spark, sf0001)
    c_parts = split_into_files(spark, commits, os.path.join(scratch, "cparts"), 3)
    ch_parts = split_into_files(spark, changes, os.path.join(scratch, "chparts"), 3)
    c_src, ch_src = os.path.join(scratch, "c"), os.path.join(scratch, "ch")
    root = os.path.join(scratch, "state")
    # Changes arrive before their commits, then the rest of both.
    stage(spark, ch_parts, ch_src, 3)
    stage(spark, c_parts, c_src, 1)
    fc_stream.fix_counts_stream(spark, sf0001, root=root, commits_source=c_src, changes_source=ch_src)
    stage(spark, c_parts, c_src, 3)
    got = fc_stream.fix_counts_stream(spark, sf0001, root=root, commits_source=c_src,
                                      changes_source=ch_src)
    batch = H.fix_counts_per_file(tables.source_snapshots(spark, sf0001), commits, changes)
    assert bag(got.collect()) == bag(batch.select("repo", "path", "fix_count").collect())


def test_file_metrics_stream_equals_batch(spark, sf0001, scratch):
    extract = tables.extract_records(spark, sf0001)
    fixes = tables.fix_count_records(spark, sf0001)
    e_parts = split_into_files(spark, extract, os.path.join(scratch, "eparts"), 3)
    f_parts = split_into_files(spark, fixes, os.path.join(scratch, "fparts"), 2)
    e_src, f_src = os.path.join(scratch, "e"), os.path.join(scratch, "f")
    root = os.path.join(scratch, "state")
    stage(spark, e_parts, e_src, 1)
    stage(spark, f_parts, f_src, 2)
    fm_stream.file_metrics_stream(spark, sf0001, root=root, extract_source=e_src, fix_counts_source=f_src)
    stage(spark, e_parts, e_src, 3)
    got = fm_stream.file_metrics_stream(spark, sf0001, root=root, extract_source=e_src,
                                        fix_counts_source=f_src)
    assert bag(got.collect()) == bag(records_jobs.file_metrics(spark, sf0001).collect())


def test_keyed_table_versions_are_write_once(spark, scratch):
    from pyspark.sql import functions as F

    from namelens.sources.keyed_table import KeyedTable, read_if_present
    root = os.path.join(scratch, "counts")
    assert read_if_present(spark, root) is None
    table = KeyedTable(spark, root, ["k"])
    assert table.load(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), "first")
    # A folder left by an attempt that crashed before logging stays untouched.
    leftover = os.path.join(root, "v000002-crashed")
    spark.createDataFrame([("z", 9)], "k string, n long").write.parquet(leftover)

    def add(current, updates):
        joined = updates.alias("u").join(current.alias("c"), ["k"], "left")
        return joined.select("k", (F.coalesce(F.col("c.n"), F.lit(0)) + F.col("u.n")).alias("n"))

    updates = spark.createDataFrame([("b", 10), ("c", 5)], "k string, n long")
    assert table.merge(updates, "second", add)
    assert not table.merge(updates, "second", add)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 12), ("c", 5)]
    assert table.version() == 2
    assert os.path.isdir(leftover)
    assert len([f for f in os.listdir(root) if f.startswith("v")]) == 3


def test_batch_store_adds_each_batch_once(spark, scratch):
    from namelens.sources.keyed_table import BatchStore
    schema = "run string, output string, line string"
    store = BatchStore(spark, os.path.join(scratch, "lines"))
    assert store.read(spark.createDataFrame([], schema).schema).count() == 0
    lines = spark.createDataFrame([("r", "all_ids", "A.java:x"), ("r", "all_ids", "A.java:x")], schema)
    assert store.add(lines, "batch-0")
    assert not store.add(lines, "batch-0")
    assert store.add(lines.limit(1), "batch-1")
    assert store.read(lines.schema).count() == 3


def test_file_metrics_csv_output_keeps_every_row(spark, sf001, scratch):
    import glob

    from namelens.operators import metrics as M
    from namelens.plans import records_jobs
    from namelens.sources import sinks
    out = os.path.join(scratch, "metrics")
    df = records_jobs.file_metrics(spark, sf001, csv_path=out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ",".join(M.FILE_METRICS_COLUMNS)
    back = sinks.read_csv(spark, out, df.schema)
    assert bag(back.collect()) == bag(df.collect())


def test_fix_count_records_published_as_current_output(spark, sf0001, scratch):
    from namelens.plans import history_jobs
    from namelens.sources import records as R
    from namelens.sources.keyed_table import CurrentRecords
    root = os.path.join(scratch, "bugs")
    counts = history_jobs.fix_counts_per_file(spark, sf0001, records_root=root)
    history_jobs.fix_counts_per_file(spark, sf0001, records_root=root)
    current = CurrentRecords(spark, root).current()
    expected = bag((r.repo, r.filename, r.fix_count, r.size_bytes) for r in counts.collect())
    assert bag(R.bug_count_records(current).collect()) == expected
    assert len([f for f in os.listdir(root) if f.startswith("v")]) == 2


def test_scans_quarantine_rejected_lines(spark, sf001, scratch):
    from namelens.plans import history_jobs, records_jobs
    from namelens.sources import tables
    extract = tables.extract_records(spark, sf001)
    q = os.path.join(scratch, "ids-rejects")
    kept = records_jobs.scan_method_ids(spark, sf001, quarantine=q).count()
    rejects = spark.read.parquet(q)
    assert rejects.columns == ["run", "line", "reason"]
    assert rejects.where("reason IS NULL").count() == 0
    assert kept + rejects.count() == extract.where("output = 'method_ids'").count()
    q2 = os.path.join(scratch, "orphans")
    history_jobs.scan_commit_log(spark, sf001, quarantine=q2)
    commits = tables.commits(spark, sf001).select("repo", "commit_id")
    orphans = spark.read.parquet(q2)
    assert orphans.count() > 0
    assert orphans.join(commits, ["repo", "commit_id"], "left_semi").count() == 0


def test_a_batch_writes_only_the_files_it_touches(spark, scratch):
    """The rows that a second small batch adds to the results of both stateful jobs."""
    import glob

    from namelens.streaming.common import PROVIDER
    provider = spark.conf.get(PROVIDER)
    # Made up for the test: records of three files, then a late line for one of them.
    lines = [("r", out, f"{name}.java:getIt:x") for name in "ABC" for out in ("method_ids", "method_map")]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(scratch, name))
    record, bug = "run string, output string, line string", "run string, line string"
    write(lines, record, "e")
    write([("r", f"{name}.java:2:10") for name in "ABC"], bug, "f")
    run = lambda: fm_stream.file_metrics_stream(spark, scratch, root=os.path.join(scratch, "m"), extract_source=os.path.join(
        scratch, "e"), fix_counts_source=os.path.join(scratch, "f")).orderBy("filename").collect()
    run()
    write([("r", "method_ids", "B.java:getIt:late")], record, "e")
    assert [r.id_unique for r in run()] == [1, 2, 1]
    sizes = {spark.read.parquet(path).count() for path in glob.glob(os.path.join(scratch, "m", "files", "batch-*"))
             if spark.read.parquet(path).where("id_unique = 2").count()}
    assert sizes == {1}

    spark.createDataFrame([("r", f"{name}.java", 1, "") for name in "ABC"],
                          "repo string, path string, size_bytes long, content string").write.parquet(
        os.path.join(scratch, "source_snapshots.parquet"))
    commit = lambda i: spark.sql(f"""select 'r' repo, '{i}' commit_id, array('') parent_ids,
        timestamp'2024-01-01' authored_at, timestamp'2024-01-01' committed_at, 'fix' message""")
    changes = "repo string, commit_id string, path string, status string"
    run = lambda: fc_stream.fix_counts_stream(spark, scratch, root=os.path.join(scratch, "n"), commits_source=os.path.join(
        scratch, "c"), changes_source=os.path.join(scratch, "ch")).orderBy("path").collect()
    commit(1).write.parquet(os.path.join(scratch, "c"))
    write([("r", "1", f"{name}.java", "M") for name in "ABC"], changes, "ch")
    assert [r.fix_count for r in run()] == [1, 1, 1]
    commit(2).write.mode("append").parquet(os.path.join(scratch, "c"))
    write([("r", "2", "B.java", "M")], changes, "ch")
    assert [r.fix_count for r in run()] == [1, 2, 1]
    stored = spark.read.parquet(*glob.glob(os.path.join(scratch, "n", "changes", "batch-*")))
    assert stored.count() == 4
    assert spark.conf.get(PROVIDER) == provider
