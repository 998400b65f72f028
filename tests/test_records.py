from collections import Counter

from namelens.operators import metrics as M
from namelens.sources import records as R

from conftest import bag

EXTRACT_SCHEMA = "run string, output string, line string"
FIX_SCHEMA = "run string, line string"


def extract_df(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def test_method_id_parsing_rejects_odd_lines(spark):
    rows = [("r", "method_ids", "A.java:run:x"), ("r", "method_ids", "A.java:run:x"),
            ("r", "method_ids", ""), ("r", "method_ids", "A.java:run"),
            ("r", "method_ids", "A.java::x"), ("r", "method_ids", "A.java:a:b:c"),
            ("r", "method_ids", "Ä.java: spaced :ñame"), ("r", "method_map", "A.java:run:log")]
    df = extract_df(spark, rows)
    ok = bag(R.method_id_records(df).collect())
    assert ok == Counter({("r", "A.java", "run", "x"): 2, ("r", "Ä.java", " spaced ", "ñame"): 1})
    reasons = sorted(r.reason for r in R.method_id_rejects(df).collect())
    assert reasons == ["blank", "empty field", "fields=2", "fields=4"]


def test_bug_counts_drop_noise(spark):
    rows = [("r", "Already up-to-date."), ("r", "Already up to date."), ("r", "Already up-to-date!"),
            ("r", "A.java:3:100"), ("r", "A.java:3:100"), ("r", "B.java:x:1"), ("r", ":1:2"),
            ("r", "C.java:1:2:3")]
    df = spark.createDataFrame(rows, FIX_SCHEMA)
    kept = [r.line for r in R.drop_noise_lines(df).collect()]
    assert "Already up-to-date." not in kept and "Already up-to-date!" not in kept
    assert "Already up to date." in kept
    assert bag(R.bug_count_records(df).collect()) == Counter({("r", "A.java", 3, 100): 2})
    assert len(R.bug_count_rejects(df).collect()) == 4


def test_repair_fused_records(spark):
    rows = [("r", "all_ids", "A.java:ModeA.java:FASTA.java:x"), ("r", "all_ids", "B.java:y"),
            ("r", "all_ids", ""), ("r", "all_ids", "C.javax:y"), ("r", "all_ids", "D.java:a.b")]
    df = extract_df(spark, rows)
    got = sorted(tuple(r) for r in R.repair_fused_records(df).collect())
    assert got == [("r", "A.java", 1, "Mode"), ("r", "A.java", 2, "FAST"), ("r", "A.java", 3, "x"),
                   ("r", "B.java", 1, "y")]
    assert len(R.repair_fused_rejects(df).collect()) == 3


def test_identifier_lines_keep_fused_text(spark):
    df = extract_df(spark, [("r", "all_ids", "A.java:ModeA.java:FAST"), ("r", "all_ids", "nocolon")])
    rows = R.identifier_lines(df).collect()
    assert [(r.filename, r.name) for r in rows] == [("A.java", "ModeA.java")]


def join_shape_inputs(spark):
    # The hand-traced join case: four bug lines, four declarations, three calls.
    fix = spark.createDataFrame([("r", "A.java:1:100"), ("r", "A.java:0:200"), ("r", "B.java:3:50"),
                                 ("r", "C.java:2:70")], FIX_SCHEMA)
    ext = extract_df(spark, [
        ("r", "method_ids", "A.java:run:x"), ("r", "method_ids", "A.java:getName:y"),
        ("r", "method_ids", "B.java:run:x"), ("r", "method_ids", "D.java:run:x"),
        ("r", "method_map", "A.java:run:log"), ("r", "method_map", "C.java:run:log"),
        ("r", "method_map", "D.java:run:log")])
    return fix, ext


def metrics_of(fix, ext, **kw):
    return M.file_metrics(R.bug_fields(fix), R.method_id_fields(ext),
                          R.method_call_fields(ext), **kw)


def test_file_metrics_join_shape(spark):
    fix, ext = join_shape_inputs(spark)
    got = bag(metrics_of(fix, ext).collect())
    expected = bag([("r", "A.java", 1, 100, 5.0, 2, 3.0, 1, 10 / 3, 3),
                    ("r", "A.java", 0, 200, 5.0, 2, 3.0, 1, 10 / 3, 3)])
    assert got == expected


def test_left_variant_law_and_doubling(spark):
    fix, ext = join_shape_inputs(spark)
    left = metrics_of(fix, ext, how="left").collect()
    assert len(left) == 4
    complete = [r for r in left if all(v is not None for v in r)]
    assert bag(complete) == bag(metrics_of(fix, ext).collect())
    doubled = metrics_of(fix, ext.unionByName(ext)).collect()
    assert bag(doubled) == bag(metrics_of(fix, ext).collect())


def test_by_identifier_variant(spark):
    fix, ext = join_shape_inputs(spark)
    rows = metrics_of(fix, ext, name_field="identifier").collect()
    assert {r.id_avg for r in rows} == {1.0}
    assert {r.token_unique for r in rows} == {2}


def test_simple_metrics(spark):
    fix = spark.createDataFrame([("r", "A.java:1:9"), ("r", "A.java:1:9"), ("r", "Z.java:2:1")], FIX_SCHEMA)
    ext = extract_df(spark, [("r", "all_ids", "A.java:ab"), ("r", "all_ids", "A.java:ab"),
                             ("r", "all_ids", "A.java:ModeA.java:FAST")])
    rows = M.simple_metrics(R.bug_fix_lines(fix), R.identifier_lines(ext)).collect()
    assert bag(rows) == bag([("r", "A.java", 1, (2 + 2 + 10) / 3, 2)] * 2)


def test_distinct_records_idempotent(spark):
    ext = extract_df(spark, [("r", "all_ids", "A.java:x"), ("r", "all_ids", "A.java:x"),
                             ("r", "all_ids", "A.java:X"), ("r", "all_ids", "")])
    once = R.distinct_records(ext)
    assert once.count() == 3
    assert bag(R.distinct_records(once).collect()) == bag(once.collect())


def test_pool_runs_tags_and_keeps_every_row(spark):
    from namelens.operators.metrics import pool_runs
    a = spark.createDataFrame([("x", "A.java", 1), ("x", "A.java", 1)], "run string, filename string, n long")
    b = spark.createDataFrame([("B.java", 2)], "filename string, n long")
    pooled = pool_runs({"jsoup": a, "junit": b})
    assert pooled.columns == ["run", "filename", "n"]
    assert sorted(tuple(r) for r in pooled.collect()) == [
        ("jsoup", "A.java", 1), ("jsoup", "A.java", 1), ("junit", "B.java", 2)]


def test_inconsistent_names(spark):
    """Spellings of one name, in one file and over several; made-up names."""
    from namelens.operators.vocabulary import inconsistent_names
    rows = [("r", "A.java", "userName"), ("r", "A.java", "user_name"), ("r", "A.java", "userName"),
            ("r", "B.java", "username"), ("r", "B.java", "id"), ("r", "C.java", "__"), ("r", "C.java", "_"),
            ("s", "A.java", "userName"), ("s", "A.java", "Äb"), ("s", "A.java", "äb")]
    got = inconsistent_names(spark.createDataFrame(rows, "run string, filename string, name string")).collect()
    assert [tuple(r) for r in got] == [("r", "username", ["userName", "user_name", "username"], 2, 1)]
