"""Each query against its reference SQL, run by DuckDB over the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from namelens.operators import history as H
from namelens.operators import metrics as M
from namelens.operators import quality as Q
from namelens.operators import stats as S
from namelens.operators import vocabulary as V
from namelens.plans import history_jobs, records_jobs, stats_jobs
from namelens.sources import records as R
from namelens.streaming import fix_windows

TABLES = ["source_snapshots", "commits", "commit_changes", "extract_records", "fix_count_records"]

CASES = [
    (records_jobs.file_metrics, M.FILE_METRICS_SQL),
    (records_jobs.file_metrics_left, M.FILE_METRICS_LEFT_SQL),
    (records_jobs.file_metrics_by_identifier, M.FILE_METRICS_BY_IDENTIFIER_SQL),
    (records_jobs.id_avg, M.ID_AVG_SQL),
    (records_jobs.id_unique, M.ID_UNIQUE_SQL),
    (records_jobs.method_avg, M.METHOD_AVG_SQL),
    (records_jobs.method_unique, M.METHOD_UNIQUE_SQL),
    (records_jobs.token_avg, M.TOKEN_AVG_SQL),
    (records_jobs.token_unique, M.TOKEN_UNIQUE_SQL),
    (records_jobs.simple_avg_len, M.SIMPLE_AVG_LEN_SQL),
    (records_jobs.simple_unique, M.SIMPLE_UNIQUE_SQL),
    (records_jobs.simple_metrics, M.SIMPLE_METRICS_SQL),
    (records_jobs.callee_frequency, V.CALLEE_FREQUENCY_SQL),
    (records_jobs.caller_fan_out, V.CALLER_FAN_OUT_SQL),
    (records_jobs.token_vocabulary, V.TOKEN_VOCABULARY_SQL),
    (records_jobs.name_length_histogram, V.NAME_LENGTH_HISTOGRAM_SQL),
    (records_jobs.approx_token_unique, V.APPROX_TOKEN_UNIQUE_SQL),
    (records_jobs.fix_prone_words, V.FIX_PRONE_WORDS_SQL),
    (records_jobs.unusual_names, V.UNUSUAL_NAMES_SQL),
    (records_jobs.pooled_vocabulary, V.POOLED_VOCABULARY_SQL),
    (history_jobs.fix_survival, H.FIX_SURVIVAL_SQL),
    (records_jobs.records_quality_report, Q.RECORDS_QUALITY_REPORT_SQL),
    (history_jobs.scan_commit_log, H.COMMIT_LOG_SQL),
    (history_jobs.filter_fix_commits, H.FILTER_FIX_COMMITS_SQL),
    (history_jobs.filter_fix_commits_custom, H.FILTER_FIX_COMMITS_CUSTOM_SQL),
    (history_jobs.fix_commit_paths, H.FIX_COMMIT_PATHS_SQL),
    (history_jobs.folder_fix_totals, H.FOLDER_FIX_TOTALS_SQL),
    (history_jobs.files_fixed_together, H.FILES_FIXED_TOGETHER_SQL),
    (records_jobs.inconsistent_names, V.INCONSISTENT_NAMES_SQL),
    (history_jobs.fix_counts_per_file, H.FIX_COUNTS_PER_FILE_SQL),
    (history_jobs.fixes_on_missing_files, H.FIXES_ON_MISSING_FILES_SQL),
    (history_jobs.fix_keyword_breakdown, H.FIX_KEYWORD_BREAKDOWN_SQL),
    (history_jobs.top_fix_files, H.TOP_FIX_FILES_SQL),
    (history_jobs.basename_collisions, H.BASENAME_COLLISIONS_SQL),
    (history_jobs.monthly_fix_ratio, H.MONTHLY_FIX_RATIO_SQL),
    (history_jobs.fix_commit_ratio, H.FIX_COMMIT_RATIO_SQL),
    (history_jobs.commit_log_quality, H.COMMIT_LOG_QUALITY_SQL),
    (stats_jobs.corr_pearson, S.pearson_sql(M.FILE_METRICS_SQL)),
    (stats_jobs.metric_midranks, S.midranks_sql(M.FILE_METRICS_SQL)),
    (stats_jobs.corr_spearman, S.spearman_sql(M.FILE_METRICS_SQL)),
    (stats_jobs.ols_simple, S.simple_line_sql(M.FILE_METRICS_SQL)),
    (stats_jobs.correlations_per_run, S.correlations_by_group_sql(M.FILE_METRICS_SQL)),
    (records_jobs.scan_method_ids, R.METHOD_ID_RECORDS_SQL),
    (records_jobs.scan_method_calls, R.METHOD_CALL_RECORDS_SQL),
    (records_jobs.scan_bug_counts, R.BUG_COUNT_RECORDS_SQL),
    (records_jobs.scan_identifiers, R.IDENTIFIER_RECORDS_SQL),
    (records_jobs.filter_noise_lines, R.NOISE_FREE_LINES_SQL),
    (records_jobs.distinct_records, R.DISTINCT_RECORDS_SQL),
    (records_jobs.name_tokens, M.NAME_TOKENS_SQL),
    (history_jobs.scan_source_files, H.SOURCE_FILES_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, folder).collect())
    expected = Counter(tuple(norm(x) for x in r) for r in duck(sql, folder))
    assert got == expected


def test_weekly_windows_batch_matches_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from namelens.sources import tables
    got = Counter(tuple(norm(x) for x in r)
                  for r in fix_windows.weekly_counts(tables.commits(spark, folder)).collect())
    expected = Counter(tuple(norm(x) for x in r) for r in duck(H.WEEKLY_FIX_RATIO_SQL, folder))
    assert got == expected


def test_empty_fields_count_as_records(spark, scratch):
    """Three-field lines with empty fields are records for the metric and
    vocabulary jobs (only the scans reject them); made-up lines."""
    from namelens.sources import tables
    extract = [("r", "method_ids", "A.java::x"), ("r", "method_ids", "A.java:getName:"),
               ("r", "method_ids", "A.java:getName:y"), ("r", "method_ids", ":m:z"),
               ("r", "method_map", "A.java::go"), ("r", "method_map", "A.java:run:"),
               ("r", "method_map", ":m:go"), ("r", "all_ids", "A.java:x"), ("r", "method_ids", "")]
    fixes = [("r", "Already up-to-date."), ("r", "A.java:2:10"), ("r", ":1:5"), ("r", "A.java:x:1")]
    data = {"extract_records": extract, "fix_count_records": fixes, "source_snapshots": [],
            "commits": [], "commit_changes": []}
    for name, rows in data.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for job, sql in [(records_jobs.file_metrics, M.FILE_METRICS_SQL),
                     (records_jobs.file_metrics_left, M.FILE_METRICS_LEFT_SQL),
                     (records_jobs.id_avg, M.ID_AVG_SQL), (records_jobs.token_unique, M.TOKEN_UNIQUE_SQL),
                     (records_jobs.callee_frequency, V.CALLEE_FREQUENCY_SQL),
                     (records_jobs.caller_fan_out, V.CALLER_FAN_OUT_SQL),
                     (records_jobs.token_vocabulary, V.TOKEN_VOCABULARY_SQL),
                     (records_jobs.name_length_histogram, V.NAME_LENGTH_HISTOGRAM_SQL),
                     (records_jobs.approx_token_unique, V.APPROX_TOKEN_UNIQUE_SQL),
                     (records_jobs.name_tokens, M.NAME_TOKENS_SQL),
                     (records_jobs.scan_method_ids, R.METHOD_ID_RECORDS_SQL),
                     (records_jobs.scan_bug_counts, R.BUG_COUNT_RECORDS_SQL)]:
        got = Counter(tuple(norm(x) for x in r) for r in job(spark, scratch).collect())
        expected = Counter(tuple(norm(x) for x in r) for r in duck(sql, scratch))
        assert got == expected, job.__name__
    metrics = records_jobs.file_metrics(spark, scratch).collect()
    assert sorted((r.filename, r.id_unique, r.method_unique) for r in metrics) == [("", 1, 1), ("A.java", 3, 2)]
    assert len(records_jobs.scan_method_ids(spark, scratch).collect()) == 1
