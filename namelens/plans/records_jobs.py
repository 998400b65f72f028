"""Jobs over the extractor and fix-counter records.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.operators import call_graph
from namelens.operators import metrics as M
from namelens.operators import quality as Q
from namelens.operators import vocabulary as V
from namelens.sources import records as R
from namelens.session import stored, work_dir
from namelens.sources import sinks, tables
from namelens.sources.files import text_lines


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.extract_records(spark, tables_dir)


def _fix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.fix_count_records(spark, tables_dir)


def scan_method_ids(spark: SparkSession, tables_dir: str,
                    quarantine: str | None = None) -> DataFrame:
    """Declaration records (run, filename, method, identifier); rejected lines
    go, with run and reason, to the ``quarantine`` folder, by default a fresh work folder."""
    extract = _extract(spark, tables_dir)
    sinks.quarantine(R.method_id_rejects(extract), quarantine or work_dir(spark, "method-id-rejects"))
    return R.method_id_records(extract)


def scan_method_calls(spark: SparkSession, tables_dir: str,
                      quarantine: str | None = None) -> DataFrame:
    """Call records (run, filename, method, callee); rejected lines as above."""
    extract = _extract(spark, tables_dir)
    sinks.quarantine(R.method_call_rejects(extract), quarantine or work_dir(spark, "method-call-rejects"))
    return R.method_call_records(extract)


def scan_bug_counts(spark: SparkSession, tables_dir: str,
                    quarantine: str | None = None) -> DataFrame:
    """Bug records (run, filename, bug_fixes, file_size), noise removed; lines
    that are neither noise nor records go to ``quarantine``."""
    fix_counts = _fix_counts(spark, tables_dir)
    sinks.quarantine(R.bug_count_rejects(fix_counts), quarantine or work_dir(spark, "bug-count-rejects"))
    return R.bug_count_records(fix_counts)


def scan_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``all_ids`` lines as (run, filename, name, line), fused lines as written."""
    return R.identifier_lines(_extract(spark, tables_dir))


def repair_fused_records(spark: SparkSession, tables_dir: str,
                         quarantine: str | None = None) -> DataFrame:
    """One (run, filename, pos, name) row per declared name of ``all_ids``;
    lines that cannot be split go to ``quarantine``."""
    extract = _extract(spark, tables_dir)
    sinks.quarantine(R.repair_fused_rejects(extract), quarantine or work_dir(spark, "fused-rejects"))
    return R.repair_fused_records(extract)


def filter_noise_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fix-counter lines without the checkout-update noise."""
    return R.drop_noise_lines(_fix_counts(spark, tables_dir))


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (run, output, line) extractor lines."""
    return R.distinct_records(_extract(spark, tables_dir))


def _inputs(spark: SparkSession, tables_dir: str):
    extract = _extract(spark, tables_dir)
    return (R.bug_fields(_fix_counts(spark, tables_dir)),
            R.method_id_fields(extract), R.method_call_fields(extract))


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bug record joined to the six naming metrics of its file."""
    return M.file_metrics(*_inputs(spark, tables_dir))


def file_metrics(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The metrics table, also written to ``csv_path`` as comma-separated text.

    The text has a header in every file and one file per partition, so no row is
    lost.  By default it goes to a fresh work folder.
    """
    out = stored(metrics_table(spark, tables_dir), "metrics")
    sinks.write_csv(out, csv_path or work_dir(spark, "file-metrics"), header=True)
    return out


def metrics_from_text_files(files: DataFrame) -> DataFrame:
    """The metrics table from the text files that the extractor and the fix counter left.

    ``files`` has a row (run, output, folder) for each file, or folder of files: the output
    is ``method_ids``, ``method_map`` or ``bugs``.  Runs keep their names as given.
    """
    lines = stored(text_lines(files.select("run", "output", "folder")), "record-lines")
    return M.file_metrics(R.bug_fields(lines.where("output = 'bugs'")),
                          R.method_id_fields(lines), R.method_call_fields(lines))


def file_metrics_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``file_metrics``, keeping every bug record with null metrics."""
    return M.file_metrics(*_inputs(spark, tables_dir), how="left")


def file_metrics_by_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``file_metrics``, with id_avg and the token metrics measured on the
    declared identifier instead of the enclosing method name."""
    return M.file_metrics(*_inputs(spark, tables_dir), name_field="identifier")


def _id_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.method_id_fields(_extract(spark, tables_dir))


def _call_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.method_call_fields(_extract(spark, tables_dir))


def id_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.id_avg(_id_fields(spark, tables_dir))


def id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.id_unique(_id_fields(spark, tables_dir))


def method_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.method_avg(_call_fields(spark, tables_dir))


def method_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.method_unique(_call_fields(spark, tables_dir))


def token_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.token_avg(_id_fields(spark, tables_dir))


def token_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.token_unique(_id_fields(spark, tables_dir))


def simple_avg_len(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.simple_avg_len(scan_identifiers(spark, tables_dir))


def simple_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.simple_unique(scan_identifiers(spark, tables_dir))


def simple_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dormant two-metric table: bug records with avg_len and unique."""
    return M.simple_metrics(R.bug_fix_lines(_fix_counts(spark, tables_dir)),
                            scan_identifiers(spark, tables_dir))


def name_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct method, identifier and callee name with its tokens."""
    from namelens.functions.names import name_tokens as tokens
    names = R.record_names(_extract(spark, tables_dir)).select("name").distinct()
    return names.select("name", tokens("name").alias("tokens"))


def _records(spark: SparkSession, tables_dir: str):
    extract = _extract(spark, tables_dir)
    return R.method_id_fields(extract), R.method_call_fields(extract)


def callee_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and callee: calls, files and distinct calling methods."""
    return V.callee_frequency(_call_fields(spark, tables_dir))


def caller_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calling method: call edges and distinct callees."""
    return V.caller_fan_out(_call_fields(spark, tables_dir))


def token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and token of identifiers and callees: occurrences and files."""
    return V.token_vocabulary(*_records(spark, tables_dir))


def name_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and role (method, identifier, callee): records per name length."""
    return V.name_length_histogram(*_records(spark, tables_dir))


def inconsistent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that a run spells in several ways."""
    ids, calls = _id_fields(spark, tables_dir), _call_fields(spark, tables_dir)
    names = [df.select("run", "filename", F.explode(F.array("method", last)).alias("name"))
             for df, last in ((ids, "identifier"), (calls, "callee"))]
    return V.inconsistent_names(names[0].union(names[1]))


def method_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance of every method name in its run's call graph."""
    return call_graph.method_rank(_call_fields(spark, tables_dir))


def fix_prone_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in names that go with more bug fixes than file sizes explain."""
    return V.fix_prone_words(*_records(spark, tables_dir), R.bug_fields(_fix_counts(spark, tables_dir)))


def unusual_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How foreign each file's names are to the rest of its run, per bug record."""
    return V.unusual_names(*_records(spark, tables_dir), R.bug_fields(_fix_counts(spark, tables_dir)))


def pooled_vocabulary(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct name tokens of every two runs, together and in common.

    The summary of each run is appended to the table at ``path``, by default a fresh work
    folder, and the runs are pooled from that table.  Runs of other projects can be added to
    it without reading these records again.
    """
    path = path or work_dir(spark, "vocabularies")
    sinks.write_table(V.vocabulary_sketches(*_records(spark, tables_dir)), path, mode="append")
    return V.pooled_vocabulary(spark.read.parquet(path))


def approx_token_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct name tokens per run."""
    return V.approx_token_unique(*_records(spark, tables_dir))


def records_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, malformed, fused and repeated lines per run and output."""
    return Q.records_quality_report(_extract(spark, tables_dir), _fix_counts(spark, tables_dir))


def metrics_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the metrics table as comma-separated text with a header in every
    file, then read it back with explicit types: the same bag of rows."""
    from pyspark.sql import types as T
    out = path or work_dir(spark, "metrics-csv")
    file_metrics(spark, tables_dir, csv_path=out)
    schema = T.StructType([
        T.StructField("run", T.StringType()), T.StructField("filename", T.StringType()),
        T.StructField("bug_fixes", T.LongType()), T.StructField("file_size", T.LongType()),
        T.StructField("id_avg", T.DoubleType()), T.StructField("id_unique", T.LongType()),
        T.StructField("method_avg", T.DoubleType()), T.StructField("method_unique", T.LongType()),
        T.StructField("token_avg", T.DoubleType()), T.StructField("token_unique", T.LongType())])
    return sinks.read_csv(spark, out, schema, header=True)
