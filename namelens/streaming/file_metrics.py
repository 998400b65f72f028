"""The metrics table kept current from streams of extractor and fix-counter lines.

The stream keeps a state for each file, that is, each (run, basename): sums of name lengths,
the distinct pairs of names, and the file's bug records.  A batch updates the files of its
own lines and adds their new rows to the result; neither earlier lines nor the rows of other
files are read again.  A late line therefore changes its file's metrics as if it had come
first, and the final table equals the batch job over the same lines.

The result holds every version of a file's row with the number of its batch, and readers take
the latest.  A replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.functions.names import name_length, name_tokens
from namelens.operators import metrics as M
from namelens.session import work_dir
from namelens.sources import records as R
from namelens.sources import tables
from namelens.sources.keyed_table import BatchStore
from namelens.streaming.common import run_available, table_stream

KEY = ["run", "filename"]
FILE_ROWS = """run string, filename string, bugs array<struct<bug_fixes: bigint, file_size: bigint>>,
    id_avg double, id_unique bigint, method_avg double, method_unique bigint,
    token_avg double, token_unique bigint, batch bigint"""


def record_stream(extract: DataFrame, fix_counts: DataFrame) -> DataFrame:
    """Valid lines of both streams: run, filename and either a declaration, a call or a bug."""
    pair = lambda last: F.struct("method", F.col(last).alias("name"))
    null = F.lit(None)
    ids = R.method_id_fields(extract).select(*KEY, pair("identifier").alias("declaration"), null.alias("call"), null.alias("bug"))
    calls = R.method_call_fields(extract).select(*KEY, null.alias("declaration"), pair("callee").alias("call"), null.alias("bug"))
    bugs = R.bug_fields(fix_counts).select(*KEY, null.alias("declaration"), null.alias("call"),
                                           F.struct("bug_fixes", "file_size").alias("bug"))
    return ids.unionByName(calls).unionByName(bugs)


def file_rows(records: DataFrame) -> DataFrame:
    """The bug records and metrics of each file; as a stream, those of files with new lines."""
    tokens = name_tokens("declaration.method")
    lengths = F.aggregate(F.transform(tokens, name_length), F.lit(0), lambda a, b: a + b)
    files = records.groupBy(*KEY).agg(
        F.collect_list("bug").alias("bugs"),
        F.avg(name_length("declaration.method")).alias("id_avg"), F.collect_set("declaration").alias("declarations"),
        F.avg(name_length("call.name")).alias("method_avg"), F.collect_set("call").alias("calls"),
        F.sum(F.when(F.col("declaration").isNotNull(), F.size(tokens))).alias("n_tokens"),
        F.sum(F.when(F.col("declaration").isNotNull(), lengths)).alias("token_length"))
    methods = F.array_distinct(F.transform("declarations", lambda pair: pair["method"]))
    count = lambda values: F.size(values).cast("long")
    return files.select(
        *KEY, "bugs", "id_avg", count("declarations").alias("id_unique"), "method_avg", count("calls").alias("method_unique"),
        F.try_divide("token_length", "n_tokens").alias("token_avg"),
        count(F.array_distinct(F.flatten(F.transform(methods, name_tokens)))).alias("token_unique"))


def current_metrics(rows: DataFrame) -> DataFrame:
    """The metrics table from the latest row of each file; files that lack a metric drop out."""
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in KEY]), "batch").alias("row"))
    return (latest.select(*KEY, "row.*").where("id_unique > 0 and method_unique > 0 and token_unique > 0")
            .select("*", F.inline("bugs")).select(*M.FILE_METRICS_COLUMNS))


def file_metrics_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                        extract_source: str | None = None,
                        fix_counts_source: str | None = None) -> DataFrame:
    """Run the stream over everything available and return the metrics table."""
    base = root or work_dir(spark, "file-metrics-stream")
    extract = table_stream(spark, tables_dir, "extract_records", tables.EXTRACT_RECORDS,
                           extract_source)
    fixes = table_stream(spark, tables_dir, "fix_count_records", tables.FIX_COUNT_RECORDS,
                         fix_counts_source)
    store = BatchStore(spark, f"{base}/files")

    def absorb(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"batch-{batch_id}")

    writer = file_rows(record_stream(extract, fixes)).writeStream.outputMode("update").foreachBatch(absorb)
    run_available(spark, writer, f"{base}/checkpoint")
    return current_metrics(store.read(spark.createDataFrame([], FILE_ROWS).schema))
