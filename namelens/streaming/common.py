"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Keep large operator state off the JVM heap (RocksDB state store) for queries that
    start within the block; the session's own setting comes back afterwards."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``glob``) read as a
    stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 source: str | None = None) -> DataFrame:
    """A raw table read as a stream: the table's file or its folder of part files in
    ``tables_dir``, or every file arriving in the folder ``source``."""
    if source:
        return read_stream(spark, source, schema)
    # A stream reads folders only; a pattern also stands for a single file.
    return read_stream(spark, f"{tables_dir}/{name}.parque[t]", schema)


def run_available(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now, then stop.  Progress is kept in
    ``checkpoint``, so a later call resumes where this one ended."""
    with rocksdb_state(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
