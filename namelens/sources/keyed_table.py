"""A versioned, keyed Parquet table with idempotent batch merges.

Each merge writes a complete new version into a folder of its own (named by
version and a random suffix, never reused) and then records the batch id and
that folder in a small log table.  A batch id already in the log is skipped,
so re-running a merge (after a failure or by mistake) changes nothing; a crash
between the two writes leaves an unreferenced folder that no reader sees.
Nothing is ever overwritten or deleted.  Readers see the version the log
names last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("folder", T.StringType()),
])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there.
    Any other failure (permissions, corrupt files) is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class KeyedTable:
    """Table keyed by ``key`` columns, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)

    def _applied(self) -> list[tuple[str, int, str]]:
        # The log holds one small row per merged batch.
        log = read_if_present(self.spark, f"{self.root}/_log", _LOG_SCHEMA)
        return [] if log is None else [(r.batch_id, r.version, r.folder) for r in log.collect()]

    def version(self) -> int:
        return max((v for _, v, _ in self._applied()), default=0)

    def read(self) -> DataFrame:
        applied = self._applied()
        if not applied:
            raise LookupError(f"no version of {self.root} has been written")
        _, _, folder = max(applied, key=lambda entry: entry[1])
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def _commit(self, df: DataFrame, batch_id: str) -> bool:
        applied = self._applied()
        if any(b == batch_id for b, _, _ in applied):
            return False
        v = max((v for _, v, _ in applied), default=0) + 1
        folder = f"v{v:06d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        (self.spark.createDataFrame([(batch_id, v, folder)], _LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_log"))
        return True

    def load(self, df: DataFrame, batch_id: str) -> bool:
        """Write the first version; a no-op when ``batch_id`` was applied."""
        return self._commit(df, batch_id)

    def merge(self, updates: DataFrame, batch_id: str,
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Upsert ``updates``: ``combine(current, updates)`` returns the rows
        for the keys of ``updates``; all other current rows are kept."""
        if any(b == batch_id for b, _, _ in self._applied()):
            return False
        current = self.read()
        changed = combine(current, updates)
        untouched = current.join(updates.select(*self.key).distinct(), self.key, "left_anti")
        return self._commit(untouched.unionByName(changed), batch_id)

    def replace(self, df: DataFrame, batch_id: str) -> bool:
        """Make ``df`` the whole table (once per ``batch_id``)."""
        return self._commit(df, batch_id)


class BatchStore:
    """Append-only store of micro-batches under ``root``.

    Each batch is written once, into a folder of its own that is named for it; a batch that
    is already complete is skipped, so a replay adds nothing.  Folders of attempts that failed
    are never read.  Adding a batch costs the same however many there are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self, names: str) -> list[str]:
        """Folders whose name matches and whose write has ended, which Spark marks by a file."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{names}/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [mark.getPath().getParent().toString() for mark in files.globStatus(path) or []]

    def add(self, df: DataFrame, batch_id: str) -> bool:
        if self._complete(f"{batch_id}.*"):
            return False
        df.write.mode("errorifexists").parquet(f"{self.root}/{batch_id}.{uuid.uuid4().hex[:12]}")
        return True

    def read(self, schema: T.StructType) -> DataFrame:
        """Every complete batch, as one DataFrame with ``schema``."""
        folders = self._complete("*")
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class CurrentRecords:
    """Text records under ``root`` whose latest publication is the current output.

    Each publication is written to a fresh folder, partitioned by ``run``, and
    logged once complete; readers see only the latest.  Earlier publications
    are superseded, never deleted, so a failed write never loses the current
    output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _logged(self) -> list[tuple[int, str]]:
        log = read_if_present(self.spark, f"{self.root}/_log", _LOG_SCHEMA)
        return [] if log is None else [(r.version, r.folder) for r in log.collect()]

    def publish(self, lines: DataFrame) -> str:
        """Write (run, line) rows as text, one folder per run; returns the folder."""
        v = max((v for v, _ in self._logged()), default=0) + 1
        folder = f"v{v:06d}-{uuid.uuid4().hex[:12]}"
        (lines.select("run", "line").write.mode("errorifexists").partitionBy("run")
         .text(f"{self.root}/{folder}"))
        (self.spark.createDataFrame([(folder, v, folder)], _LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_log"))
        return folder

    def current(self) -> DataFrame:
        """(run, line) of the latest publication."""
        logged = self._logged()
        if not logged:
            raise LookupError(f"nothing has been published under {self.root}")
        _, folder = max(logged)
        return (self.spark.read.schema("value string, run string").text(f"{self.root}/{folder}")
                .select("run", F.col("value").alias("line")))
