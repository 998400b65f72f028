"""Session helpers: a default builder and lineage cutting.

Library operators never create a session themselves; ``build_session`` is for
command-line use and tests.  ``cut_lineage`` materialises a DataFrame that feeds
several downstream branches, using the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "namelens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Source files vary from bytes to megabytes: cap Arrow batches by size
        # as well as by row count before they reach the Python workers.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder when one is set.

    A reliable checkpoint survives the loss of executors; without a folder the
    DataFrame is returned unchanged and Spark recomputes it from its lineage.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own tables, on storage that all executors share.

    It lies under the session's checkpoint folder.  A session without one gets a folder
    in the user's home on the cluster's default file system; only a local session, whose
    executors run on this machine, uses the SQL warehouse folder.
    """
    base = checkpoint_dir(spark)
    if base is None and spark.sparkContext.master.split("[")[0] == "local":
        base = spark.conf.get("spark.sql.warehouse.dir")
    if base is None:
        jvm = spark.sparkContext._jvm
        files = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = files.getHomeDirectory().toString()
    return f"{base.rstrip('/')}/namelens-{name}-{uuid.uuid4().hex[:12]}"


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that stored() wrote
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, so it is computed once.

    A lost executor then costs no more than the reading of a file.  The shuffle files of the
    write go as soon as it ends; Spark would keep them until the driver collects its garbage,
    so that a job of many steps fills the disks with files that nobody reads again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run, once nothing reads them any more."""
    for df in tables:
        path = _folders.pop(df, None)
        if path:
            folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class reused:
    """Context manager that keeps a DataFrame cached while a block reads it
    several times, then releases it.  A lost cached block is recomputed from
    the lineage, so this only saves work; it never changes results."""

    def __init__(self, df: DataFrame):
        from pyspark import StorageLevel
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.unpersist()
