"""Files in folders as tables: which files there are, and the lines of text files.

Spark's own file sources leave out empty files, names that start with ``_`` or ``.`` and a
leading byte-order mark.  These readers keep all of them.

Both take a table of places: a column ``folder`` and any other columns, such as the project
a folder belongs to, which are repeated for each file or line.  A place may also be a single
file.  Executors open the folders with ``pyarrow.fs``, so these must lie on storage that all
of them reach: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_BYTES = 16 * 1024 * 1024  # part of a text file that one task reads at a time
_LINE_END = re.compile(rb"\r\n|\r|\n")


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    if "://" not in folder:
        # Hadoop writes local folders as 'file:/folder'.
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:").rstrip("/")
    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


def _spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows to all tasks; few small rows would otherwise end up in one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _listed(rows: DataFrame, deep: bool) -> DataFrame:
    """Replace each folder, a row without a size, by what it holds."""
    schema = rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, str, int | None]] = []
            for i, (folder, path, size) in enumerate(zip(*(c.to_pylist() for c in batch.columns[-3:]))):
                if size is not None:
                    found.append((i, path, size))
                    continue
                system, root = open_folder(folder)
                place = system.get_file_info(f"{root}/{path}" if path else root)
                if place.is_file:
                    found.append((i, path, place.size))
                    continue
                for entry in system.get_file_info(pyarrow.fs.FileSelector(place.path, recursive=deep)):
                    if entry.is_file or not deep:
                        found.append((i, entry.path[len(root) + 1:], entry.size if entry.is_file else None))
            kept = batch.take(pa.array([f[0] for f in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:-2], pa.array([f[1] for f in found], pa.string()),
                 pa.array([f[2] for f in found], pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)


def files_in(places: DataFrame) -> DataFrame:
    """Every file at any depth: the columns of ``places``, path below the folder and file_size.

    The first two levels are listed folder by folder and their folders dealt to all tasks
    again, so one large tree is walked by many.  For a place that is a file, path is empty.
    """
    others = [c for c in places.columns if c != "folder"]
    rows = places.select(*others, F.col("folder").cast("string").alias("folder"), F.lit("").alias("path"),
                         F.lit(None).cast("long").alias("file_size"))
    for deep in (False, False, True):
        rows = _listed(_spread(rows, "folder", "path"), deep)
    return rows


def lines_of_part(file: pa.NativeFile, start: int, end: int, line_end: re.Pattern[bytes] = _LINE_END) -> list[bytes]:
    """The lines that begin in this part of a file; the last one may go on after it."""
    before = max(start - 1, 0)
    data = file.read_at(end - before, before)
    first = 0
    if start:
        earlier = line_end.search(data)
        if earlier is None or before + earlier.end() >= end:
            return []
        first = earlier.end()
    parts, at = [data[first:]], end
    last = line_end.search(data, max(first, len(data) - 1))
    while last is None:
        more = file.read_at(1 << 20, at)
        if not more:
            break
        last = line_end.search(more)
        parts.append(more[:last.end()] if last else more)
        at += len(more)
    lines = line_end.split(b"".join(parts))
    return lines[:-1] if not lines[-1] else lines


def text_lines(places: DataFrame, separator: str | None = None) -> DataFrame:
    """Every line of the UTF-8 text files: the columns of ``places`` but folder, and line.

    A line ends at a line feed, a carriage return or both, or else at the one-byte
    ``separator``; every other character stays.  Files
    whose name starts with ``_`` or ``.``, the marks and checksums of writers, are left out.
    Large files are read by many tasks.
    """
    others = [c for c in places.columns if c != "folder"]
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("file_size") - 1, F.lit(SPLIT_BYTES).cast("long")))
    parts = (files_in(places).where("file_size > 0 and not substring_index(path, '/', -1) rlike '^[_.]'")
             .select(*others, "folder", "path", "file_size", part.alias("start")))
    schema = T.StructType([*places.select(*others).schema.fields, T.StructField("line", T.StringType())])
    line_end = re.compile(re.escape(separator.encode())) if separator else _LINE_END

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (folder, path, size, start) in enumerate(zip(*(c.to_pylist() for c in batch.columns[-4:]))):
                system, root = open_folder(folder)
                with system.open_input_file(f"{root}/{path}" if path else root) as file:
                    lines = [line.decode("utf-8", "replace")
                             for line in lines_of_part(file, start, min(start + SPLIT_BYTES, size), line_end)]
                keys = batch.slice(i, 1).take(pa.array([0] * len(lines), pa.int64())).columns[:-4]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(lines, pa.string())], names=schema.names)

    return _spread(parts, "folder", "path", "start").mapInArrow(run, schema)
