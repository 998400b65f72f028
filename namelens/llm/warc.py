"""Web archives: pages as WARC records, and a globally ordered index of their captures.

``write_archives`` stores pages as gzipped WARC files on shared storage, one gzip member
per record.  A payload that several pages share is stored once; the others are revisit
records that refer to it.  ``read_archives`` reads the files back as capture rows.
``merge_captures`` orders captures by URL key and time: rows are dealt to tasks by ranges
of that order, each task sorts its batches into runs and merges the runs with a loser tree,
holding only a small part of each run in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, saved, table
from namelens.session import work_dir

ARCHIVE_BYTES = 256 * 1024 * 1024   # a task begins a new file beyond this size
MOST_TASKS = 4_096                  # tasks that read archives
MERGE_ROWS = 2_000                  # rows of each run in memory while runs are merged
CRAWL_TIME = "2024-01-01T00:00:00Z"  # capture time of pages that carry none
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _files(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; ``file:/x`` and ``file:///x`` are one."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.strip().lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query}" if parts.query else "")


def record(page: dict) -> bytes:
    """One WARC record.  A revisit has the HTTP header of its page but not the payload."""
    payload = page["html"].encode()
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    name = lambda page_id: f"<urn:page:{'' if page_id is None else quote(str(page_id), safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    revisit = page["first_id"] is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {name(page['page_id'])}", f"WARC-Date: {page['captured_at']}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            *([f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: {name(page['first_id'])}"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of a record as :func:`record` writes them."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page_id = lambda field: unquote(warc[field][len("<urn:page:"):-1]) or None if field in warc else None
    revisit = warc["WARC-Type"] == "revisit"
    digest = (warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return {"url_key": url_key(warc["WARC-Target-URI"]), "captured_at": warc["WARC-Date"],
            "page_id": page_id("WARC-Record-ID"), "payload_digest": digest,
            "payload_bytes": int(fields(http)["Content-Length"]) if revisit else len(payload),
            "record_type": warc["WARC-Type"], "refers_to": page_id("WARC-Refers-To")}


def gzip_members(file) -> Iterator[tuple[int, int, bytes]]:
    """Offset, packed length and content of each member of a gzip file."""
    offset, rest = 0, file.read(1 << 16)
    while rest:
        unpack, parts, packed = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not rest and not (rest := file.read(1 << 16)):
                raise EOFError("the archive ends inside a record")
            parts.append(unpack.decompress(rest))
            packed += len(rest) - len(unpack.unused_data)
            rest = unpack.unused_data
        yield offset, packed, b"".join(parts)
        offset += packed
        rest = rest or file.read(1 << 16)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page to WARC files in ``folder`` and return the files' paths.

    ``pages`` has page_id, url and html, and may have a captured_at timestamp; other
    columns are ignored.  Null html and urls are empty.  Of pages with equal payloads of
    ``least_bytes`` or more, the one with the smallest page_id holds the payload and those
    with larger ids refer to it; rows without a page_id never refer.  Repeated rows are
    repeated records.  A retried task writes new files, and only files of finished tasks
    are returned.
    """
    when = (F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns
            else F.lit(None).cast("string"))
    rows = pages.select("page_id", plain_text("url").alias("url"), plain_text("html").alias("html"),
                        F.coalesce(when, F.lit(CRAWL_TIME)).alias("captured_at")
                        ).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    ids = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1")
    firsts = ids.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    later = (ids.join(firsts.where("last_id > first_id"), "sha1").where("page_id > first_id")
             .select("page_id", "sha1", "first_id").distinct())
    rows = rows.join(later, ["page_id", "sha1"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        files.create_dir(path, recursive=True)
        paths, out, size = [], None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                    paths.append(f"{folder}/{name}")
                pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                page = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                packed = pack.compress(record(page)) + pack.flush()
                out.write(packed)
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["archive"])

    return saved(rows.mapInArrow(run, "archive string"), "archives")


def read_archives(archives: DataFrame, id_type: str = "long") -> DataFrame:
    """One capture row per record of the files in column ``archive``."""
    names = ["url_key", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type",
             "refers_to", "archive", "offset", "packed_bytes"]
    kinds = [pa.int64() if n in ("payload_bytes", "offset", "packed_bytes") else pa.string() for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = _files(archive)
                rows: list[dict] = []
                with files.open_input_stream(path, compression=None) as file:
                    for offset, packed, data in gzip_members(file):
                        rows.append(read_record(data) | {"archive": archive, "offset": offset, "packed_bytes": packed})
                        if len(rows) == 10_000:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    # Each row names a large file, so the few names are dealt evenly, one to a task.
    tasks = max(1, min(archives.count(), MOST_TASKS))
    captures = archives.coalesce(1).repartition(tasks).mapInArrow(
        run, ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in zip(names, kinds)))
    return captures.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


class LoserTree:
    """Merges sorted iterators with one comparison for each level per item.

    Inner nodes hold the loser of the match between their two sides, the top holds the
    winner; after the winner's next item arrives, only its path is played again.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else 0

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x[0], a) < (y[0], b))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (item := self.heads[self.winner]) is not None:
            yield item
            at = self.winner
            self.heads[at] = next(self.runs[at], None)
            node = (at + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], at):
                    self.losers[node], at = at, self.losers[node]
                node //= 2
            self.winner = at


def merge_captures(captures: DataFrame) -> DataFrame:
    """Captures in global order of url_key, captured_at and page_id.

    Partitions hold consecutive ranges of the order, so a URL with any share of the rows
    is spread over tasks.  Ties keep every row; a null page_id comes first.
    """
    def key(row: dict) -> tuple:
        return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = [(c, "ascending") for c in ("url_key", "captured_at", "page_id")]
        # Runs live in unnamed files of this task, which vanish when it ends in any way.
        runs, schema = [], None
        for batch in batches:
            schema = batch.schema
            ordered = batch.take(pc.sort_indices(batch, sort_keys=order, null_placement="at_start"))
            file = tempfile.TemporaryFile()
            with pa.ipc.new_stream(file, schema) as out:
                out.write_table(pa.Table.from_batches([ordered]), max_chunksize=MERGE_ROWS)
            file.seek(0)
            runs.append(((key(row), row) for part in pa.ipc.open_stream(file) for row in part.to_pylist()))
        rows: list[dict] = []
        for _, row in LoserTree(runs):
            rows.append(row)
            if len(rows) == 5 * MERGE_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return captures.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(run, captures.schema)


def archive_and_index(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages in ``folder`` and return the ordered index read back from the files."""
    captures = read_archives(write_archives(pages, folder), pages.schema["page_id"].dataType.simpleString())
    return merge_captures(saved(captures, "captures"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table in a fresh shared folder and return its capture index."""
    return archive_and_index(table(spark, tables_dir, "pages"), work_dir(spark, "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive", "offset", "packed_bytes")
