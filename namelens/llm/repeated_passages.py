"""Exact substring deduplication: bytes of passages that an earlier document has too.

A byte goes when some string of 50 bytes that covers it also starts in a document with a
smaller doc_id.  Equal strings have to meet without all strings being moved:

1.  Every 50-byte string has an anchor, the smallest hash of its 16-byte parts.  Equal
    strings have equal anchors, and neighbouring strings mostly share one, so texts fall
    into runs of strings with one anchor.
2.  One pass over the texts finds the anchors that several documents have.  They are marked
    in a bitmap of bounded size; a false mark costs work but changes nothing.
3.  A second pass sends the runs with marked anchors to the anchor's bin.  Equal runs are
    settled by their smallest doc_id, already before the shuffle where one task has them.
4.  Runs that share an anchor but differ are suffix sorted in their bin by bucket-pointer
    refinement: suffixes start in buckets by their first 8 bytes, and each step sorts the
    undecided ones by their bucket and the bucket found some bytes further on, until all
    50 bytes are compared.  A string that is alone in its bucket is decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, saved, table
from namelens.llm.words import mixed

LENGTH = 50
PART = 16                      # bytes of an anchor
PIECE = 1 << 18                # a text is read in pieces of this many strings
BIN_BYTES = 4 * 1024 * 1024    # text for each bin of anchors
MOST_BITS = 30                 # the bitmap has up to 2 ** MOST_BITS marks (128 MB)
_ENTRY = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i8"), ("count", "<i4")])


def packed_bytes(data: bytes) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for shift in range(min(8, len(out))):
        out[shift::8] = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
    return out


def anchored_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first string and number of strings of each run of a text."""
    anchors, starts, counts = [], [], []
    for begin in range(0, len(data) - LENGTH + 1, PIECE):
        eights = packed_bytes(data[begin:begin + PIECE + LENGTH - 1])
        least = mixed(eights[:8 - PART] * np.uint64(0x9E3779B97F4A7C15) + eights[PART - 8:])
        width, goal = 1, LENGTH - PART + 1
        while width < goal:
            step = min(width, goal - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        own = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors.append(mixed(least[own]))  # the smallest hashes are all small: spread them again
        starts.append(own + begin)
        counts.append(np.diff(own, append=len(least)))
    if not anchors:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(anchors), np.concatenate(starts), np.concatenate(counts)


def by_bin(anchors: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted anchors with the same first ``bits`` bits."""
    bins = (anchors >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bins, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(bins[a]), slice(int(a), int(b))


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
    """Bin and contents from rows that come ordered by bin."""
    current, held = None, []
    for batch in batches:
        for where, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            if where != current and held:
                yield current, held
                held = []
            current = where
            held.append(content.as_py())
    if held:
        yield current, held


def shared_anchors(rows: DataFrame, bin_bits: int, bits: int) -> np.ndarray:
    """Bitmap, by the first ``bits`` bits, of the anchors that two documents have."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored_runs(t.as_py().encode())[0]) for t in batch.column(2)]
            anchors = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
            # An anchor that several documents of the batch have is sent twice.
            anchors = anchors[np.concatenate([np.ones(2, bool), anchors[2:] != anchors[:-2]])[:len(anchors)]]
            parts = [(b, (anchors[s] >> np.uint64(32 - bin_bits)).astype("<u4").tobytes())
                     for b, s in by_bin(anchors, bin_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in parts], pa.int32()),
                                              pa.array([p for _, p in parts], pa.binary())], names=["bin", "packed"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for where, parts in _bins(batches):
            anchors = np.sort(np.frombuffer(b"".join(parts), "<u4"))
            shared = anchors[1:][anchors[1:] == anchors[:-1]]
            marks = np.zeros(1 << (bits - bin_bits), bool)
            marks[shared >> np.uint32(32 - bits + bin_bits)] = True
            yield pa.RecordBatch.from_arrays([pa.array([where], pa.int32()), pa.array([np.packbits(marks).tobytes()])],
                                             names=["bin", "packed"])

    found = (rows.mapInArrow(scan, "bin int, packed binary").repartition(1 << bin_bits - 1, "bin").sortWithinPartitions("bin")
             .mapInArrow(meet, "bin int, packed binary").toArrow())
    size = 1 << (bits - bin_bits - 3)
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for where, packed in zip(found["bin"].to_pylist(), found["packed"]):
        bitmap[where * size:(where + 1) * size] = np.frombuffer(packed.as_py(), np.uint8)
    return bitmap


def string_groups(text: bytes, starts: np.ndarray) -> np.ndarray:
    """A number for each start, equal where the 50 bytes from there on are equal.

    ``text`` has 50 bytes from every start on.
    """
    buckets = np.unique(packed_bytes(text + bytes(LENGTH)), return_inverse=True)[1]
    known = np.int64(len(buckets))
    group = np.arange(len(starts))
    undecided, own = group, buckets[starts]
    # The last bytes come first: most different strings of one anchor already differ there.
    for further in (LENGTH - 8, *range(8, LENGTH - 8, 8)):
        own = np.unique(own * known + buckets[starts[undecided] + further], return_inverse=True)[1]
        # A string that is alone in its bucket has no equal.
        several = np.bincount(own)[own] > 1
        undecided, own = undecided[several], own[several]
    first = np.empty(own.max(initial=-1) + 1, np.int64)
    first[own] = undecided
    group[undecided] = first[own]
    return group


def covered_strings(entries: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of a bin's runs an earlier document has: run number and offset."""
    counts = entries["count"].astype(np.int64)
    whole = np.array([hash(t) for t in texts], np.int64)
    # Equal runs: all strings of the later documents are covered.
    order = np.lexsort((entries["doc"], whole, entries["anchor"]))
    anchor, doc, kind = entries["anchor"][order], entries["doc"][order], whole[order]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (kind[1:] != kind[:-1])])
    first_doc = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = order[doc > first_doc]
    # Different runs of one anchor: compare their strings, one run of each kind as source.
    first = order[doc == first_doc]
    anchors, which, times = np.unique(entries["anchor"][first], return_inverse=True, return_counts=True)
    least = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(least, which, entries["doc"][first])
    most = np.full(len(anchors), np.iinfo(np.int64).min)
    np.maximum.at(most, which, entries["doc"][first])
    open_runs = first[(least < most)[which]]
    runs, offsets = [np.repeat(later, counts[later])], [_upto(counts[later])]
    if len(open_runs):
        text = b"".join([texts[i] for i in open_runs])
        lengths = counts[open_runs] + LENGTH - 1
        run, offset = np.repeat(open_runs, counts[open_runs]), _upto(counts[open_runs])
        starts = np.repeat(np.cumsum(lengths) - lengths, counts[open_runs]) + offset
        group = string_groups(text, starts)
        earliest = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, group, entries["doc"][run])
        covered = entries["doc"][run] > earliest[group]
        runs.append(run[covered])
        offsets.append(offset[covered])
    return np.concatenate(runs), np.concatenate(offsets)


def _upto(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _spans(rows: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Per row, its covered strings as packed pairs of first start and end."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + 1)])[:len(rows)]
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(rows)) - 1
    pairs = np.stack([starts[begins], starts[ends] + 1], 1).astype("<i8") if len(rows) else np.zeros((0, 2))
    owners = rows[begins]
    edges = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1], [True]])) if len(rows) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(owners[a]), pairs[a:b].tobytes()


def repeated_spans(rows: DataFrame, bitmap: np.ndarray, bin_bits: int) -> DataFrame:
    """Covered strings by row: ``row`` and packed ``spans``; a row may come several times."""
    sent = rows.sparkSession.sparkContext.broadcast(bitmap)
    bits = int(np.log2(len(bitmap))) + 3

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, texts = [], []
            for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = text.as_py().encode()
                anchors, starts, counts = anchored_runs(data)
                slot = (anchors >> np.uint64(64 - bits)).astype(np.int64)
                marked = np.flatnonzero(sent.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                own = np.empty(len(marked), _ENTRY)
                own["anchor"], own["start"], own["count"] = anchors[marked], starts[marked], counts[marked]
                own["doc"], own["row"] = doc, row
                entries.append(own)
                texts += [data[s:s + n + LENGTH - 1] for s, n in zip(own["start"].tolist(), own["count"].tolist())]
            entries = np.concatenate([np.empty(0, _ENTRY), *entries])
            # Of equal runs in this batch only the first document's go on.
            least: dict[bytes, int] = {}
            docs = entries["doc"].tolist()
            for text, doc in zip(texts, docs):
                if least.get(text, doc) >= doc:
                    least[text] = doc
            later = np.array([least[t] < d for t, d in zip(texts, docs)], bool)
            settled = entries[later]
            counts = settled["count"].astype(np.int64)
            done = list(_spans(np.repeat(settled["row"], counts), np.repeat(settled["start"], counts) + _upto(counts)))
            going = np.flatnonzero(~later)
            going = going[np.argsort(entries["anchor"][going], kind="stable")]
            pack = zstandard.ZstdCompressor(level=1).compress
            parts = [(b, pack(entries[going[s]].tobytes()), pack(b"".join([texts[i] for i in going[s]])))
                     for b, s in by_bin(entries["anchor"][going], bin_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, *_ in parts] + [row % (1 << bin_bits) for row, _ in done], pa.int32()),
                 pa.array([{"entries": e, "texts": t, "row": None} for _, e, t in parts]
                          + [{"entries": None, "texts": s, "row": row} for row, s in done],
                          pa.struct([("entries", pa.binary()), ("texts", pa.binary()), ("row", pa.int64())]))],
                names=["bin", "content"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, contents in _bins(batches):
            found = [(c["row"], c["texts"]) for c in contents if c["entries"] is None]
            sent_here = [c for c in contents if c["entries"] is not None]
            if sent_here:
                unpack = zstandard.ZstdDecompressor().decompress
                entries = np.concatenate([np.frombuffer(unpack(c["entries"]), _ENTRY) for c in sent_here])
                joined = b"".join([unpack(c["texts"]) for c in sent_here])
                ends = np.cumsum(entries["count"].astype(np.int64) + LENGTH - 1).tolist()
                texts = [joined[a:b] for a, b in zip([0, *ends], ends)]
                runs, offsets = covered_strings(entries, texts)
                found += _spans(entries["row"][runs], entries["start"][runs] + offsets)
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in found], pa.int64()),
                                              pa.array([s for _, s in found], pa.binary())], names=["row", "spans"])

    return (rows.mapInArrow(scan, "bin int, content struct<entries:binary,texts:binary,row:long>")
            .repartition(1 << bin_bits - 1, "bin").sortWithinPartitions("bin").mapInArrow(resolve, "row long, spans binary"))


def remove_repeated_passages(docs: DataFrame, column: str = "text") -> DataFrame:
    """doc_id, ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans of every row.

    Documents are ordered by their integer doc_id.  Rows that share a doc_id don't remove
    anything from each other, and rows without one neither lose nor remove anything.  Null
    texts are empty.  What is left of a text may end inside a character.
    """
    rows = docs.select("doc_id", plain_text(column).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    named = rows.where("doc_id is not null").select(F.col("doc_id").cast("long"), "row", "text")
    total = docs.agg(F.sum(F.octet_length(plain_text(column)))).first()[0] or 0
    bin_bits = max(4, (total // BIN_BYTES).bit_length())
    bits = min(MOST_BITS, max(bin_bits + 3, 16, (total // 6).bit_length()))
    spans = saved(repeated_spans(named, shared_anchors(named, bin_bits, bits), bin_bits), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                marks = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    pairs = np.frombuffer(b"".join(found.as_py()), "<i8").reshape(-1, 2)
                    np.add.at(marks, pairs[:, 0], 1)
                    np.add.at(marks, pairs[:, 1] + LENGTH - 1, -1)
                gone = np.cumsum(marks)[:-1] > 0
                kept.append(data[~gone].tobytes())
                sizes.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            columns = list(zip(*sizes)) if sizes else [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()),
                                              *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    by_row = spans.groupBy("row").agg(F.collect_list("spans").alias("spans"))
    return rows.join(by_row, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ``documents`` table loses, with a digest of what each text keeps."""
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
