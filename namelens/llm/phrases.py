"""Phrases whose words go together, from a weighted graph of overlapping word sequences.

The nodes of the graph are sequences of three words, and an edge leads from a node to the
one that begins a word later; an edge is thus a sequence of four words, weighted by its
occurrences.  Texts never cross a punctuation mark, so a piece of text is a path, and the
sequences of up to three words at its end have no edge and are counted by themselves.

Only these longest sequences are counted from text.  The count of a shorter one is the flow
through it: the weights of the sequences that go on from it, and the pieces that end with it.
:func:`sequence_counts` derives all lengths that way, down to the empty sequence, whose flow
is the number of words.

Stretches of a path without branches in a task's share of the texts travel as one: as long as
the longest word of the nodes stays the same, the nodes belong to the same bin, so the whole
stretch goes there, once for all its repetitions.  The longest word of a node is seldom a
frequent one, which fills the bins evenly.  A bin counts its edges and nodes and passes on the
flow of those below the threshold, so that only sequences of two words are shuffled again.  A
bin that doesn't fit into memory passes on its edges uncounted, and Spark adds them up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, saved, table
from namelens.llm.words import mixed, span_hashes, word_spans

LONGEST = 4         # words of the longest phrase
LEAST = 30          # occurrences of a phrase
COVERED = 80        # percent of a phrase's occurrences that a longer phrase must hold to replace it
TOP = 2000          # phrases listed for each language
SHARE = 4_000_000   # bytes of text that a task turns into paths at a time, at least one text
BIN = 10_000_000    # bytes of paths that a task counts at a time; most bins are smaller
TEXT_PER_BIN = 1_500_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(_BREAKS))
_SPACES = re.compile(rb" {2,}")
OPEN, ENDED = 10, 13  # the mark after a stretch: its last word begins no sequence, or a piece ends with it


def words_left(lines: np.ndarray) -> np.ndarray:
    """For each word, how many its line has from there on; ``lines`` numbers the line of each."""
    after = np.append(np.flatnonzero(np.diff(lines)) + 1, len(lines))
    here = np.arange(len(lines))
    return after[np.searchsorted(after, here, "right")] - here


def text_between(text: bytes, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the given stretches of a text, one after the other, and where each begins."""
    offsets = np.concatenate([[0], np.cumsum(high - low)])
    places = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
    return np.frombuffer(text, np.uint8)[places], offsets


def branchless_paths(text: bytes, n_bins: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Cut plain text into stretches of the graph: for each bin its stretches and how often each occurs.

    The text has one space between words, a line break between pieces and one at its end.
    """
    starts, ends = word_spans(text)
    if not len(starts):
        return
    left = words_left(np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts))
    node = LONGEST - 1

    # A node's key is its longest word: the length above the word's hash.
    words = (np.minimum(ends - starts, 255).astype(np.uint64) << np.uint64(56)) | (
        span_hashes(text, starts, ends) >> np.uint64(8))
    keys = words.copy()
    for k in range(1, node):
        keys[:-k] = np.where(left[:-k] > k, np.maximum(keys[:-k], words[k:]), keys[:-k])

    begins = np.ones(len(starts), bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (left[1:] < node) | (left[:-1] < node)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(starts)) - 1
    ended = left[last] < LONGEST
    low, high = starts[first], ends[last + np.minimum(left[last], LONGEST) - 1]
    _, one, count = np.unique(mixed(span_hashes(text, low, high) + ended.astype(np.uint64)),
                              return_index=True, return_counts=True)

    bins = mixed(keys[first][one]) % np.uint64(n_bins)
    order = np.argsort(bins, kind="stable")
    bins, one, count = bins[order], one[order], count[order].astype(np.int32)
    data, offsets = text_between(text, low[one], high[one] + 1)
    data[offsets[1:] - 1] = np.where(ended[one], ENDED, OPEN)
    bounds = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), len(bins)]
    for a, b in zip(bounds, bounds[1:]):
        yield int(bins[a]), data[offsets[a]:offsets[b]].tobytes(), count[a:b].tobytes()


def text_paths(texts: DataFrame, n_bins: int) -> DataFrame:
    """Stretches of the graph in each task's share of the texts: lang, bin, paths and counts."""
    share = SHARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def paths(lang: str) -> pa.RecordBatch:
            sizes.pop(lang)
            text = _SPACES.sub(b" ", b"\n".join([*waiting.pop(lang), b""]).translate(_PLAIN))
            rows = list(branchless_paths(text, n_bins))
            columns = [pa.array([row[i] for row in rows], kind)
                       for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            return pa.RecordBatch.from_arrays([pa.repeat(lang, len(rows)), *columns],
                                              names=["lang", "bin", "paths", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                if lang in sizes and sizes[lang] + len(text) > share:
                    yield paths(lang)
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sum(sizes.values()) > 4 * share:
                    yield paths(max(sizes, key=sizes.get))
        for lang in list(waiting):
            yield paths(lang)

    return texts.mapInArrow(run, "lang string, bin long, paths binary, counts binary")


def flow_of_paths(text: bytes, counts: np.ndarray, least: int, whole: bool) -> tuple[np.ndarray, ...]:
    """Count the sequences that begin in a bin's stretches.

    Returns for each: whether its count is final, its number of words, its first byte, its end
    and the count.  In a ``whole`` bin all sequences with the same first three words are
    present, so counts of three and four words are final; those below ``least`` are left out.
    Their flow, and that of the others, goes on to the first two words.
    """
    data = np.frombuffer(text, np.uint8)
    marks = np.flatnonzero((data == OPEN) | (data == ENDED))
    starts, ends = word_spans(text)
    line = np.searchsorted(marks, starts)
    left = words_left(line)
    heads = np.append(True, np.diff(line) > 0)
    at = np.flatnonzero(np.where(data[marks][line] == ENDED, heads | (left >= LONGEST - 1), left >= LONGEST))

    def added_up(at: np.ndarray, size: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        _, one, which = np.unique(span_hashes(text, starts[at], ends[at + size - 1]),
                                  return_index=True, return_inverse=True)
        return at[one], size[one], np.bincount(which, n).astype(np.int64)

    at, size, n = added_up(at, np.minimum(left[at], LONGEST), counts[line[at]])
    final = []
    for length in (LONGEST, LONGEST - 1) if whole else ():
        keep = (size == length) & (n >= least)
        final.append((at[keep], size[keep], n[keep]))
        at, size, n = added_up(at, np.minimum(size, length - 1), n)
    columns = [np.concatenate(c) for c in zip(*final, (at, size, n))]
    done = np.arange(len(columns[0])) < len(columns[0]) - len(at)
    at, size, n = columns
    return done, size, starts[at], ends[at + size - 1], n


def path_flows(paths: DataFrame, least: int) -> DataFrame:
    """Count the paths of every bin: lang, final, size, words and n."""
    names, most = ["lang", "final", "size", "words", "n"], BIN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, counts, size, whole = None, [], [], 0, True

        def flow() -> pa.RecordBatch:
            text = b"".join(parts)
            final, length, low, high, n = flow_of_paths(
                text, np.concatenate([np.frombuffer(c, np.int32) for c in counts]), least, whole)
            data, offsets = text_between(text, low, high)
            words = pa.Array.from_buffers(pa.large_string(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([pa.repeat(current[0], len(n)), pa.array(final), pa.array(length),
                                               words.cast(pa.string()), pa.array(n)], names=names)

        for batch in batches:
            for lang, bin_, path, count in zip(*(column.to_pylist() for column in batch.columns)):
                if parts and ((lang, bin_) != current or size + len(path) > most):
                    whole = whole and (lang, bin_) != current
                    yield flow()
                    parts, counts, size = [], [], 0
                if (lang, bin_) != current:
                    current, whole = (lang, bin_), True
                parts.append(path)
                counts.append(count)
                size += len(path)
        if parts:
            yield flow()

    return (paths.repartition("lang", "bin").sortWithinPartitions("lang", "bin")
            .mapInArrow(run, "lang string, final boolean, size long, words string, n long"))


def shortened(counts: DataFrame, size: int, least: int) -> DataFrame:
    """Pass the flow of sequences of ``size`` words on to their beginnings, one word shorter.

    Those with at least ``least`` occurrences stay as well, as final ones.
    """
    row = lambda final, size, words: F.struct(F.lit(final).alias("final"), F.lit(size).cast("long").alias("size"),
                                              words.alias("words"))
    own = F.struct("final", "size", "words")
    beginning = row(False, size - 1, F.substring_index("words", " ", size - 1))
    rows = (F.when(F.col("final") | (F.col("size") != size), F.array(own))
            .when(F.col("n") >= least, F.array(row(True, size, F.col("words")), beginning)).otherwise(F.array(beginning)))
    return added(counts.select("lang", F.explode(rows).alias("row"), "n").select("lang", "row.*", "n"))


def added(counts: DataFrame) -> DataFrame:
    """One row for each sequence."""
    return counts.groupBy("lang", "final", "size", "words").agg(F.sum("n").alias("n"))


def sequence_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Occurrences of every sequence of up to four words that has at least ``least``.

    ``docs`` has lang and text.  Returns lang, size, words and n.  The row of size 0 holds all
    word occurrences of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), plain_text().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = saved(added(path_flows(text_paths(texts, 1 + n_bytes // TEXT_PER_BIN), least)), "flows")
    longest = counts.where("not final").agg(F.max("size")).first()[0] or 0
    for size in range(longest, 0, -1):
        counts = shortened(counts, size, least)
    return counts.where("final or size = 0").drop("final")


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words go together most.

    A phrase is a sequence of two to four words with at least ``least`` occurrences (``a``).
    Cut in two, its parts have ``l`` and ``r`` occurrences and its score is 2,000,000 a / (l + r),
    rounded down; the cut with the lowest score counts, the first of equal ones.  Phrases are
    left out if a longer phrase contains them and has ``covered`` percent of their occurrences.
    Returns lang, rank, phrase, a, l, r, n (word occurrences of the language) and score, ranked
    by score, then a, then phrase.

    Letters A to Z are lowered, and pieces end at ``. , ; : ! ?`` and line breaks.  Repeated rows
    count each time, a null or empty text has no words, and a null language is ``und``.  Other
    columns are ignored.  Tables without words give no rows.
    """
    counts = saved(sequence_counts(docs, least), "sequences")
    phrases = counts.where("size >= 2").select("lang", "size", F.col("words").alias("phrase"), F.col("n").alias("a"))
    count_of = lambda part, n: counts.select("lang", F.col("words").alias(part), F.col("n").alias(n))

    # Every longer phrase, under each shorter one that it contains.
    inner = F.expr("""flatten(transform(sequence(2, size - 1), m ->
        transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    # Products are decimals, since they can pass 64 bits.
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * cast(longer as decimal(20)) < {covered} * cast(a as decimal(20))"))

    parts = (kept.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
             .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
             .withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
             .join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
             .withColumn("score", F.expr("(2000000 * cast(a as decimal(20))) div (l + r)")))
    lowest = (parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of the ``documents`` table, for each language."""
    return collocations(table(spark, tables_dir, "documents"))
