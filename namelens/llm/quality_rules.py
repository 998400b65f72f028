"""Quality rules: fixed limits on a text's counts, then a trained n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams.  It is
trained on a bounded sample of labelled documents, and its scores are calibrated to
probabilities on a part of the sample that its weights were not fitted to.  Documents are
scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namelens.llm.storage import plain_text, table
from namelens.llm.words import mixed, window_hashes, word_hashes

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
FEWEST_DOCUMENTS = 10   # sampled documents that hold a bucket, for it to get a weight
KEEP_FROM = 0.5         # calibrated probability from which a document is kept
SAMPLE_ROWS = 2_000     # labelled documents that the classifier learns from, at most
SAMPLE_CHARS = 10_000_000  # characters of their texts, at most, or the first document's
BUCKET_BITS = 16        # hashed features of each of the four kinds: 2 ** BUCKET_BITS
TERMS_AT_ONCE = 1 << 16  # products of the classifier's sums that are in memory at a time
SAME_WORD = np.uint64(1)  # stands for a word equal to the one before it


def counts(text: str, words: np.ndarray | None = None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    data = text.encode()
    words = word_hashes(data) if words is None else words
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += bool(line.strip(" \t\v\f\r"))
        else:
            seen.add(line)
    windows = window_hashes(words, REPEAT_WINDOW)
    covered = 0
    if len(windows):
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, starts, 1)
        np.add.at(marks, starts + REPEAT_WINDOW, -1)
        covered = int(np.count_nonzero(np.cumsum(marks)))
    return (len(words), len(text) - int(by_byte[list(SPACES)].sum()), int(by_byte[list(SYMBOLS)].sum()),
            repeated_lines, covered)


def fails_limits(n_words: int, n_repeat_words: int) -> bool:
    """Too few words, or too many in repeated passages."""
    return n_words < FEWEST_WORDS or 100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words


def ngrams(text: str, words: np.ndarray | None = None) -> list[np.ndarray]:
    """Bucket of every n-gram, by kind: words, word pairs, 2 and 4 bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = word_hashes(text.encode()) if words is None else words
    if len(words):
        words = np.where(np.concatenate([[False], words[1:] == words[:-1]]), SAME_WORD, words)
    shift = np.uint64(64 - BUCKET_BITS)
    wide = data.astype(np.uint64)
    pairs = wide[:-1] << np.uint64(8) | wide[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    found = [mixed(words), window_hashes(words, 2), mixed(pairs), mixed(fours)]
    return [(x >> shift).astype(np.int64) + (k << BUCKET_BITS) for k, x in enumerate(found)]


@dataclass
class Classifier:
    """Weights by bucket, and the line that turns their sum into a log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, kinds: list[np.ndarray]) -> float:
        """Calibrated probability of good quality."""
        raw = self.bias + sum(float(self.weights[k].mean()) for k in kinds if len(k))
        return float(_logistic(self.slope * raw + self.shift))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(starts: np.ndarray, size: int, terms: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Sums of ``terms`` from each start to the next one, the last to ``size``.

    Starts rise strictly.  Only some of the terms are in memory at a time.
    """
    sums, first = np.empty(len(starts)), 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + TERMS_AT_ONCE)))
        part = slice(int(starts[first]), int(starts[end]) if end < len(starts) else size)
        sums[first:end] = np.add.reduceat(terms(part), starts[first:end] - part.start)
        first = end
    return sums


def fit_classifier(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                   steps: int = 60, penalty: float = 1e-5) -> Classifier:
    """Fit weights on four fifths of the rows and calibrate on the rest.

    ``features`` has each row's buckets and their shares.  With labels of one class only,
    every text gets that class's probability.
    """
    rate = (labels.sum() + 1) / (len(labels) + 2)
    size = 4 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:
        return Classifier(np.zeros(size, np.float32), float(np.log(rate / (1 - rate))))
    held = np.arange(len(labels)) % 5 == 0
    # Most buckets are rare, so they leave before the rows are laid end to end.
    documents = np.zeros(size, np.int32)
    for buckets, _ in features:
        documents[buckets] += 1
    used = documents >= min(FEWEST_DOCUMENTS, 1 + len(labels) // 20)
    number = (np.cumsum(used) - 1).astype(np.int32)
    # Sums by row and, over a copy sorted by bucket, by bucket.  A last zero ends the rows.
    sizes = np.array([np.count_nonzero(used[b]) for b, _ in features])
    total, filled = int(sizes.sum()), np.flatnonzero(sizes)
    row_starts, bucket_starts = (np.cumsum(sizes) - sizes)[filled], np.cumsum(documents[used]) - documents[used]
    bucket, share = np.zeros(total + 1, np.int32), np.zeros(total + 1, np.float32)
    row_of, share_of = np.empty(total, np.int32), np.empty(total, np.float32)
    begin, free = 0, bucket_starts.copy()
    for row, (buckets, shares) in enumerate(features):
        kept = used[buckets]
        own, end = number[buckets[kept]], begin + sizes[row]
        bucket[begin:end] = own
        share[begin:end] = shares[kept]
        # A row has each bucket once.
        row_of[free[own]], share_of[free[own]] = row, share[begin:end]
        free[own] += 1
        begin = end
    used = np.flatnonzero(used)
    fitted = ~held
    weights, bias = np.zeros(len(used)), float(np.log(rate / (1 - rate)))

    def raw() -> np.ndarray:
        sums = np.zeros(len(labels))
        sums[filled] = _sums(row_starts, total + 1, lambda part: share[part] * weights[bucket[part]])
        return sums + bias

    # Classes weigh the same, so that a rare one isn't given up.
    weight = np.where(labels == 1, 0.5 / max(1, (labels[fitted] == 1).sum()),
                      0.5 / max(1, (labels[fitted] == 0).sum())) * fitted
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        error = (_logistic(raw()) - labels) * weight
        by_bucket = _sums(bucket_starts, total, lambda part: share_of[part] * error[row_of[part]])
        slope = np.append(by_bucket + penalty * weights, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    scores, truth = raw()[held], labels[held]
    line = np.array([1.0, 0.0])
    if len(set(truth.tolist())) == 2:
        # Targets just inside 0 and 1 keep the line finite when classes separate fully.
        target = np.where(truth == 1, 1 - 1 / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
        scale = scores.std() + 1e-9
        design = np.stack([scores / scale, np.ones(len(scores))], 1)
        line = np.zeros(2)
        for _ in range(30):
            p = _logistic(design @ line)
            curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-6 * np.eye(2)
            line -= np.linalg.solve(curve, design.T @ (p - target))
        line[0] /= scale
    full = np.zeros(size, np.float32)
    full[used] = weights
    return Classifier(full, bias, float(line[0]), float(line[1]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
          sample_chars: int = SAMPLE_CHARS) -> Classifier:
    """Learn from at most ``sample_rows`` labelled documents with ``sample_chars`` characters,
    chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  Rows without an
    id or a label are left out, and so are ids with both labels.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # The driver fits the model, so texts are bounded as well as rows.
    before = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    chosen = (docs.select("doc_id", F.length(plain_text()).alias("length")).join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "quality").agg(F.sum("length").alias("length"))
              .withColumn("before", F.sum("length").over(before))
              .where(F.col("before").isNull() | (F.col("before") + F.col("length") <= sample_chars))
              .select("doc_id", "quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for text in batch.column(2):
                kinds = [np.unique(k, return_counts=True) for k in ngrams(text.as_py())]
                buckets.append(np.concatenate([k for k, _ in kinds]).astype(np.int32))
                shares.append(np.concatenate([n / max(1, n.sum()) for _, n in kinds]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["doc_id", "quality", "buckets", "shares"])

    # The sample is bounded by its row count, so it can be sent to every task.
    sample = (docs.select("doc_id", plain_text().alias("text")).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
              .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, "
                               "buckets array<int>, shares array<float>").toArrow())
    # Rows are read in order where they lie; a sorted table would be a copy.
    order = pc.sort_indices(sample, [("doc_id", "ascending")])
    features = [tuple(sample[name][i].values.to_numpy() for name in ("buckets", "shares")) for i in order.to_pylist()]
    model = fit_classifier(features, sample["quality"].take(order).to_numpy())
    del sample, features
    pa.default_memory_pool().release_unused()
    return model


def judge(docs: DataFrame, classifier: Classifier, column: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the counts, base_failed, the probability and the verdict ``kept`` to each row.

    All rows and other columns stay; columns named like a new one are replaced.  A null
    text counts as an empty one, which fails the limits.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(classifier)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "probability", "kept"]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
    given = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names],
                        plain_text(column).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1):
                text = text.as_py()
                words = word_hashes(text.encode())
                found = counts(text, words)
                failed = fails_limits(found[0], found[4])
                p = model.probability(ngrams(text, words))
                rows.append((*found, failed, p, not failed and p >= keep_from))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)]],
                names=[*batch.schema.names[:-1], *names])

    schema = StructType(given.schema.fields[:-1])
    for name, kind in zip(names, kinds):
        schema = schema.add(name, {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}[kind])
    return given.mapInArrow(run, schema)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, learned from the ``labels`` table."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge(docs, train(docs, table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "probability")
