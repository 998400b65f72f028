"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each document is described by a few transformed statistics of its text.  Good and poor
documents each get a mean and a covariance, shrunk towards what both share, and a score
compares the two Gaussian log-densities by their Mahalanobis distances.  The Cholesky
factors behind the distances are computed once and kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.llm.quality_rules import SYMBOLS, counts
from namelens.llm.storage import plain_text, saved, table
from namelens.llm.words import word_hashes

STATISTICS = ("length", "word_length", "capitals", "symbols", "digits", "exclamations", "bars",
              "stutter", "repeated_passages", "repeated_lines", "distinct_words")
SHRINKAGE = 0.1      # share of the pooled variances in each class's covariance
LEAST_SPREAD = 0.02  # added to every standard deviation, as many statistics are mostly 0
PREDICT_FROM = 0.3
FOLDS = 5            # rows whose id hashes to 0 modulo this are held out from training


def statistics(text: str) -> np.ndarray:
    """The transformed statistics of a text, in the order of ``STATISTICS``."""
    data = text.encode()
    words = word_hashes(data)
    n_words, chars, _, repeated_lines, repeated = counts(text, words)
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, chars)
    per_word = 1 / max(1, n_words)
    shares = [of[65:91].sum(), of[list(SYMBOLS)].sum(), of[48:58].sum(), of[33] + of[63], of[124],
              np.count_nonzero(words[1:] == words[:-1]) * per_word, repeated * per_word,
              repeated_lines / (1 + text.count("\n"))]
    return np.array([np.log1p(n_words), np.log1p(chars * per_word), *np.sqrt(shares),
                     np.log1p(len(np.unique(words))) - np.log1p(n_words)])


@dataclass
class Gaussian:
    """Mean and inverse Cholesky factor of a class, and the constant of its log-density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, share: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(1)


@dataclass
class Discriminant:
    """The two classes; ``score`` is the probability of good quality."""

    poor: Gaussian
    good: Gaussian

    def score(self, rows: np.ndarray) -> np.ndarray:
        odds = self.good.log_density(rows) - self.poor.log_density(rows)
        # Far from both classes the difference is huge; the slope keeps scores apart.
        return 1 / (1 + np.exp(-np.clip(odds / 4, -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit on a table of ``quality`` (0 or 1) and the statistics' columns.

    Means and covariances are sums over all rows, taken in one aggregation, so only
    one row per class reaches the caller.  A class with no rows takes the other's mean
    and spread, and a table with no rows gives every text the score 0.5.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = {r["quality"]: r for r in labelled.groupBy("quality").agg(
        F.count("*").alias("n"), *[F.avg(s).alias(s) for s in STATISTICS],
        *[F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()}
    n, means, spreads = {}, {}, {}
    for label in (0, 1):
        row = sums.get(label) or sums.get(1 - label)
        n[label] = (sums[label]["n"] if label in sums else 0) + 1
        means[label] = np.array([row[s] for s in STATISTICS]) if row else np.zeros(size)
        spread = np.zeros((size, size))
        for i, j in pairs if row else ():
            spread[i, j] = spread[j, i] = row[f"c{i}_{j}"]
        spreads[label] = spread
    total = n[0] + n[1]
    pooled = np.diag((n[0] * spreads[0] + n[1] * spreads[1]) / total)
    classes = [Gaussian.of(means[k], (1 - SHRINKAGE) * spreads[k] + np.diag(SHRINKAGE * pooled + LEAST_SPREAD**2),
                           n[k] / total) for k in (0, 1)]
    return Discriminant(*classes)


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """doc_id and the statistics of every row's text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in rows.T]],
                                             names=["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", plain_text(column)).mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


def score_documents(docs: DataFrame, labels: DataFrame, column: str = "text") -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    ``labels`` has doc_id and quality.  Ids held out by the hash of their text form, ids
    labelled both ways and labels other than 0 and 1 teach nothing.  Repeated documents
    are scored each, and count once each in training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    described = saved(with_statistics(docs, column), "text-statistics")
    known = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other"))
    sent = docs.sparkSession.sparkContext.broadcast(fit(described.join(known, "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns[2:]], 1)
            score = sent.value.score(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= PREDICT_FROM).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", held_out.alias("held_out"), *STATISTICS).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from the ``labels`` table."""
    return score_documents(table(spark, tables_dir, "documents").select("doc_id", "text"),
                           table(spark, tables_dir, "labels"))
