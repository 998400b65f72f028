"""How naming goes with bug fixes when file size and project are held constant.

A Poisson regression: the logarithm of a file's expected fixes is one intercept for its run
plus a linear function of the predictors.  The best intercepts follow from the other
coefficients, so only those are searched for, by Newton's method.  Each step is one
aggregation by run; the driver gets a few sums, however many runs and rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.operators.stats import ALIAS_TOLERANCE, MODELS, RESPONSE
from namelens.session import stored

MOST_STEPS = 30  # a finite maximum is reached in about ten


def _sums(rows: DataFrame, k: int, slopes: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its slope and the Fisher information at these coefficients.

    ``rows`` has run, y and x0, x1, ... with mean 0 in each run.
    """
    line = sum((F.lit(float(b)) * F.col(f"x{i}") for i, b in enumerate(slopes)), F.lit(0.0))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    runs = (rows.withColumn("line", line).withColumn("mean", F.exp("line")).groupBy("run").agg(
        F.sum("y").alias("y"), F.sum("mean").alias("s"), F.sum(F.col("y") * F.col("line")).alias("fit"),
        *[F.sum(F.col("y") * F.col(f"x{i}")).alias(f"y{i}") for i in range(k)],
        *[(F.sum(F.col("mean") * F.col(f"x{i}")) / F.sum("mean")).alias(f"m{i}") for i in range(k)],
        *[(F.sum(F.col("mean") * F.col(f"x{i}") * F.col(f"x{j}")) / F.sum("mean")).alias(f"p{i}_{j}") for i, j in pairs]))
    y = F.col("y")
    row = runs.agg(F.sum(F.col("fit") - y * F.log("s")),
                   *[F.sum(F.col(f"y{i}") - y * F.col(f"m{i}")) for i in range(k)],
                   *[F.sum(y * (F.col(f"p{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}"))) for i, j in pairs]).first()
    information = np.zeros((k, k))
    for (i, j), value in zip(pairs, row[k + 1:]):
        information[i, j] = information[j, i] = value
    return row[0], np.array(row[1:k + 1], float), information


def _maximum(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their covariances, or None if the likelihood has no finite maximum.

    Near a maximum each step is far smaller than the one before.  Without one the steps keep
    their size while next to nothing is left to gain.
    """
    slopes, before = np.zeros(k), math.inf
    value, slope, information = _sums(rows, k, slopes)
    for _ in range(MOST_STEPS):
        try:
            step = np.linalg.solve(information, slope)
        except np.linalg.LinAlgError:
            return None
        if not np.isfinite(step).all():
            return None
        size = np.abs(step).max()
        if size < 1e-9 * (1 + np.abs(slopes).max()):
            return slopes, np.linalg.inv(information)
        if slope @ step < 1e-4 and size > before / 2:
            return None
        before = size
        after = _sums(rows, k, slopes + step)
        while not after[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-12:
            step = step / 2
            after = _sums(rows, k, slopes + step)
        slopes, (value, slope, information) = slopes + step, after
    return None


def name_effects(metrics: DataFrame, predictors: Sequence[str] = MODELS["lr_9"], response: str = RESPONSE) -> DataFrame:
    """Per predictor: files (rows used), estimate, std_error and two-sided p_value.

    Rows with a null are left out, and so are runs without any fix, which say nothing about the
    predictors.  A predictor that follows from the runs and earlier predictors has nulls; all
    have if the likelihood has no finite maximum.
    """
    rows = (metrics.select("run", F.col(response).cast("double").alias("y"), *[F.col(p).cast("double").alias(p) for p in predictors])
            .dropna().where("y >= 0"))
    means = (rows.groupBy("run").agg(F.sum("y").alias("fixes"), *[F.avg(p).alias(f"mean_{i}") for i, p in enumerate(predictors)])
             .where("fixes > 0"))
    rows = stored(rows.join(means, "run").select(
        "run", "y", *predictors, *[(F.col(p) - F.col(f"mean_{i}")).alias(f"c{i}") for i, p in enumerate(predictors)]), "effects")
    every = range(len(predictors))
    sums = rows.agg(F.count("*"), *[F.sum(F.col(p) * F.col(p)) for p in predictors],
                    *[F.sum(F.col(f"c{i}") * F.col(f"c{j}")) for i in every for j in every]).first()
    files, kept = sums[0], []
    if files:
        raw = np.array(sums[1:len(predictors) + 1])
        within = np.array(sums[len(predictors) + 1:]).reshape(len(predictors), -1)
        for i in every:
            left = within[i, i]
            if kept:
                left -= within[i, kept] @ np.linalg.solve(within[np.ix_(kept, kept)], within[kept, i])
            # Rounding leaves a trace of a predictor that is constant in every run.
            if within[i, i] > 1e-20 * raw[i] and left > ALIAS_TOLERANCE * within[i, i]:
                kept.append(i)
    found = {}
    if kept:
        scale = np.sqrt(np.diag(within)[kept] / files)
        scaled = rows.select("run", "y", *[(F.col(f"c{i}") / F.lit(float(s))).alias(f"x{at}")
                                           for at, (i, s) in enumerate(zip(kept, scale))])
        best = _maximum(scaled, len(kept))
        if best:
            errors = np.sqrt(np.diag(best[1])) / scale
            found = {predictors[i]: (float(b), float(e), math.erfc(abs(b / e) / math.sqrt(2)))
                     for i, b, e in zip(kept, best[0] / scale, errors)}
    return metrics.sparkSession.createDataFrame(
        [(p, files, *found.get(p, (None, None, None))) for p in predictors],
        "predictor string, files long, estimate double, std_error double, p_value double")
