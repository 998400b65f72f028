"""Correlation, ranks and least-squares models over the metrics table.

Work split.  Executors do every pass over the rows: one aggregation of
``covar_samp`` / ``var_samp`` / ``avg`` (numerically stable merges), a bucketed
rank computation, and a moments pass grouped by fold.  Only matrices of at most
8 x 8 per group reach the driver, where the models are solved.  Fitted values
are computed back on the executors from the coefficients as literals.

Nulls: rows with a null in any used column are dropped once, so every
statistic of one call sees the same ``n`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from namelens.session import reused, stored

RESPONSE = "bug_fixes"
NUMERIC_COLUMNS = ("bug_fixes", "file_size", "id_avg", "id_unique", "method_avg",
                   "method_unique", "token_avg", "token_unique")
PREDICTORS = ("file_size", "id_avg", "id_unique", "method_avg", "method_unique",
              "token_avg", "token_unique")

# The ten fixed models of bug_fixes, with their predictors in order.
MODELS = {
    "lr_1": ("id_unique",),
    "lr_2": ("id_unique", "id_avg"),
    "lr_3": ("id_unique", "id_avg", "method_avg"),
    "lr_4": ("id_unique", "method_avg"),
    "lr_5": ("id_unique", "method_avg", "method_unique"),
    "lr_6": ("id_unique", "method_avg", "method_unique", "token_avg"),
    "lr_7": ("id_unique", "method_avg", "method_unique", "token_avg", "token_unique"),
    "lr_8": ("id_unique", "method_avg", "method_unique", "token_unique"),
    "lr_9": ("id_unique", "method_avg", "method_unique", "token_avg", "token_unique", "file_size"),
    "lr_10": ("id_unique", "method_avg", "method_unique", "token_avg", "file_size"),
}

# Relative residual variance below which a predictor counts as a linear
# combination of the intercept and the earlier predictors.
ALIAS_TOLERANCE = 1e-10


def complete_rows(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Rows with no null in ``columns``, the columns cast to double."""
    wanted = set(columns)
    out = df.select(*[F.col(c).cast("double").alias(c) if c in wanted else F.col(c)
                      for c in df.columns])
    return out.dropna(subset=list(columns))


# ---------------------------------------------------------------------------
# Covariance matrix (one aggregation)

def covariance_frame(df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, the mean of each column and the sample covariance
    of each unordered pair (``cov__a__b``, ``a`` before ``b``; ``var__a``)."""
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(c).alias(f"mean__{c}") for c in columns]
    for i, a in enumerate(columns):
        aggs.append(F.var_samp(a).alias(f"var__{a}"))
        for b in columns[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
    return df.groupBy(*group).agg(*aggs)


def _cov_col(a: str, b: str, columns: Sequence[str]) -> str:
    if a == b:
        return f"var__{a}"
    if columns.index(a) > columns.index(b):
        a, b = b, a
    return f"cov__{a}__{b}"


def _r_expr(a: str, b: str, columns: Sequence[str]) -> Column:
    cov = F.col(_cov_col(a, b, columns))
    denom = F.sqrt(F.col(f"var__{a}") * F.col(f"var__{b}"))
    clamped = F.least(F.greatest(F.try_divide(cov, denom), F.lit(-1.0)), F.lit(1.0))
    # greatest/least skip nulls, so the guard for constant columns comes last.
    return F.when((F.col(f"var__{a}") > 0) & (F.col(f"var__{b}") > 0), clamped)


def correlation_long(cov: DataFrame, columns: Sequence[str], group: Sequence[str] = (),
                     diagonal: bool = True, pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Long-form Pearson correlations (group..., x, y, r, n) from ``covariance_frame``."""
    if pairs is None:
        pairs = [(a, b) for a in columns for b in columns if diagonal or a != b]
    entries = [F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), _r_expr(a, b, columns).alias("r"))
               for a, b in pairs]
    return (cov.select(*group, "n", F.explode(F.array(*entries)).alias("e"))
            .select(*group, "e.x", "e.y", "e.r", F.col("n").cast("long").alias("n")))


_CORR = T.StructType([
    T.StructField("x", T.StringType()), T.StructField("y", T.StringType()),
    T.StructField("r", T.DoubleType()), T.StructField("n", T.LongType())])


def correlation_matrix_frame(rows: DataFrame, columns: Sequence[str], diagonal: bool = True) -> DataFrame:
    """Long-form correlations of one pooled table.

    The covariance aggregate runs on the executors; its single row (an
    8 x 8 matrix at most) is turned into the long form on the driver.
    """
    m = Moments.of(rows, columns)
    out = []
    for a in columns:
        for b in columns:
            if a == b and not diagonal:
                continue
            i, j = m.index(a), m.index(b)
            va, vb = m.cov[i, i], m.cov[j, j]
            r = None
            if va > 0 and vb > 0:
                r = float(min(1.0, max(-1.0, m.cov[i, j] / math.sqrt(va * vb))))
            out.append((a, b, r, m.n))
    return rows.sparkSession.createDataFrame(out, _CORR)


def pearson(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, diagonal: bool = True) -> DataFrame:
    """Pearson matrix in long form (x, y, r, n)."""
    return correlation_matrix_frame(complete_rows(df, columns), columns, diagonal)


# ---------------------------------------------------------------------------
# Midranks, exact and distributed

def _long_values(df: DataFrame, columns: Sequence[str], group: Sequence[str],
                 extra: Sequence[str] = ()) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
               for c in columns]
    return (df.select(*group, *extra, F.explode(F.array(*entries)).alias("e"))
            .select(*group, *extra, "e.metric", "e.value"))


def midranks(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, group: Sequence[str] = (),
             buckets: int = 64) -> DataFrame:
    """(group..., metric, value, rows, midrank) for every distinct value.

    midrank = rows with a smaller value + (rows + 1) / 2.  Values are first
    counted per (metric, value), so a value held by a third of the rows is one
    row.  Ranking is split over ``buckets`` value ranges per metric, found by
    approximate quantiles; a range's offset is the count of all lower ranges.
    Ties never straddle ranges (a value's range depends on the value only), so
    the result is exact while no task sorts a whole metric.
    """
    keys = [*group, "metric"]
    counted = (_long_values(df, columns, group).groupBy(*keys, "value")
               .agg(F.count("*").alias("rows")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy(*keys).agg(
        F.percentile_approx("value", probs, 1000).alias("bounds"))
    bucketed = (counted.join(bounds, keys, "inner")
                .withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("value"))))
                .drop("bounds"))
    sizes = bucketed.groupBy(*keys, "bucket").agg(F.sum("rows").alias("bucket_rows"))
    offsets = sizes.withColumn(
        "offset",
        F.coalesce(F.sum("bucket_rows").over(
            Window.partitionBy(*keys).orderBy("bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("bucket_rows")
    within = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (bucketed.join(offsets, [*keys, "bucket"], "inner")
            .withColumn("below", F.sum("rows").over(within) - F.col("rows") + F.col("offset"))
            .select(*keys, "value", F.col("rows").cast("long"),
                    (F.col("below") + (F.col("rows") + 1) / 2.0).cast("double").alias("midrank")))


FREQUENT = 1000  # a value is frequent if it holds at least this part of the rows


def ranked_rows(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                group: Sequence[str] = ()) -> DataFrame:
    """Rows with every column replaced by its midrank (within ``group``).

    Ranks are looked up column by column, so a row stays one row.  The ranks of frequent
    values, at most ``FREQUENT`` a column, are sent to every task; those of all others are
    joined by value, which no value can then make uneven.
    """
    ranks = stored(midranks(df, columns, group), "midranks")
    n_rows = ranks.where(F.col("metric") == columns[0]).agg(F.sum("rows")).first()[0] or 0
    out = df.select(*group, *[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        own = ranks.where(F.col("metric") == c).withColumnRenamed("value", c)
        often = F.col("rows") * FREQUENT >= n_rows
        # Rows that have their rank get keys of their own, spread evenly, that match nothing.
        spread = F.pmod(F.xxhash64(*[k for k in out.columns if k not in group]), F.lit(1 << 20)) + 1
        out = (out.join(F.broadcast(own.where(often).select(*group, c, F.col("midrank").alias("_often"))), [*group, c], "left")
               .withColumn("_key", F.when(F.col("_often").isNull(), F.lit(0)).otherwise(spread))
               .join(own.where(~often).select(*group, c, F.lit(0).alias("_key"), "midrank"), [*group, c, "_key"], "left")
               .select(*group, *[k for k in out.columns if k not in (*group, c)],
                       F.coalesce("_often", "midrank").alias(f"_{c}")))
    return out.select(*group, *[F.col(f"_{c}").alias(c) for c in columns])


def spearman(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, diagonal: bool = True) -> DataFrame:
    """Spearman matrix in long form (x, y, r, n): Pearson of midranks."""
    with reused(complete_rows(df, columns).select(*columns)) as rows:
        return correlation_matrix_frame(ranked_rows(rows, columns), columns, diagonal)


# ---------------------------------------------------------------------------
# Significance

def p_value_expr(r: Column, n: Column) -> Column:
    """Two-sided p-value of Student's t for correlation ``r`` over ``n`` rows:
    the regularised incomplete beta I(1 - r^2; (n - 2) / 2, 1 / 2)."""
    x = F.lit(1.0) - r * r
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x, (n - 2).cast("double") / 2.0, F.lit(0.5)).cast("double")
    return (F.when(F.abs(r) >= 1.0, F.lit(0.0))
            .when(r.isNull() | (n <= 2), F.lit(None).cast("double"))
            .otherwise(beta))


def t_expr(r: Column, n: Column) -> Column:
    return F.when(F.abs(r) < 1.0, r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))


def with_significance(corr: DataFrame) -> DataFrame:
    return (corr.withColumn("t", t_expr(F.col("r"), F.col("n")))
            .withColumn("p_value", p_value_expr(F.col("r"), F.col("n"))))


def metric_correlations(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson and Spearman r, n and p-value for every ordered pair x != y."""
    with reused(complete_rows(df, columns).select(*columns)) as rows:
        p = pearson(rows, columns, diagonal=False).withColumn("method", F.lit("pearson"))
        s = spearman(rows, columns, diagonal=False).withColumn("method", F.lit("spearman"))
    both = p.unionByName(s)
    return (both.withColumn("p_value", p_value_expr(F.col("r"), F.col("n")))
            .select("method", "x", "y", "r", "n", "p_value"))


def correlations_by_group(df: DataFrame, group: Sequence[str], y_columns: Sequence[str] = PREDICTORS,
                          x: str = RESPONSE) -> DataFrame:
    """Per group: Pearson and Spearman r of ``x`` with each of ``y_columns``."""
    columns = (x, *y_columns)
    rows = complete_rows(df, columns)
    pairs = [(x, y) for y in y_columns]
    p = correlation_long(covariance_frame(rows, columns, group), columns, group, pairs=pairs)
    ranked = ranked_rows(rows.select(*group, *columns), columns, group)
    s = correlation_long(covariance_frame(ranked, columns, group), columns, group, pairs=pairs)
    both = (p.withColumn("method", F.lit("pearson"))
            .unionByName(s.withColumn("method", F.lit("spearman"))))
    return both.select(*group, "method", "y", "n",
                       F.when(F.col("n") >= 2, F.col("r")).alias("r"))


# ---------------------------------------------------------------------------
# Least squares from the covariance matrix

class Moments:
    """n, means and the sample covariance matrix of a set of columns."""

    def __init__(self, columns: Sequence[str], n: int, means: np.ndarray, cov: np.ndarray):
        self.columns = list(columns)
        self.n = n
        self.means = means
        self.cov = cov

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Two passes on the executors: the means, then plain sums of the
        centred values and their products (the shifted-data form, which
        keeps full precision however large the values are)."""
        with reused(df.select(*columns)) as cached:
            return cls._of(cached, columns)

    @classmethod
    def _of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        k = len(columns)
        means_row = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in columns]).first()
        n = int(means_row["n"])
        if n == 0:
            return cls(columns, 0, np.zeros(k), np.zeros((k, k)))
        means = np.array([means_row[c] for c in columns], dtype=float)
        centred = df.select(*[(F.col(c) - F.lit(float(mu))).alias(c) for c, mu in zip(columns, means)])
        aggs = [F.sum(c).alias(f"s__{c}") for c in columns]
        for i, a in enumerate(columns):
            for b in columns[i:]:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"p__{a}__{b}"))
        row = centred.agg(*aggs).first()
        s_vec = np.array([row[f"s__{c}"] for c in columns], dtype=float)
        prod = np.zeros((k, k))
        for i, a in enumerate(columns):
            for j in range(i, k):
                prod[i, j] = prod[j, i] = row[f"p__{a}__{columns[j]}"]
        cov = (prod - np.outer(s_vec, s_vec) / n) / max(n - 1, 1) if n > 1 else np.zeros((k, k))
        return cls(columns, n, means + s_vec / n, cov)

    def index(self, name: str) -> int:
        return self.columns.index(name)


class Fit:
    """A least-squares fit with intercept; aliased predictors have no estimate."""

    def __init__(self, predictors, kept, coef, intercept, sse, sst, n):
        self.predictors = list(predictors)
        self.kept = list(kept)
        self.coef = dict(coef)
        self.intercept = intercept
        self.sse = float(sse)
        self.sst = float(sst)
        self.n = int(n)

    @property
    def p(self) -> int:
        return len(self.kept)

    @property
    def r2(self) -> float | None:
        if self.sst <= 0:
            return None
        return 1.0 - self.sse / self.sst

    @property
    def adj_r2(self) -> float | None:
        r2 = self.r2
        if r2 is None or self.n - self.p - 1 <= 0:
            return None
        return 1.0 - (1.0 - r2) * (self.n - 1) / (self.n - self.p - 1)

    @property
    def rmse(self) -> float | None:
        return math.sqrt(max(self.sse, 0.0) / self.n) if self.n > 0 else None


def fit(m: Moments, response: str, predictors: Sequence[str]) -> Fit:
    """Solve the normal equations on standardised, centred moments.

    Predictors are admitted in order; one whose variance left after regressing
    on the intercept and the admitted ones is below ``ALIAS_TOLERANCE`` of its
    own variance is aliased and gets no estimate (R reports NA there).
    """
    yi = m.index(response)
    scale = np.sqrt(np.clip(np.diag(m.cov), 0.0, None))
    kept: list[str] = []
    for name in predictors:
        j = m.index(name)
        if scale[j] == 0:
            continue
        idx = [m.index(k) for k in kept]
        cjj = m.cov[j, j]
        if idx:
            a = m.cov[np.ix_(idx, idx)]
            b = m.cov[idx, j]
            resid = cjj - b @ np.linalg.solve(a, b)
        else:
            resid = cjj
        if resid > ALIAS_TOLERANCE * cjj:
            kept.append(name)
    idx = [m.index(k) for k in kept]
    syy = m.cov[yi, yi]
    dof = m.n - 1
    if idx:
        s = scale[idx]
        a = m.cov[np.ix_(idx, idx)] / np.outer(s, s)
        b = m.cov[idx, yi] / s
        beta_std = np.linalg.solve(a, b)
        beta = beta_std / s
        explained = float(beta @ m.cov[idx, yi])
    else:
        beta = np.zeros(0)
        explained = 0.0
    intercept = float(m.means[yi] - (beta @ m.means[idx] if idx else 0.0))
    coef = {name: float(v) for name, v in zip(kept, beta)}
    sse = max(syy - explained, 0.0) * dof
    return Fit(predictors, kept, coef, intercept, sse, syy * dof, m.n)


def model_fits(df: DataFrame, models: dict = MODELS, response: str = RESPONSE) -> dict[str, Fit]:
    columns = [response] + sorted({p for ps in models.values() for p in ps})
    m = Moments.of(complete_rows(df, columns), columns)
    return {name: fit(m, response, preds) for name, preds in models.items()}


_TERMS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType())])

_SCORES = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("p", T.IntegerType()), T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()), T.StructField("rmse", T.DoubleType())])


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def model_terms(df: DataFrame, models: dict = MODELS, response: str = RESPONSE) -> DataFrame:
    """One row per model and term ('intercept' first), null when aliased."""
    fits = model_fits(df, models, response)
    rows = []
    for name, f in fits.items():
        rows.append((name, "intercept", f.intercept))
        rows += [(name, p, f.coef.get(p)) for p in f.predictors]
    return _spark(df).createDataFrame(rows, _TERMS)


def simple_line(df: DataFrame, x: str = "id_unique", y: str = RESPONSE, model: str = "lr_1") -> DataFrame:
    """Least-squares line y = a + b x from built-in regression aggregates."""
    rows = complete_rows(df, (x, y))
    agg = rows.agg(F.regr_slope(y, x).alias("b"), F.avg(y).alias("ybar"),
                   F.avg(x).alias("xbar"), F.var_samp(x).alias("vx"))
    b = F.when(F.col("vx") > 0, F.col("b"))
    a = F.col("ybar") - F.coalesce(b, F.lit(0.0)) * F.col("xbar")
    return agg.select(F.explode(F.array(
        F.struct(F.lit(model).alias("model"), F.lit("intercept").alias("term"), a.alias("estimate")),
        F.struct(F.lit(model).alias("model"), F.lit(x).alias("term"), b.alias("estimate")),
    )).alias("t")).select("t.model", "t.term", "t.estimate")


def model_comparison(df: DataFrame, models: dict = MODELS, response: str = RESPONSE) -> DataFrame:
    """n, estimable predictors, R^2, adjusted R^2 and in-sample RMSE per model."""
    fits = model_fits(df, models, response)
    rows = [(name, f.n, f.p, f.r2, f.adj_r2, f.rmse) for name, f in fits.items()]
    return _spark(df).createDataFrame(rows, _SCORES)


def fitted_values(df: DataFrame, predictors: Sequence[str], response: str = RESPONSE,
                  keep: Sequence[str] = ("run", "filename")) -> DataFrame:
    """Each complete row with actual, fitted and residual of the fit of
    ``response`` on ``predictors``; the prediction runs on the executors."""
    f = model_fits(df, {"m": tuple(predictors)}, response)["m"]
    rows = complete_rows(df, [response, *predictors])
    fitted = F.lit(f.intercept)
    for name, b in f.coef.items():
        fitted = fitted + F.lit(b) * F.col(name)
    return rows.select(*keep, F.col(response).alias("actual"), fitted.alias("fitted"),
                       (F.col(response) - fitted).alias("residual"))


def backward_elimination(df: DataFrame, predictors: Sequence[str] = PREDICTORS,
                         response: str = RESPONSE) -> DataFrame:
    """Drop, step by step, the predictor whose removal gives the highest
    adjusted R^2 (ties to the alphabetically first) while that is at least the
    current value; the last predictor is never dropped."""
    columns = [response, *sorted(predictors)]
    m = Moments.of(complete_rows(df, columns), columns)
    current = sorted(predictors)
    score = fit(m, response, current).adj_r2
    steps = [(0, None, list(current), score)]
    while len(current) > 1:
        best = None
        for name in current:  # alphabetical, so ties keep the first
            rest = [p for p in current if p != name]
            s = fit(m, response, rest).adj_r2
            if s is not None and (best is None or s > best[1]):
                best = (name, s)
        if best is None or score is None or best[1] < score:
            break
        current = [p for p in current if p != best[0]]
        score = best[1]
        steps.append((len(steps), best[0], list(current), score))
    schema = T.StructType([
        T.StructField("step", T.IntegerType()), T.StructField("dropped", T.StringType()),
        T.StructField("predictors", T.ArrayType(T.StringType())),
        T.StructField("adj_r2", T.DoubleType())])
    return _spark(df).createDataFrame(steps, schema)


# ---------------------------------------------------------------------------
# Cross-validation from per-fold moments

def fold_moments(df: DataFrame, columns: Sequence[str], folds: int, fold_key: Sequence[str]):
    """Per fold: n, sums and cross-product sums of the columns centred on their
    global means (one aggregation pass after the means)."""
    means_row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    means = np.array([means_row[c] for c in columns], dtype=float)
    centred = df.select(
        F.pmod(F.xxhash64(*fold_key), F.lit(folds)).alias("fold"),
        *[(F.col(c) - F.lit(float(mu))).alias(c) for c, mu in zip(columns, means)])
    aggs = [F.count("*").alias("n")] + [F.sum(c).alias(f"s__{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"p__{a}__{b}"))
    out = {}
    for row in centred.groupBy("fold").agg(*aggs).collect():  # one row per fold
        k = len(columns)
        s = np.array([row[f"s__{c}"] for c in columns], dtype=float)
        p = np.zeros((k, k))
        for i, a in enumerate(columns):
            for j in range(i, k):
                p[i, j] = p[j, i] = row[f"p__{a}__{columns[j]}"]
        out[row["fold"]] = (int(row["n"]), s, p)
    return means, out


def _moments_from_sums(columns, n, s, p) -> Moments:
    if n == 0:
        return Moments(columns, 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns))))
    mean = s / n
    cov = (p - n * np.outer(mean, mean)) / max(n - 1, 1)
    return Moments(columns, n, mean, cov)


def _test_sse(f: Fit, columns, yi, n, s, p) -> float:
    """Sum over a fold of (y - a - b.x)^2 from its sums and cross-products."""
    w = np.zeros(len(columns))
    w[yi] = 1.0
    c = -f.intercept
    for name, b in f.coef.items():
        w[columns.index(name)] -= b
    return float(w @ p @ w + 2 * c * (w @ s) + n * c * c)


def cross_validated_rmse(df: DataFrame, models: dict = MODELS, response: str = RESPONSE,
                         folds: int = 5, fold_key: Sequence[str] | None = None) -> DataFrame:
    """K-fold cross-validated RMSE of each model.

    Rows are assigned to folds by a hash of their values, so the split is
    deterministic and repeated rows land in the same fold.  Training moments
    are the totals minus the held-out fold's; held-out squared errors expand
    into the fold's sums, so the rows are read twice (means, then moments).
    """
    columns = [response] + sorted({p for ps in models.values() for p in ps})
    rows = complete_rows(df, columns)
    key = list(fold_key or rows.columns)
    _, per_fold = fold_moments(rows, columns, folds, key)
    total_n = sum(v[0] for v in per_fold.values())
    total_s = sum(v[1] for v in per_fold.values())
    total_p = sum(v[2] for v in per_fold.values())
    yi = 0
    out = []
    for name, preds in models.items():
        sse = 0.0
        used = 0
        for fold, (n, s, p) in sorted(per_fold.items()):
            train = _moments_from_sums(columns, total_n - n, total_s - s, total_p - p)
            f = fit(train, response, preds)
            sse += _test_sse(f, columns, yi, n, s, p)
            used += n
        full = fit(_moments_from_sums(columns, total_n, total_s, total_p), response, preds)
        out.append((name, len(per_fold), used, math.sqrt(sse / used) if used else None, full.rmse))
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("folds", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("cv_rmse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType())])
    return _spark(df).createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """(metric, q, value) from ``percentile_approx``; values come from the
    column and their rank error is at most n / accuracy."""
    rows = complete_rows(df, columns)
    long = _long_values(rows, columns, ())
    qs = long.groupBy("metric").agg(
        F.percentile_approx("value", list(probabilities), accuracy).alias("vals"))
    return (qs.select("metric", F.posexplode("vals").alias("i", "value"))
            .select("metric", F.element_at(F.array(*[F.lit(float(q)) for q in probabilities]),
                                           F.col("i") + 1).alias("q"), "value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the Pearson matrix, given the metrics
# table's SQL as a CTE named ``fm``.

def pearson_sql(metrics_sql: str, columns: Sequence[str] = NUMERIC_COLUMNS,
                diagonal: bool = True) -> str:
    parts = []
    for a in columns:
        for b in columns:
            if a == b and not diagonal:
                continue
            r = (f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
                 f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})))) END")
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, {r} AS r, count(*) AS n FROM fm")
    return f"WITH fm AS ({metrics_sql})\n" + "\nUNION ALL\n".join(parts)


def midranks_sql(metrics_sql: str, columns: Sequence[str] = NUMERIC_COLUMNS) -> str:
    unions = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS metric, CAST({c} AS DOUBLE) AS value FROM fm" for c in columns)
    return f"""WITH fm AS ({metrics_sql}),
lv AS ({unions}),
c AS (SELECT metric, value, count(*) AS rows FROM lv GROUP BY metric, value)
SELECT metric, value, rows,
       (sum(rows) OVER (PARTITION BY metric ORDER BY value) - rows) + (rows + 1) / 2.0 AS midrank
FROM c"""


def spearman_sql(metrics_sql: str, columns: Sequence[str] = NUMERIC_COLUMNS,
                 diagonal: bool = True) -> str:
    """Pearson of midranks: rank() is one more than the rows below a value,
    and ties add half of their number less one."""
    ranks = ",\n       ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
        for c in columns)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    return pearson_sql(f"SELECT {ranks}\nFROM ({metrics_sql}) WHERE {complete}", columns, diagonal)


def simple_line_sql(metrics_sql: str, x: str = "id_unique", y: str = RESPONSE,
                    model: str = "lr_1") -> str:
    return f"""WITH fm AS ({metrics_sql}),
d AS (SELECT CAST({y} AS DOUBLE) AS y, CAST({x} AS DOUBLE) AS x FROM fm
      WHERE {y} IS NOT NULL AND {x} IS NOT NULL),
fit AS (SELECT CASE WHEN var_samp(x) > 0 THEN regr_slope(y, x) END AS b,
               avg(y) AS ybar, avg(x) AS xbar FROM d)
SELECT '{model}' AS model, 'intercept' AS term, ybar - coalesce(b, 0) * xbar AS estimate FROM fit
UNION ALL
SELECT '{model}', '{x}', b FROM fit"""


def correlations_by_group_sql(metrics_sql: str, group: str = "run",
                              y_columns: Sequence[str] = PREDICTORS, x: str = RESPONSE) -> str:
    """Per group, Pearson and Spearman r of ``x`` with each of ``y_columns``."""
    columns = (x, *y_columns)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    values = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    ranks = ", ".join(
        f"rank() OVER (PARTITION BY {group} ORDER BY {c})"
        f" + (count(*) OVER (PARTITION BY {group}, {c}) - 1) / 2.0 AS {c}" for c in columns)

    def r(y: str) -> str:
        return (f"CASE WHEN count(*) >= 2 AND var_samp({x}) > 0 AND var_samp({y}) > 0 THEN "
                f"greatest(-1.0, least(1.0, covar_samp({x}, {y}) / sqrt(var_samp({x}) * var_samp({y})))) END")

    selects = [f"SELECT {group}, '{method}' AS method, '{y}' AS y, count(*) AS n, {r(y)} AS r "
               f"FROM {source} GROUP BY {group}"
               for method, source in (("pearson", "v"), ("spearman", "rk")) for y in y_columns]
    return (f"WITH fm AS ({metrics_sql}),\n"
            f"v AS (SELECT {group}, {values} FROM fm WHERE {complete}),\n"
            f"rk AS (SELECT {group}, {ranks} FROM v)\n" + "\nUNION ALL\n".join(selects))
