import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from namelens.operators import stats as S
from namelens.plans import records_jobs

X5 = [1, 2, 3, 4, 5]
Y5 = [2, 4, 5, 4, 5]


def small(spark, x=X5, y=Y5):
    return spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")


def test_pearson_spearman_significance_example(spark):
    df = small(spark)
    p = {(r.x, r.y): r for r in S.with_significance(S.pearson(df, ("x", "y"))).collect()}
    assert p[("x", "y")].r == pytest.approx(0.774597, abs=1e-6)
    assert p[("x", "y")].p_value == pytest.approx(0.124027, abs=1e-6)
    assert p[("x", "x")].r == pytest.approx(1.0)
    assert p[("x", "x")].p_value == 0.0 and p[("x", "x")].t is None
    s = {(r.x, r.y): r.r for r in S.spearman(df, ("x", "y")).collect()}
    assert s[("x", "y")] == pytest.approx(0.737865, abs=1e-6)


def test_midranks_example(spark):
    ranks = {r.value: (r.rows, r.midrank) for r in S.midranks(small(spark), ("y",)).collect()}
    assert ranks == {2.0: (1, 1.0), 4.0: (2, 2.5), 5.0: (2, 4.5)}


def test_midranks_bucketed_exact(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.zeros(300), rng.integers(0, 50, 700)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r.value: r.midrank for r in S.midranks(df, ("v",), buckets=8).collect()}
    order = np.argsort(vals, kind="stable")
    ranks = np.empty(len(vals))
    ranks[order] = np.arange(1, len(vals) + 1)
    for v in np.unique(vals):
        assert got[v] == pytest.approx(ranks[vals == v].mean())


def test_line_and_scores_example(spark):
    df = small(spark).withColumnRenamed("x", "id_unique").withColumnRenamed("y", "bug_fixes")
    terms = {r.term: r.estimate for r in S.simple_line(df).collect()}
    assert terms == {"intercept": pytest.approx(2.2), "id_unique": pytest.approx(0.6)}
    score = S.model_comparison(df, {"lr_1": ("id_unique",)}).collect()[0]
    assert (score.n, score.p) == (5, 1)
    assert score.r2 == pytest.approx(0.6) and score.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    assert score.rmse == pytest.approx(0.692820, abs=1e-6)


def test_constant_and_collinear(spark):
    rows = [(float(i), 3.0, 2.0 * i + 1, float(i % 3), float(i * i % 7)) for i in range(12)]
    df = spark.createDataFrame(rows, "bug_fixes double, c double, twice double, a double, b double")
    corr = {(r.x, r.y): r.r for r in S.pearson(df, ("bug_fixes", "c")).collect()}
    assert corr[("bug_fixes", "c")] is None and corr[("c", "c")] is None
    terms = {r.term: r.estimate for r in S.model_terms(df, {"m": ("a", "twice", "b", "c")}).collect()}
    assert terms["c"] is None
    y = np.array([r[0] for r in rows])
    a = np.column_stack([np.ones(12), [r[3] for r in rows], [r[2] for r in rows], [r[4] for r in rows]])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    assert terms["intercept"] == pytest.approx(beta[0], abs=1e-8)
    assert [terms["a"], terms["twice"], terms["b"]] == pytest.approx(list(beta[1:]), abs=1e-8)
    aliased = {r.term: r.estimate for r in
               S.model_terms(df.withColumn("d", df.a * 2 + 1), {"m": ("a", "d")}).collect()}
    assert aliased["d"] is None and aliased["a"] is not None


def test_models_against_numpy(spark, sf001):
    fm = records_jobs.file_metrics(spark, sf001)
    pdf = fm.toPandas()
    scores = {r.model: r for r in S.model_comparison(fm).collect()}
    terms = {(r.model, r.term): r.estimate for r in S.model_terms(fm).collect()}
    y = pdf["bug_fixes"].to_numpy(float)
    for name, preds in S.MODELS.items():
        a = np.column_stack([np.ones(len(pdf))] + [pdf[p].to_numpy(float) for p in preds])
        beta, *_ = np.linalg.lstsq(a, y, rcond=None)
        sse = float(((y - a @ beta) ** 2).sum())
        sst = float(((y - y.mean()) ** 2).sum())
        assert scores[name].r2 == pytest.approx(1 - sse / sst, abs=1e-9)
        assert scores[name].rmse == pytest.approx(math.sqrt(sse / len(y)), abs=1e-9)
        assert terms[(name, "intercept")] == pytest.approx(beta[0], rel=1e-7, abs=1e-9)
    fitted = S.fitted_values(fm, S.MODELS["lr_9"]).toPandas()
    assert abs(fitted["residual"].sum()) < 1e-6
    assert len(fitted) == len(pdf)


def least_squares(pdf, predictors, rows=slice(None)):
    """Coefficients of bug_fixes on the predictors, and the design matrix of all rows."""
    design = np.column_stack([np.ones(len(pdf))] + [pdf[p].to_numpy(float) for p in predictors])
    return np.linalg.lstsq(design[rows], pdf["bug_fixes"].to_numpy(float)[rows], rcond=None)[0], design


def test_backward_elimination_drops_the_right_predictors(spark, sf001):
    fm = records_jobs.file_metrics(spark, sf001)
    pdf = fm.toPandas()
    y = pdf["bug_fixes"].to_numpy(float)

    def adjusted(predictors):
        beta, design = least_squares(pdf, predictors)
        left = ((y - design @ beta) ** 2).sum() / (len(y) - len(predictors) - 1)
        return 1 - left / y.var(ddof=1)

    steps = S.backward_elimination(fm).orderBy("step").collect()
    current = list(steps[0].predictors)
    for step in steps[1:]:
        scores = {p: adjusted([q for q in current if q != p]) for p in current}
        assert step.dropped == max(scores, key=scores.get)
        assert step.adj_r2 == pytest.approx(scores[step.dropped], abs=1e-9)
        current.remove(step.dropped)
    assert max(adjusted([q for q in current if q != p]) for p in current) <= adjusted(current) + 1e-12


def test_cross_validation_against_numpy(spark, sf001):
    key = ["run", "filename"]
    fm = records_jobs.file_metrics(spark, sf001)
    pdf = fm.withColumn("fold", F.pmod(F.xxhash64(*key), F.lit(3))).toPandas()
    y, fold = pdf["bug_fixes"].to_numpy(float), pdf["fold"].to_numpy()
    got = {r.model: r.cv_rmse for r in S.cross_validated_rmse(fm, folds=3, fold_key=key).collect()}
    for name, predictors in S.MODELS.items():
        errors = 0.0
        for k in range(3):
            beta, design = least_squares(pdf, predictors, fold != k)
            errors += ((y - design @ beta)[fold == k] ** 2).sum()
        assert got[name] == pytest.approx(math.sqrt(errors / len(y)), rel=1e-6)


def test_backward_elimination_never_falls(spark, sf001):
    steps = S.backward_elimination(records_jobs.file_metrics(spark, sf001)).orderBy("step").collect()
    assert steps[0].dropped is None and len(steps[0].predictors) == 7
    for a, b in zip(steps, steps[1:]):
        assert b.adj_r2 >= a.adj_r2 - 1e-12
        assert len(b.predictors) == len(a.predictors) - 1


def test_cross_validation_and_quantiles(spark, sf001):
    fm = records_jobs.file_metrics(spark, sf001)
    cv = S.cross_validated_rmse(fm, folds=3).collect()
    assert len(cv) == 10 and all(r.cv_rmse >= 0 for r in cv)
    qs = S.approx_quantiles(fm).collect()
    pdf = fm.toPandas()
    n = len(pdf)
    for r in qs:
        col = np.sort(pdf[r.metric].to_numpy(float))
        lo = np.searchsorted(col, r.value, side="left") + 1
        hi = np.searchsorted(col, r.value, side="right")
        target = r.q * n
        assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_cross_validation_of_few_or_no_rows(spark):
    columns = [S.RESPONSE, *S.PREDICTORS]
    rows = spark.createDataFrame([[1.0] * len(columns)], ", ".join(f"{c} double" for c in columns))
    assert {r.n for r in S.cross_validated_rmse(rows).collect()} == {1}
    assert {(r.n, r.cv_rmse) for r in S.cross_validated_rmse(rows.limit(0)).collect()} == {(0, None)}
