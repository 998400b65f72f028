"""Statistics over the metrics table, pooled over all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.operators import effects
from namelens.operators import stats as S
from namelens.plans.records_jobs import metrics_table


def corr_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the eight numeric metrics columns, long form."""
    return S.pearson(metrics_table(spark, tables_dir))


def corr_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman matrix (Pearson of midranks), long form."""
    return S.spearman(metrics_table(spark, tables_dir))


def corr_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, r, t and two-sided p-value for every ordered pair x != y."""
    corr = S.with_significance(S.pearson(metrics_table(spark, tables_dir), diagonal=False))
    return corr.select("x", "y", "n", "r", "t", "p_value")


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.metric_correlations(metrics_table(spark, tables_dir))


def name_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each naming metric goes with fixes at equal file size, within projects."""
    return effects.name_effects(metrics_table(spark, tables_dir))


def metric_midranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midrank of every distinct value of each numeric column."""
    rows = S.complete_rows(metrics_table(spark, tables_dir))
    return S.midranks(rows).select("metric", "value", "rows", "midrank")


def correlations_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: Pearson and Spearman r of bug_fixes with each other column."""
    return S.correlations_by_group(metrics_table(spark, tables_dir), ["run"])


def ols_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slope of bug_fixes on id_unique (model lr_1)."""
    return S.simple_line(metrics_table(spark, tables_dir))


def ols_multiple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the ten fixed models."""
    return S.model_terms(metrics_table(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, p, R^2, adjusted R^2 and RMSE of the ten fixed models."""
    return S.model_comparison(metrics_table(spark, tables_dir))


def fitted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lr_9 fitted fix count beside the actual one, per metrics row."""
    return S.fitted_values(metrics_table(spark, tables_dir), S.MODELS["lr_9"])


def backward_elimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.backward_elimination(metrics_table(spark, tables_dir))


def cross_validated_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE of the ten fixed models."""
    return S.cross_validated_rmse(metrics_table(spark, tables_dir))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_quantiles(metrics_table(spark, tables_dir)).select(
        "metric", F.col("q").cast("double"), F.col("value").cast("double"))
