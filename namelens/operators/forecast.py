"""Forecast of bug fixes: a model fitted on one period of history and applied to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.operators.stats import Moments, fit
from namelens.session import stored

FILE = ["repo", "path"]
YEARS = 2
TRAITS = ("id_unique", "method_avg", "method_unique", "token_avg", "token_unique", "file_size")


def fixes_by_period(fix_paths: DataFrame, first_years: dict[str, int], years: int = YEARS) -> DataFrame:
    """Fix commits of each file in periods of whole years (UTC), one column for each period.

    ``fix_paths`` has distinct repo, path, commit_id and committed_at.
    """
    start = lambda year: F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))
    within = lambda year: (F.col("committed_at") >= start(year)) & (F.col("committed_at") < start(year + years))
    return fix_paths.groupBy(*FILE).agg(*[F.count_if(within(year)).alias(name) for name, year in first_years.items()])


def fix_forecast(metrics: DataFrame, fix_paths: DataFrame, year: int = 2022, years: int = YEARS) -> DataFrame:
    """Per file: recent fixes, the number predicted for the next period, and the actual one.

    ``metrics`` has a row (repo, path, file_size and naming metrics) for each file.  The model
    explains the fixes of the period from ``year`` on by those of the period before and the
    file's size and names.  The forecast moves on by one period: recent fixes take the place of
    earlier ones.  So nothing that happens after the recent period can change a forecast.
    """
    periods = {"earlier": year - years, "recent": year, "actual": year + years}
    counts = fixes_by_period(fix_paths, periods, years)
    rows = stored(metrics.select(*FILE, *TRAITS).join(counts, FILE, "left").fillna(0, list(periods)), "forecast-input")
    model = fit(Moments.of(rows, ["recent", "earlier", *TRAITS]), "recent", ["earlier", *TRAITS])
    predicted = F.lit(model.intercept)
    for name, estimate in model.coef.items():
        predicted = predicted + F.lit(estimate) * F.col("recent" if name == "earlier" else name)
    return rows.select(*FILE, "recent", predicted.alias("predicted"), "actual")
