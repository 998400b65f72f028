"""The forecast against numpy's least squares, and what later fixes may change."""

import random

import numpy as np
from pyspark.sql import functions as F

from namelens.operators.forecast import TRAITS, fix_forecast


def test_forecast(spark):
    pick = random.Random(4)
    files = [("r", f"f{i}", *[pick.randint(1, 50) + 0.5 for _ in TRAITS]) for i in range(60)]
    metrics = spark.createDataFrame(files, f"repo string, path string, {', '.join(f'{t} double' for t in TRAITS)}")
    # A predictor that follows from earlier ones is dropped.
    metrics = metrics.withColumn("token_avg", F.col("id_unique") * 2 + 1)
    fixes = [("r", path, str(k), pick.choice([2019, 2020, 2021, 2022, 2022, 2023, 2024, 2025, 2026]))
             for _, path, *_ in files[5:] for k in range(pick.randint(0, 9))]
    fix_paths = (spark.createDataFrame(fixes, "repo string, path string, commit_id string, year int")
                 .withColumn("committed_at", F.expr("timestamp_micros(unix_micros(cast(make_date(year, 1, 1) as timestamp)))")))
    count = lambda path, first: sum(p == path and first <= year < first + 2 for _, p, _, year in fixes)
    rows = {r.path: r for r in fix_forecast(metrics, fix_paths).collect()}
    traits = np.array([[r[t] for t in TRAITS if t != "token_avg"] for r in metrics.orderBy("path").collect()])
    paths = sorted(rows)
    f = {year: np.array([count(p, year) for p in paths]) for year in (2020, 2022, 2024)}
    design = lambda fixed: np.column_stack([np.ones(len(paths)), fixed, traits])
    beta = np.linalg.lstsq(design(f[2020]), f[2022], rcond=None)[0]
    assert np.allclose([rows[p].predicted for p in paths], design(f[2022]) @ beta)
    assert [(rows[p].recent, rows[p].actual) for p in paths] == list(zip(f[2022], f[2024]))

    later = fix_forecast(metrics, fix_paths.where("year < 2024")).collect()
    assert {r.path: r.predicted for r in later} == {p: r.predicted for p, r in rows.items()}
    assert not any(r.actual for r in later)
