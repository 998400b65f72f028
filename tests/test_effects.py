"""Name effects against a Poisson regression with an explicit intercept for each run."""

import numpy as np

from namelens.operators.effects import name_effects

COLUMNS = ["a", "b", "c", "d"]
SCHEMA = "run string, bug_fixes long, a double, b double, c double, d double"


def made_up_rows(seed=1):
    """Rows whose c follows from a, b and the run, and a run without fixes."""
    pick = np.random.default_rng(seed)
    rows = []
    for run in range(6):
        for _ in range(25):
            a, b, d = pick.normal(5, 2), pick.normal(0, 1), pick.normal(1000, 300)
            y = 0 if run == 5 else int(pick.poisson(np.exp(0.2 * run + 0.1 * a - 0.3 * b)))
            rows.append((f"r{run}", y, a, b, 2 * a - b + run, d))
    return rows


def explicit(rows):
    rows = [r for r in rows if r[0] != "r5"]
    x = np.array([[r[0] == f"r{i}" for i in range(5)] + [r[2], r[3], r[5] / 1000] for r in rows], float)
    y, beta = np.array([r[1] for r in rows], float), np.zeros(8)
    for _ in range(50):
        mean = np.exp(x @ beta)
        information = x.T @ (mean[:, None] * x)
        beta += np.linalg.solve(information, x.T @ (y - mean))
    scale = np.array([1, 1, 1000])
    return beta[5:] / scale, np.sqrt(np.diag(np.linalg.inv(information)))[5:] / scale


def test_estimates_equal_an_explicit_regression(spark):
    rows = made_up_rows()
    got = name_effects(spark.createDataFrame(rows, SCHEMA), COLUMNS).collect()
    assert [r.predictor for r in got] == COLUMNS and {r.files for r in got} == {125}
    assert got[2].estimate is None and got[2].p_value is None
    beta, errors = explicit(rows)
    kept = [got[0], got[1], got[3]]
    assert np.allclose([r.estimate for r in kept], beta, rtol=1e-6)
    assert np.allclose([r.std_error for r in kept], errors, rtol=1e-6)
    assert kept[1].p_value < 1e-3
    twice = name_effects(spark.createDataFrame(rows * 2, SCHEMA), COLUMNS).collect()
    assert np.allclose([twice[0].estimate, twice[0].std_error * 2**0.5], [got[0].estimate, got[0].std_error])


def test_no_finite_maximum_and_no_rows(spark):
    # Only the largest value of each run has fixes, so a steeper slope always fits better.
    rows = [(run, 3 * (a == 4), float(a), 1.0, 1.0, 1.0) for run in "xy" for a in range(5)]
    for data, files in ((rows, 10), ([], 0)):
        got = name_effects(spark.createDataFrame(data, SCHEMA), COLUMNS).collect()
        assert [(r.files, r.estimate, r.std_error, r.p_value) for r in got] == [(files, None, None, None)] * 4
