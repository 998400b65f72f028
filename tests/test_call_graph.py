"""Method ranks against the exact solution of their equations."""

import random

import numpy as np

from namelens.operators import call_graph
from namelens.operators.call_graph import method_rank


def exact(links, d=0.85):
    names = sorted({name for link in links for name in link})
    n, at = len(names), {name: i for i, name in enumerate(names)}
    m = np.zeros((n, n))
    for u in names:
        callees = {b for a, b in links if a == u}
        m[[at[b] for b in callees] if callees else slice(None), at[u]] = 1 / (len(callees) or n)
    rank = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {name: (sum((u, name) in links for u in names), sum((name, v) in links for v in names), rank[at[name]])
            for name in names}


def test_ranks_equal_the_exact_solution(spark):
    pick = random.Random(2)
    runs = {"one": {("a", "b")}, "self": {("x", "x")}, "chain": {(f"c{i}", f"c{i + 1}") for i in range(30)},
            "ring": {(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)} | {("r0", "out"), ("", "r3")},
            "random": {(f"m{pick.randint(0, 40)}", f"m{int(pick.random() ** 3 * 60)}") for _ in range(150)}}
    rows = [(run, *link) for run, links in runs.items() for link in sorted(links)] * 2
    got = {}
    for r in method_rank(spark.createDataFrame(rows, "run string, method string, callee string")).collect():
        got.setdefault(r.run, {})[r.name] = (r.callers, r.callees, r["rank"])
    assert abs(got["one"]["b"][2] - 0.649123) < 1e-6
    for run, links in runs.items():
        want = exact(links)
        assert got[run].keys() == want.keys()
        assert all(got[run][v][:2] == want[v][:2] and abs(got[run][v][2] / want[v][2] - 1) < 1e-3 for v in want), run
        assert abs(sum(rank for *_, rank in got[run].values()) - 1) < 1e-9


def test_no_calls(spark):
    assert method_rank(spark.createDataFrame([], "run string, method string, callee string")).collect() == []


def test_rounds_send_no_links_through_the_driver(spark, monkeypatch):
    plans, store = [], call_graph.stored
    monkeypatch.setattr(call_graph, "stored", lambda df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or store(df, name))
    method_rank(spark.createDataFrame([("one", "a", "b"), ("one", "b", "c")], "run string, method string, callee string"))
    assert len(plans) > 3
    assert not any("BroadcastExchange" in plan for plan in plans)
