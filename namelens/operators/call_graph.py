"""The call graph of a project: which methods matter most.

Nodes are method names and links lead from a method to each name that it calls.  A name's
rank is its PageRank: calls from important methods weigh more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelens.session import stored

DAMPING = 0.85
ROUNDS = 8           # rounds between two saved states
TOLERANCE = 2e-4     # largest relative change of a rank over that many rounds
NODE = ["run", "name"]


def method_rank(calls: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Per run and name: callers, callees and rank.

    ``calls`` has run, method and callee; repeats add nothing, and a method may call itself.
    With N names, rank(v) = (1 - damping) / N + damping * (sum of rank(u) / callees(u) over the
    callers u + D / N), where D is the rank of names that call nothing.  Ranks of a run sum to 1.

    The share of D is the same for every name, so leaving it out changes all ranks by one
    factor: weights are computed without it and divided by their sum at the end.  Rounds stop
    when no rank of any run changes by more than ``tolerance``; the weights lose the rest of
    their error by a factor of ``damping`` or less in each round.  Links and weights are spread by
    run and name, so one large project is the work of many tasks.  They are joined by sorting: a
    broadcast would send them through the driver in every round.
    """
    links = stored(calls.select("run", "method", "callee").distinct(), "links")
    end = lambda name, callers, callees: links.select("run", F.col(name).alias("name"), F.lit(callers).alias("callers"),
                                                      F.lit(callees).alias("callees"))
    nodes = stored(end("method", 0, 1).union(end("callee", 1, 0)).groupBy(*NODE)
                   .agg(F.sum("callers").alias("callers"), F.sum("callees").alias("callees")), "nodes")
    base = nodes.select(*NODE, F.lit(1 - damping).alias("weight"))
    shares = links.withColumnRenamed("method", "name").hint("merge").join(
        nodes.select(*NODE, F.try_divide(F.lit(damping), "callees").alias("share")), NODE)
    shares = stored(shares, "shares")

    weights, change = base, None
    while change is None or change > tolerance:
        after = weights
        for _ in range(ROUNDS):
            passed = shares.hint("merge").join(after, NODE).select("run", F.col("callee").alias("name"),
                                                     (F.col("weight") * F.col("share")).alias("weight"))
            after = base.union(passed).groupBy(*NODE).agg(F.sum("weight").alias("weight"))
        after = stored(after, "weights")
        change = _largest_change(weights, after)
        weights = after
    return (nodes.hint("merge").join(_ranks(weights), NODE)
            .select(*NODE, F.col("callers").cast("long"), F.col("callees").cast("long"), "rank"))


def _ranks(weights: DataFrame) -> DataFrame:
    totals = weights.groupBy("run").agg(F.sum("weight").alias("total"))
    return weights.join(totals, "run").select(*NODE, (F.col("weight") / F.col("total")).alias("rank"))


def _largest_change(before: DataFrame, after: DataFrame) -> float:
    pairs = _ranks(before).withColumnRenamed("rank", "old").hint("merge").join(_ranks(after), NODE)
    return pairs.agg(F.max(F.abs(F.col("rank") / F.col("old") - 1))).first()[0] or 0.0
