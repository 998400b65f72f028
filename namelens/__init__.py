"""namelens: naming metrics and bug-fix history of Java repositories on Spark.

The library asks whether the names used in a Java file predict how many bug-fix
commits touched it.  It reads source snapshots, an exported commit log and the
text records of a name extractor and a fix counter, and turns them into
per-file naming metrics, fix counts, correlations and least-squares models.

Every operator is a plain function over DataFrames; the caller owns the
SparkSession.  Sub-packages:

* ``sources``   -- table readers with explicit schemas, colon-record parsers, sinks
* ``functions`` -- column expressions (name tokens, fix patterns, git path unquoting)
                   and the per-file Java scanner used inside ``mapInArrow``
* ``operators`` -- relational operators: metrics, history, extraction, statistics
* ``plans``     -- end-to-end jobs, one per named query
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
