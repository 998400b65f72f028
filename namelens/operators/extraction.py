"""Declarations and calls of Java source files, as Spark jobs.

``syntax_nodes`` runs the per-file scanner inside ``mapInArrow`` (Arrow
batches, one Python call per batch) and yields one row per node with its
character span.  Everything after that is relational:

* ``prune_call_subtrees`` removes every node inside a method call expression:
  per file, ordered by (begin asc, end desc), a node is inside a call exactly
  when the running maximum end of the calls before it reaches its own end.
  That is a sort within each file, not a nodes x calls comparison.
* ``scope_declarations`` / ``scope_calls`` pair nodes with every method whose
  body encloses them.  The range join is bucketed: a method is replicated into
  the fixed-width offset buckets its body covers, a node falls in one bucket,
  and the join is an equi-join on (repo, path, bucket) plus the range test.

Everything is keyed by (repo, path), never by basename, so same-named files
never mix; metrics can still be pooled by basename afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from namelens.functions import java_syntax
from namelens.session import cut_lineage

FILE = ["repo", "path"]
DECLARATION_KINDS = ("variable", "method", "type", "enum", "enum_constant", "annotation",
                     "annotation_member")
SCOPE_BUCKET = 4096


def _ship_scanner() -> None:
    """Pickle the scanner module by value, so workers need not import it."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(java_syntax)


def syntax_nodes(java_files: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """One row per node of each Java file (and one ``error`` row per file
    that does not parse): repo, path, filename, kind, name, begin_pos,
    end_pos, body_begin, begin_line, end_line.

    Only the four needed columns enter the Python workers.  When the input
    has fewer partitions than the cluster has cores (small inputs), it is
    spread out first so that the scanner runs in parallel.
    """
    _ship_scanner()
    files = java_files.select("repo", "path", "filename", "content")
    spark = files.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < want:
        files = files.repartition(want, *FILE)
    return files.mapInArrow(java_syntax.scan_batches, java_syntax.NODE_SCHEMA_DDL)


def valid_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("kind") != "error")


def unparsable_files(nodes: DataFrame) -> DataFrame:
    """(repo, path, filename, reason) of the files that did not parse."""
    return (nodes.where(F.col("kind") == "error")
            .select("repo", "path", "filename", F.col("name").alias("reason")))


def prune_call_subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes that do not lie inside a method call expression.

    A call's span covers its receiver chain and arguments, so the pruned set
    keeps exactly the outermost calls and the declarations outside calls.
    """
    w = (Window.partitionBy(*FILE).orderBy(F.col("begin_pos").asc(), F.col("end_pos").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max(F.when(F.col("kind") == "call", F.col("end_pos"))).over(w)
    return (valid_nodes(nodes).withColumn("_reach", reach)
            .where(F.col("_reach").isNull() | (F.col("_reach") < F.col("end_pos")))
            .drop("_reach"))


def declarations(pruned: DataFrame, kinds=DECLARATION_KINDS) -> DataFrame:
    return pruned.where(F.col("kind").isin(*kinds))


def extract_names(pruned: DataFrame, kinds) -> DataFrame:
    """(repo, path, filename, name) of the given declaration kinds."""
    return declarations(pruned, kinds).select("repo", "path", "filename", "name")


def extract_calls(pruned: DataFrame) -> DataFrame:
    """(repo, path, filename, callee) of the outermost calls."""
    return (pruned.where(F.col("kind") == "call")
            .select("repo", "path", "filename", F.col("name").alias("callee")))


def extract_kinds(pruned: DataFrame, kinds) -> DataFrame:
    """(repo, path, filename, kind, name) of the given declaration kinds."""
    return declarations(pruned, kinds).select("repo", "path", "filename", "kind", "name")


def _enclosing(pruned: DataFrame, inner: DataFrame, bucket: int) -> DataFrame:
    """Pairs (inner node, enclosing method) by the bucketed range join."""
    methods = (pruned.where((F.col("kind") == "method") & F.col("body_begin").isNotNull())
               .select(*FILE, F.col("name").alias("method"), F.col("body_begin").alias("m_begin"),
                       F.col("end_pos").alias("m_end"))
               .withColumn("bucket", F.explode(F.sequence(
                   F.floor(F.col("m_begin") / bucket).cast("int"),
                   F.floor((F.col("m_end") - 1) / bucket).cast("int")))))
    inner_b = inner.withColumn("bucket", F.floor(F.col("begin_pos") / bucket).cast("int"))
    return (inner_b.join(methods, [*FILE, "bucket"], "inner")
            .where((F.col("m_begin") < F.col("begin_pos")) & (F.col("end_pos") <= F.col("m_end"))))


def scope_declarations(pruned: DataFrame, bucket: int = SCOPE_BUCKET) -> DataFrame:
    """(repo, path, filename, method, identifier): each variable or method
    declaration with every method whose body encloses it."""
    inner = pruned.where(F.col("kind").isin("variable", "method"))
    return (_enclosing(pruned, inner, bucket)
            .select(*FILE, "filename", "method", F.col("name").alias("identifier")))


def scope_calls(pruned: DataFrame, bucket: int = SCOPE_BUCKET) -> DataFrame:
    """(repo, path, filename, method, callee): each outermost call with every
    method whose body encloses it (call-graph edges; overloads merge)."""
    inner = pruned.where(F.col("kind") == "call")
    return (_enclosing(pruned, inner, bucket)
            .select(*FILE, "filename", "method", F.col("name").alias("callee")))


def all_identifiers(pruned: DataFrame) -> DataFrame:
    """Every declared name with its kind: the union of the declaration kinds."""
    return extract_kinds(pruned, DECLARATION_KINDS)


def name_records(pruned: DataFrame) -> DataFrame:
    """The extractor's three outputs as (run, output, line) text records, run
    being the repository: 'file:name', 'file:method:identifier' and
    'file:method:callee'.  Every record is a proper line."""
    ids = all_identifiers(pruned).select(
        F.col("repo").alias("run"), F.lit("all_ids").alias("output"),
        F.concat_ws(":", "filename", "name").alias("line"))
    scoped = scope_declarations(pruned).select(
        F.col("repo").alias("run"), F.lit("method_ids").alias("output"),
        F.concat_ws(":", "filename", "method", "identifier").alias("line"))
    calls = scope_calls(pruned).select(
        F.col("repo").alias("run"), F.lit("method_map").alias("output"),
        F.concat_ws(":", "filename", "method", "callee").alias("line"))
    return ids.unionByName(scoped).unionByName(calls)


def pruned_nodes(java_files: DataFrame) -> DataFrame:
    """Scan and prune, cut from its lineage when a checkpoint folder is set,
    since several joins read the result."""
    return cut_lineage(prune_call_subtrees(syntax_nodes(java_files)))
