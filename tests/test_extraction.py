from collections import Counter

import pytest

from namelens.functions.java_syntax import JavaSyntaxError, scan_java
from namelens.operators import extraction as X
from namelens.operators import history as H
from namelens.operators import metrics as M
from namelens.sources import tables

CART = """class Cart {
  int MAX_ITEMS = limit();
  Cart() { int seed = 0; reset(); }
  void addItem(String name) {
    int count = 0, total = size();
    for (int i = 0; i < 2; i++) log(name.trim());
    for (int i = 0; i < 2; i++) log(name);
    items().append(name);
  }
  void parseHTML5_doc() {
    Runnable task = new Runnable() {
      public void run() {
        int n = next();
      }
    };
    submit(new Runnable() { public void run() { int hidden = 0; } });
  }
  enum Mode { FAST, SLOW }
  @interface Tag { String value(); }
}
"""


def files_df(spark, sources):
    rows = [("repo", path, len(text.encode("utf-8")), text) for path, text in sources.items()]
    return H.java_files(spark.createDataFrame(rows, tables.SOURCE_SNAPSHOTS))


def test_cart_traced(spark):
    pruned = X.pruned_nodes(files_df(spark, {"src/Cart.java": CART}))
    ids = Counter(r.name for r in X.all_identifiers(pruned).collect())
    assert ids == Counter(["Cart", "MAX_ITEMS", "seed", "addItem", "count", "total", "i", "i",
                           "parseHTML5_doc", "task", "run", "n", "Mode", "FAST", "SLOW", "Tag", "value"])
    scoped = Counter((r.method, r.identifier) for r in X.scope_declarations(pruned).collect())
    assert scoped == Counter([("addItem", "count"), ("addItem", "total"), ("addItem", "i"), ("addItem", "i"),
                              ("parseHTML5_doc", "task"), ("parseHTML5_doc", "run"),
                              ("parseHTML5_doc", "n"), ("run", "n")])
    calls = Counter((r.method, r.callee) for r in X.scope_calls(pruned).collect())
    assert calls == Counter([("addItem", "size"), ("addItem", "log"), ("addItem", "log"),
                             ("addItem", "append"), ("parseHTML5_doc", "next"),
                             ("parseHTML5_doc", "submit"), ("run", "next")])
    run_ids = X.scope_declarations(pruned).withColumnRenamed("repo", "run")
    run_calls = X.scope_calls(pruned).withColumnRenamed("repo", "run")
    bugs = spark.createDataFrame([("repo", "Cart.java", 1, 10)],
                                 "run string, filename string, bug_fixes long, file_size long")
    row = M.file_metrics(bugs, run_ids, run_calls).collect()[0]
    assert row.id_avg == pytest.approx(73 / 8) and row.id_unique == 7
    assert row.method_avg == pytest.approx(30 / 7) and row.method_unique == 6
    assert row.token_avg == pytest.approx(70 / 21) and row.token_unique == 7


HARD = "\ufeff" + """package a.b;
import java.util.*;
import static java.lang.Math.max;

@SuppressWarnings({"x", "y"})
public final class Hard<T extends Comparable<? super T>> implements Runnable {
    private static final Map<String, List<Integer>> CACHE = new HashMap<>();
    int[] arr = {1, 2, 3}, other[] = {{4}};
    String s = "brace { in string } and // not a comment";
    char c = '{';
    /* block { comment */
    public Hard() { this(1); }
    Hard(int x) { super(); int inCtor = x >> 2; }
    @Override public void run() {
        List<List<String>> nested = new ArrayList<List<String>>();
        int y = (int) Math.round(2.5) + (x > 1 ? 2 : 3);
        for (String e : names()) { int inLoop = e.length(); }
        try (java.io.InputStream in = open(); java.io.InputStream in2 = open()) {
            int body = 1;
        } catch (java.io.IOException | RuntimeException ex) {
            log(ex);
        } finally { done(); }
        Runnable r = () -> { int inLambda = 0; go(); };
        Comparator<String> cmp = (a, b) -> a.compareTo(b);
        java.util.function.Supplier<Hard> sup = Hard::new;
        label: while (true) { break label; }
        switch (y) { case 1: int inCase = 2; break; default: stop(); }
        class Local { int localField; void localMethod() {} }
        Object o = new Object() { int anonField; public String toString() { return "x"; } };
        assert y > 0 : "positive";
        int shifted = y >>> 1;
        boolean b2 = y >= 2 && y <= 9;
        String[] arr2 = new String[] {"a"};
        Class<?> k = String[].class;
    }
    abstract static class Inner { abstract void todo(); }
    interface Api { int version(); default void hello() { int insideDefault = 1; } }
    enum Color { RED(1) { void shade() {} }, GREEN(2); final int v; Color(int v) { this.v = v; } }
    @interface Ann { String name() default "n"; int[] nums() default {1, 2}; }
}
"""


def test_hard_cases_parse():
    nodes = scan_java(HARD)
    names = Counter((k, n) for k, n, *_ in nodes)
    for kind, name in [("variable", "CACHE"), ("variable", "arr"), ("variable", "other"),
                       ("variable", "inCtor"), ("variable", "inLoop"), ("variable", "in"),
                       ("variable", "in2"), ("variable", "inLambda"), ("variable", "inCase"),
                       ("variable", "localField"), ("variable", "anonField"), ("variable", "shifted"),
                       ("method", "run"), ("method", "todo"), ("method", "version"),
                       ("method", "hello"), ("method", "shade"), ("method", "localMethod"),
                       ("type", "Hard"), ("type", "Inner"), ("type", "Api"), ("type", "Local"),
                       ("enum", "Color"), ("enum_constant", "RED"), ("enum_constant", "GREEN"),
                       ("annotation", "Ann"), ("annotation_member", "name"),
                       ("annotation_member", "nums"), ("call", "round"), ("call", "compareTo")]:
        assert names[(kind, name)] >= 1, (kind, name)
    assert names[("variable", "ex")] == 0 and names[("variable", "x")] == 0
    assert names[("call", "Hard")] == 0 and names[("call", "this")] == 0
    assert names[("method", "Hard")] == 0 and names[("method", "Color")] == 0


@pytest.mark.parametrize("text", [
    "class A { void f() { int x = 1; }",
    "class A { void f() { g(; } }",
    "class A { String s = \"unterminated; }",
    "class A { /* never closed }",
    "class A { int = 3; }",
    "class A { void f() { int x = ; } }",
])
def test_invalid_java_rejected(text):
    with pytest.raises(JavaSyntaxError):
        scan_java(text)


def test_empty_and_crlf_files_parse():
    assert scan_java("") == []
    nodes = scan_java("class A {\r\n  int x;\r\n}\r\n")
    assert [(k, n, bl) for k, n, _, _, _, bl, _ in nodes] == [("variable", "x", 2), ("type", "A", 1)]


def brute_force(nodes):
    """Prune and scope by direct interval comparison of every pair."""
    calls = [n for n in nodes if n[0] == "call"]
    kept = [n for n in nodes if not any(c is not n and c[2] <= n[2] and n[3] <= c[3] for c in calls)]
    methods = [m for m in kept if m[0] == "method" and m[4] is not None]
    scoped = Counter()
    scoped_calls = Counter()
    for n in kept:
        for m in methods:
            if m is not n and m[4] < n[2] and n[3] <= m[3]:
                if n[0] in ("variable", "method"):
                    scoped[(m[1], n[1])] += 1
                elif n[0] == "call":
                    scoped_calls[(m[1], n[1])] += 1
    return kept, scoped, scoped_calls


def test_spark_joins_match_brute_force(spark, sf0001):
    snap = tables.source_snapshots(spark, sf0001)
    files = H.java_files(snap)
    pruned = X.pruned_nodes(files)
    for small_bucket in (64, X.SCOPE_BUCKET):
        got_scope = Counter((r.path, r.method, r.identifier)
                            for r in X.scope_declarations(pruned, bucket=small_bucket).collect())
        got_calls = Counter((r.path, r.method, r.callee)
                            for r in X.scope_calls(pruned, bucket=small_bucket).collect())
        exp_scope, exp_calls, exp_kept = Counter(), Counter(), Counter()
        for f in files.select("path", "content").collect():
            try:
                nodes = scan_java(f.content)
            except JavaSyntaxError:
                continue
            kept, scoped, scoped_calls = brute_force(nodes)
            exp_kept.update((f.path, n[0], n[1]) for n in kept)
            exp_scope.update({(f.path, *k): v for k, v in scoped.items()})
            exp_calls.update({(f.path, *k): v for k, v in scoped_calls.items()})
        assert got_scope == exp_scope
        assert got_calls == exp_calls
    assert Counter((r.path, r.kind, r.name) for r in pruned.collect()) == exp_kept


def test_unparsable_files_reported(spark):
    files = files_df(spark, {"ok/A.java": "class A {}", "bad/B.java": "class B { void f() {",
                             "empty/C.java": ""})
    nodes = X.syntax_nodes(files)
    bad = [r.path for r in X.unparsable_files(nodes).collect()]
    assert bad == ["bad/B.java"]
    assert {r.name for r in X.valid_nodes(nodes).collect()} == {"A"}


def test_scanner_batches_are_bounded_and_complete(monkeypatch):
    import pyarrow as pa

    from namelens.functions import java_syntax
    monkeypatch.setattr(java_syntax, "OUTPUT_BATCH_ROWS", 5)
    texts = ["class A { void f() { int x = g(); } }", "class B {", "", CART]
    batch = pa.RecordBatch.from_pydict({"repo": ["r"] * 4, "path": [f"p{i}" for i in range(4)],
                                        "filename": ["F.java"] * 4, "content": texts})
    out = list(java_syntax.scan_batches(iter([batch, batch])))
    per_file = [len(java_syntax.scan_java(t)) if i != 1 else 1 for i, t in enumerate(texts)]
    assert sum(b.num_rows for b in out) == 2 * sum(per_file)
    assert all(b.num_rows < 5 + max(per_file) for b in out)
    assert len(out) > 2


def test_scanner_holds_one_file_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from namelens.functions.java_syntax import scan_batches
    text = "class A {} //" + "x" * 20_000
    batch = pa.RecordBatch.from_pydict({"repo": ["r"] * 500, "path": ["A.java"] * 500, "filename": ["A.java"] * 500,
                                        "content": [text] * 500})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in scan_batches(iter([batch]))) == 500
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()
