from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namelens.functions.names import basename, field, name_tokens

TOKEN_CASES = [
    ("getName", ["get", "Name"]),
    ("parseHTMLDoc", ["parse", "HTML", "Doc"]),
    ("utf8Decode", ["utf", "8", "Decode"]),
    ("utf8BOM", ["utf", "8BOM"]),
    ("sha256sum", ["sha", "256", "sum"]),
    ("MAX_VALUE", ["MAX", "VALUE"]),
    ("_init", ["", "init"]),
    ("a__b", ["a", "", "b"]),
    ("tail_", ["tail"]),
    ("__", []),
    ("get$Value", ["get$Value"]),
    ("größeÄndern", ["größeÄndern"]),
    ("x", ["x"]),
]


def test_tokenizer_table(spark):
    df = spark.createDataFrame([(n,) for n, _ in TOKEN_CASES], "name string")
    got = {r.name: r.tokens for r in df.select("name", name_tokens("name").alias("tokens")).collect()}
    for name, expected in TOKEN_CASES:
        assert got[name] == expected, name


def java_split_model(name):
    """Tokens by a character walk: strip trailing '_', then cut at '_' and at
    the five ASCII case and digit boundaries."""
    s = name.rstrip("_")
    if not s:
        return []
    lower = set("abcdefghijklmnopqrstuvwxyz")
    upper = set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    digit = set("0123456789")
    out, cur = [], ""
    for i, ch in enumerate(s):
        if ch == "_":
            out.append(cur)
            cur = ""
            continue
        prev = s[i - 1] if i > 0 else ""
        nxt = s[i + 1] if i + 1 < len(s) else ""
        cut = prev != "_" and prev != "" and (
            (prev in lower and ch in upper)
            or (prev in upper and ch in upper and nxt in lower)
            or (prev in digit and ch in upper and nxt in lower)
            or ((prev in lower or prev in upper) and ch in digit)
            or (prev in digit and ch in lower))
        if cut:
            out.append(cur)
            cur = ""
        cur += ch
    out.append(cur)
    return out


NAME_CHARS = st.sampled_from(list("aZbY09_$xXé"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(NAME_CHARS, min_size=0, max_size=12), min_size=1, max_size=30))
def test_tokens_match_model_and_rejoin(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for r in df.select("name", name_tokens("name").alias("t")).collect():
        assert r.t == java_split_model(r.name), r.name
        assert "".join(r.t) == r.name.replace("_", "")


def test_basename_and_fields(spark):
    df = spark.createDataFrame([("a/b/C.java", "x:y:z"), ("C.java", "only")], "p string, l string")
    rows = df.select(basename("p").alias("b"), field("l", 1).alias("f1"),
                     field("l", 5).alias("f5")).collect()
    assert [(r.b, r.f1, r.f5) for r in rows] == [("C.java", "y", None), ("C.java", None, None)]
