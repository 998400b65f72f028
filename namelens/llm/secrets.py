"""Secret scans: credentials in texts, by fixed patterns and by the entropy of strings.

The patterns find assignments to secret-like names, access keys and long hexadecimal
strings.  The entropy scan looks at every long unbroken string of base64 characters and
slides a window over it.  It keeps the count of each character in the window and updates
the entropy from the two counts that change at each step.  What a string may look like and
still be random depends on its characters, so hexadecimal, one-case and mixed strings have
thresholds of their own.  Strings on the allow list are dropped from the entropy scan.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, table

# Kinds of fixed patterns in the order in which findings at one place are listed, each with
# its pattern, the group whose length counts, and the fewest characters of that group.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# What count * log2(count) gains when a character's count rises by one, from 0, 1, 2 and so on.
GAINS = [(n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0) for n in range(WINDOW + 1)]
# Character classes: pattern of the whole string, and the bits per character from which a
# window of 20 counts as random.  Such a window has 4.32 bits at most.
CLASSES = (("^[0-9a-fA-F]+$", 3.0), ("^([a-z0-9_-]+|[A-Z0-9_-]+)$", 3.7), ("", 3.8))
# Strings that are no secrets: those without a digit, which are mostly names, paths and words
# joined by dashes, then numbers, identifiers of the form 8-4-4-4-12 and announced examples.
ALLOWED = (r"^[^0-9]+$",
           r"^[0-9]+$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"(?i)example|placeholder|changeme|xxxx|abcdefgh|12345678")


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, value) of all matches.  Offsets count characters from 0.

    Splitting at the matches gives the text between them, so a running sum of lengths
    places each match.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    placed = F.aggregate(
        F.arrays_zip(between.alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found")),
        lambda acc, x: F.when(x["value"].isNull(), acc).otherwise(F.struct(
            (acc["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(acc["found"], F.array(F.struct((acc["at"] + x["gap"]).alias("start"), x["value"].alias("value"))))
            .alias("found"))),
        lambda acc: acc["found"])
    return F.when(text.rlike(pattern), placed).otherwise(
        F.array().cast("array<struct<start:int,value:string>>"))


def _long_enough(text: Column, pattern: str, group: int, least: int) -> Column:
    """The matches whose ``group`` has ``least`` characters or more."""
    return F.filter(_matches(text, pattern),
                    lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least)


def window_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of ``WINDOW``.

    The entropy is log2(window) less the sum of count * log2(count) over the window's
    characters, divided by its length.  When a character enters or leaves, only its own
    count changes, so the sum changes by one entry of ``GAINS`` each.
    """
    def slide(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            before = F.slice(codes, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
            count = lambda code: F.size(F.filter(before, lambda c: c == code))
            entering, leaving = F.get(codes, i - 1), F.get(codes, i - WINDOW - 1)
            total = F.when(entering == leaving, acc["total"]).otherwise(
                acc["total"] + F.get(gains, count(entering)) - F.coalesce(F.get(gains, count(leaving) - 1), F.lit(0.0)))
            return F.struct(total.alias("total"),
                            F.when(i > WINDOW, F.least(acc["least"], acc["total"])).otherwise(acc["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float(WINDOW * WINDOW)).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step,
                           lambda acc: F.least(acc["least"], acc["total"]))

    gains = F.array(*[F.lit(gain) for gain in GAINS])
    # An array of one item names the codes, so that they are made once and not at each step.
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.log2(F.lit(float(WINDOW))) - F.get(F.transform(F.array(codes), slide), F.lit(0)) / WINDOW


def looks_random(value: Column) -> Column:
    """Whether a candidate string is off the allow list and random for its characters."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    threshold = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        threshold = F.when(value.rlike(pattern), bits).otherwise(threshold)
    return F.when(allowed, False).otherwise(window_entropy(value) >= threshold)


def find_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``findings``: an array of (start, kind_order, kind, end) ordered by place.

    Every row stays as it is, repeated ones too.  Null and empty texts have no findings.
    The kind "entropy" lists random strings in which no pattern found anything.
    """
    text = F.col("__text")
    shape = "array<struct<start:int,kind_order:int,kind:string,end:int>>"
    spans = lambda found, order, kind: F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
        (m["start"] + F.length(m["value"])).alias("end"))).cast(shape)

    rows = docs.withColumn("__text", plain_text(column))
    parts = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        rows = rows.withColumn(f"__{kind}", spans(_long_enough(text, pattern, group, least), order, kind))
        parts.append(F.col(f"__{kind}"))
    rows = rows.withColumn("__base", F.concat(*parts))
    strings = F.filter(_matches(text, CANDIDATE), lambda m: ~F.exists(
        F.col("__base"), lambda b: (b["start"] < m["start"] + F.length(m["value"])) & (b["end"] > m["start"])))
    found = spans(F.filter(strings, lambda m: looks_random(m["value"])), len(PATTERNS), "entropy")
    return (rows.withColumn("findings", F.array_sort(F.concat("__base", found)))
            .drop("__text", "__base", *[f"__{kind}" for kind in PATTERNS]))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: findings by kind, their listing, and a digest of the patterns' part."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "findings")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda findings: F.array_join(F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind_order"] < len(PATTERNS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
