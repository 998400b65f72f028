"""Collocations against a version that counts every sequence by itself."""

import random
import re
from collections import Counter

from namelens.llm import phrases


def brute_force(rows, least, covered, top):
    found, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for m in range(1, 5):
                for i in range(len(words) - m + 1):
                    found.setdefault(lang, Counter())[tuple(words[i:i + m])] += 1
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and
                   any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def test_phrases_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    words = ["a", "b", "New", "york", "city", "of", "the", "é", "", "ß", "x" * 300, " "]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("en", "one"), ("de", "?!"), (None, "New  York\tCity. new york")]
    for _ in range(150):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", " \n ", "."])
                       for _ in range(pick.randint(1, 60)))
        rows += [(pick.choice(["en", "en", "de", None]), text)] * pick.choice([1, 1, 1, 5])
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, key int")
    # The last case has bins that are counted in parts.
    for share, whole, least, top in ((4_000_000, 10**7, 5, 2000), (500, 10**7, 3, 40), (900, 1000, 4, 2000)):
        monkeypatch.setattr(phrases, "SHARE", share)
        monkeypatch.setattr(phrases, "BIN", whole)
        got = phrases.collocations(docs, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, least, 80, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
