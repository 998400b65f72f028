"""Repeated lines, passages and documents against brute force, on small made-up rows."""

import random

import numpy as np
import pytest

from namelens.llm import  repeated_passages
from namelens.llm.components import connected_groups


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, short and empty texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 7)))
    base = [[word() for _ in range(rng.choice((3, 30, 120, 400)))] for _ in range(25)]
    rows = [" ".join(b) for b in base]
    for b in base:
        for edits in (0, 1, 3):
            changed = list(b)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = word()
            rows.append(" ".join(changed).title() if edits == 1 else "\n".join(changed))
    return [None, "", "  ", *rows, " ".join(base[3][:20] + base[4]), "ab" * 400, "ab" * 90]


def test_remains_equal_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[5])], "doc_id long, text string")
    seen, expected = set(), {None: (texts[5].encode(), 0)}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(strings)
        expected[i] = bytes(c for c, g in zip(data, gone) if not g), sum(gone)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in repeated_passages.remove_repeated_passages(df).collect()}
    assert got == expected
    assert repeated_passages.remove_repeated_passages(df.limit(0)).count() == 0


def edits(a, b):
    """The Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_connected_groups_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["root"] for r in connected_groups(df).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_equal_strings_share_a_group_and_decided_ones_are_not_sorted_again(monkeypatch):
    draw, unique, sorted_places = random.Random(3), np.unique, []
    monkeypatch.setattr(np, "unique", lambda x, **k: sorted_places.append(len(x)) or unique(x, **k))
    for letters in (b"a", b"ab", bytes(range(97, 123))):
        passage = bytes(draw.choices(letters, k=70))
        text = b"".join(bytes(draw.choices(letters, k=90)) + passage for _ in range(6))
        starts = np.array([i for i in range(len(text) - 49) if i % 7])
        groups = repeated_passages.string_groups(text, starts)
        strings = [text[i:i + 50] for i in starts]
        assert len(set(zip(groups.tolist(), strings))) == len(set(groups.tolist())) == len(set(strings))
    sorted_places.clear()
    text = bytes(draw.choices(range(256), k=5_000))
    assert len(set(repeated_passages.string_groups(text, np.arange(4_951)).tolist())) == 4_951
    assert sum(sorted_places) < 2.5 * len(text)
