"""Token counts against the library that defines them, and the rows of odd tables."""

import os
import random

import pytest
import sentencepiece

from namelens.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


# Made up for the test: spaces, unknown characters, control strings and long unbroken runs.
ODD_TEXTS = ["", " ", "a ", " a", "\n\n\t x\r\n", "▁▁ x ▁", "</s> <s><0x0A><unk>", "é", "日本語のテキスト" * 90,
             "😀😀 😀", " " * 3000 + "x", "a" * 5000, "\0a\0", "﻿hi", "aGVsbG8gd29ybGQ" * 400]


def random_texts(machine, n):
    pick = random.Random(7)
    alphabets = ["abcdefgh ", "et in a the▁  ", "".join(map(chr, range(32, 127))), "01 ", machine.letters,
                 list(machine.scores)]
    return ["".join(pick.choices(pick.choice(alphabets), k=pick.randint(1, 90))) for _ in range(n)]


def test_counts_equal_the_library(path, library):
    machine = token_counts.TokenCounter(path)
    texts = ODD_TEXTS + random_texts(machine, 1500)
    assert machine.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]
    assert machine.count([]).tolist() == []


def test_forgotten_states_and_short_chunks_change_nothing(path, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 300)
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    machine = token_counts.TokenCounter(path)
    texts = [t[:600] for t in ODD_TEXTS] + random_texts(machine, 200)
    assert machine.count(texts).tolist() == [len(ids) for ids in library.encode(texts)]


def test_rows_and_columns(spark, path, library):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, None, 6), (None, "", 7)],
                                 "doc_id long, text string, n_tokens int").withColumnRenamed("doc_id", "doc.id")
    counted = token_counts.count_tokens(docs, path, most=20)
    assert counted.columns == ["doc.id", "text", "n_bytes", "n_tokens", "over_limit"]
    n = len(library.encode(text))
    assert sorted(map(tuple, counted.drop("text").collect()), key=str) == sorted(
        [(1, len(text), n, n > 20)] * 2 + [(2, 0, 0, False), (None, 0, 0, False)], key=str)
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []
