"""Chat formatting: conversations as token ids with a loss mask.

Template, with the control strings in quotes::

    user turn        "[INST]" text "[/INST]"
    assistant turn   text "</s>"
    any other role   "[ROLE]" role "[/ROLE]" text "</s>"
    first turn       preceded by "<s>"

Each segment is encoded by itself and control strings are spliced in as reserved ids
above the vocabulary, so no text can produce one.  For readers of the plain string, a
control string inside a text gets a backslash after its first character, and one that
already has backslashes there gets one more, which makes the escape reversible.

The mask is a running sum over marks of +1 where an assistant text begins and -1 where
it ends.  The output has one row per turn, so a conversation of any length is never held
whole; its rows in order of ``part`` are the training sequence.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, saved

RANKS = "byte_bpe_50k.tiktoken"
# How texts are cut into words before merging; this pattern belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space too long for that pattern's matcher.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
BEGIN, END, USER, USER_END, ROLE, ROLE_END = range(len(CONTROLS))

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])(\\*)\\(?={_RESTS})")


def escape(text: str) -> str:
    """Break up control strings in a text."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


class Tokenizer(tiktoken.Encoding):
    """Encodes texts with white space of any length."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.one_word = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_text(self, text: str) -> list[int]:
        """Token ids of a text.

        A long run of white space is one word for the pattern, less its last character if
        more text follows, which then belongs to what follows.
        """
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encode_ordinary(text[at:run.start()]) + self.one_word.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def encoding(folder: str) -> Tokenizer:
    """The tokenizer of the rank file in ``folder``, built once in each worker."""
    with open(os.path.join(folder, RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return Tokenizer(ranks)


def assemble(tokenizer: Tokenizer, first: bool, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of one turn."""
    reserved = tokenizer.n_vocab
    control = lambda which: [reserved + which]
    body = tokenizer.encode_text(escape(text))
    if role == "user":
        segments = [control(USER), body, control(USER_END)]
    elif role == "assistant":
        segments = [[], body, control(END)]
    else:
        segments = [control(ROLE) + tokenizer.encode_text(escape(role)) + control(ROLE_END), body, control(END)]
    if first:
        segments[0] = control(BEGIN) + segments[0]
    ids = np.array([i for segment in segments for i in segment], np.int32)
    marks = np.zeros(len(ids) + 1, np.int8)
    if role == "assistant":
        marks[len(segments[0])] += 1
        marks[len(segments[0]) + len(body)] -= 1
    return ids, np.cumsum(marks[:-1], dtype=np.int8)


def read_turn(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask and formatted length, from the tokens alone."""
    reserved = tokenizer.n_vocab
    places = np.flatnonzero(ids >= reserved)
    controls = ids[places] - reserved
    edges = [-1, *places, len(ids)]
    texts = [tokenizer.decode(ids[a + 1:b]) for a, b in zip(edges, edges[1:])]
    length = sum(map(len, texts)) + sum(len(CONTROLS[c]) for c in controls)
    learned = unescape(tokenizer.decode(ids[mask == 1]))
    if len(controls) and controls[0] == BEGIN:
        texts, controls = texts[1:], controls[1:]
    if controls[0] == USER:
        return "user", unescape(texts[1]), learned, length
    if controls[0] == ROLE:
        return unescape(texts[1]), unescape(texts[2]), learned, length
    return "assistant", unescape(texts[0]), learned, length


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per turn: conv_id, part, token_ids and loss_mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  ``part``
    numbers the turns of a conversation from 0 by turn, then role and text, so equal turn
    numbers have a fixed order and repeated rows stay repeated.  Null roles and texts are
    empty; rows without a conv_id form one conversation of their own.  ``tokenizer_dir``
    holds the rank file on every executor and defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (turns.select("conv_id", "turn", plain_text("role").alias("role"), plain_text().alias("text"))
            .select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("part"), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(folder)
        for batch in batches:
            made = [assemble(tokenizer, part == 0, role, text) for part, role, text
                    in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m[0] for m in made], pa.list_(pa.int32())),
                 pa.array([m[1] for m in made], pa.list_(pa.int8()))],
                names=["conv_id", "part", "token_ids", "loss_mask"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, part long, token_ids array<int>, loss_mask array<tinyint>")


def conversation_digests(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Read formatted conversations back and sum up each one.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per
    turn), loss_chars and loss_sha256 (of the texts under the mask) and formatted_chars.
    Turns stream past in order, so memory doesn't grow with a conversation.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(folder)
        current, sums, kind = None, None, pa.null()

        def total() -> tuple:
            return (current, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            done, kind = [], batch.column(0).type
            for conv, part, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             batch.column(2), batch.column(3)):
                if part == 0:
                    if sums:
                        done.append(total())
                    current, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, length = read_turn(
                    tokenizer, ids.values.to_numpy(), mask.values.to_numpy())
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(learned)
                sums[3].update(learned.encode())
                sums[4] += length
            yield table(done)
        if sums:
            yield table([total()])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))


def formatted_conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, save them, and return the digests read back from the files."""
    return conversation_digests(saved(format_conversations(turns, tokenizer_dir), "chat"), tokenizer_dir)
