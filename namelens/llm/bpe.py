"""Exact byte-pair encoding by longest matches and a pair-compatibility test.

A sequence of tokens is the byte-pair encoding of a word exactly when every two
neighbours are compatible: merging their characters gives back the same two tokens.
So the encoder walks over the word taking the longest token at each place, as found by
one Aho-Corasick pass, and steps back to a shorter token where the longest one is not
compatible with the token before it.  Places that turned out to lead nowhere are
remembered, so every place is left at most once.

Vocabulary files are those of the ``tokenizers`` library with a byte-level alphabet and
an end-of-word mark.  The operator's rows and empty or null texts are described at
:func:`encode_documents`.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namelens.llm.storage import plain_text, table

VOCABULARY = "word_bpe_49k.json"
END = "\n"  # stands for the end-of-word mark; the byte alphabet has no line break
KNOWN_WORDS = 800_000  # words whose tokens a worker remembers before it starts afresh


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        inner = lambda s: s[: -len(suffix)] + END if suffix and s.endswith(suffix) else s
        vocabulary = {inner(s): i for s, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: i for text, i in special.items() if text}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_pieces = regex.compile(split).findall
        self.library = tokenizers.Tokenizer.from_file(path)
        self.assigned: dict[str, bool] = {}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_alphabet()
        self.words: dict[str, tuple[int, ...]] = {}
        self.fits: dict[tuple[int, int], bool] = {}

        # merges[(a, b)] is the rank at which a and b join; parts[c] undoes the join.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[inner(left)], vocabulary[inner(right)]
            self.merges[a, b] = rank
            self.parts.setdefault(vocabulary[inner(left + right)], (a, b, rank))
        self.matcher = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in self.parts or len(token.rstrip(END)) == 1:
                self.matcher.add_word(token, (len(token), i))
        self.matcher.make_automaton()

        # Decoding: one text of all tokens, each followed by the space that separates
        # tokens, and the offset at which each begins.
        strings = [""] * (1 + max([*model["vocab"].values(), *special.values()]))
        for token, i in [*model["vocab"].items(), *special.items()]:
            strings[i] = token + " "
        encoded = [s.encode() for s in strings]
        self.token_bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in encoded])])

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of both tokens leaves these two tokens.

        The right edge of ``left`` and the left edge of ``right`` each grow through a
        chain of merges.  Two parts at the edges would join if their own merge comes
        before the merges that take either of them further.
        """
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._edges_stay_apart(left, right)
        return known

    def _edges_stay_apart(self, left: int, right: int) -> bool:
        last = len(self.merges)
        edge, until = [], last
        while True:
            edge.append((right, until))
            if right not in self.parts:
                break
            right, _, until = self.parts[right]
        until = last
        while True:
            for other, other_until in edge:
                rank = self.merges.get((left, other))
                # Of equal merges the leftmost is done first.
                if rank is not None and rank < until and rank <= other_until:
                    return False
            if left not in self.parts:
                return True
            _, left, until = self.parts[left]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one piece of text, which ends with the end-of-word mark."""
        return self.encode_letters("".join(map(self.letters.__getitem__, word.encode())))

    def encode_letters(self, letters: str) -> tuple[int, ...]:
        """Token ids of one piece given in the byte alphabet."""
        letters += END
        starts: list[list[tuple[int, int]]] = [[] for _ in letters]
        for end, found in self.matcher.iter(letters):
            starts[end + 1 - found[0]].append(found)  # shorter tokens come first
        ids: list[int] = []
        places, at = [], 0
        while at < len(letters):
            choices = starts[at]
            while choices:
                length, token = choices.pop()
                if (at + length == len(letters) or starts[at + length]) and (
                        not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    places.append(at)
                    at += length
                    break
            else:
                if not ids:
                    raise ValueError(f"the vocabulary can't spell {letters!r}")
                ids.pop()
                at = places.pop()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens give their own ids."""
        ids: list[int] = []
        for part in self.find_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii() and not self._all_assigned(part):
                # Unicode versions disagree on what a character is that one of them
                # lacks, so the library that defines the tokens splits these texts.
                pieces = self.library.pre_tokenizer.pre_tokenize_str(
                    self.library.normalizer.normalize_str(part))
                for letters, _ in pieces:
                    ids += self.encode_letters(letters)
                continue
            # Letters are lowered one by one, so a final sigma is an ordinary one.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.find_pieces(lowered):
                tokens = self.words.get(word)
                if tokens is None:
                    tokens = self.encode_word(word)
                    if len(self.words) >= KNOWN_WORDS:
                        self.words.clear()
                        self.fits.clear()
                    if len(word) < 100:
                        self.words[word] = tokens
                ids += tokens
        return ids

    def _all_assigned(self, text: str) -> bool:
        """Whether this Python's Unicode version has every character of the text."""
        for letter in set(text):
            known = self.assigned.get(letter)
            if known is None:
                known = self.assigned[letter] = unicodedata.category(letter) != "Cn"
            if not known:
                return False
        return True

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' strings in UTF-8, with a space between them."""
        begins = self.offsets[ids]
        lengths = self.offsets[ids + 1] - begins
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ids) else 0
        places = np.arange(total) + np.repeat(begins - ends + lengths, lengths)
        return self.token_bytes[places[: max(0, total - 1)]].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a file, built once in each worker."""
    return BytePairCodec(path)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


ENCODED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("n_tokens", T.LongType(), False),
    T.StructField("ids_sha256", T.StringType(), False),
    T.StructField("decoded_sha256", T.StringType(), False),
])


def encode_documents(docs: DataFrame, path: str, column: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Add the token ids of ``column`` and digests of the ids and the decoded text.

    Every row is kept, repeated ones too, with all its other columns; columns named
    like a new one are replaced.  A null or empty text has no tokens.  ``with_ids=False``
    leaves the ids themselves out, for checks that need only their digests.  ``path``
    names a vocabulary file that every executor can open.
    """
    fields = [f for f in ENCODED.fields if with_ids or f.name != "token_ids"]
    new = {f.name for f in fields}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new],
                       plain_text(column).alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(path)
        number = [str(i) for i in range(len(tokenizer.offsets))]
        for batch in batches:
            out: dict[str, list] = {name: [] for name in new}
            for text in batch.column(batch.num_columns - 1):
                ids = tokenizer.encode(text.as_py())
                listed = np.array(ids, np.int64)
                if with_ids:
                    out["token_ids"].append(listed.astype(np.int32))
                out["n_tokens"].append(len(ids))
                joined = " ".join([number[i] for i in ids])
                out["ids_sha256"].append(hashlib.sha256(joined.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(tokenizer.decode(listed)).hexdigest())
            kinds = {"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(out[f.name], kinds.get(f.name, pa.string())) for f in fields]],
                names=schema.names)

    return kept.mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, tables_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and the decoded text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary_path(tokenizer_dir), with_ids=False).drop("text")
