"""Token counts by a finite-state machine compiled from a byte-pair vocabulary.

The machine reads a text once, character by character, and never builds tokens.  After
each character it knows how many tokens the text so far has.  A character may join tokens
that were apart, so a transition's count can be negative; the sum is right at every place.

A state holds what later characters can still depend on: the beginnings of tokens that the
text ends with and, for each, the token that ends before it and the tokens counted since.
That is enough because a sequence of tokens is the encoding of its text exactly when each
two neighbours are the encoding of theirs.  States and transitions are compiled when a text
first needs them, and forgotten when there are too many.

Texts are laid end to end and cut into chunks of equal length, which numpy moves through
the machine side by side.  A chunk's map from the state it is entered in to the state it is
left in is evaluated for the fresh state first, then for the state that its predecessor was
left in, until all agree.  Runs that reach a state they had before in the same place stop
there, so this costs a few characters per chunk: nearly every map forgets its entry at the
next word.  A running sum over the chunks then gives each text its count.

Vocabulary files are those of the ``sentencepiece`` library, of type BPE with bytes for
unknown characters.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from namelens.llm.storage import plain_text, table

VOCABULARY = "piece_bpe_32k.model"
MOST_TOKENS = 4096
CHUNK = 512           # characters that one chunk has
BATCH = 2_000_000     # characters that move through the machine together, at least one text
MOST_STATES = 400_000  # states that a worker keeps

SPACE = "▁"      # how vocabularies of this kind write a space
CUT = 0               # character class of the mark before each text; 1 to 4: unknown characters by bytes
FRESH = 0             # the state at a text's beginning
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class TokenCounter:
    """The machine of one vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} is no BPE vocabulary with bytes for unknown characters")
        if (model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces
                or not model.normalizer_spec.add_dummy_prefix):
            raise ValueError(f"{path} alters texts before it splits them")
        self.scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        self.beginnings = {piece[:k] for piece in self.scores for k in range(1, len(piece))}
        self.letters = sorted({letter for piece in self.scores for letter in piece})
        self.class_of = np.ones(0x110000, np.int64)
        for length, first in ((2, 0x80), (3, 0x800), (4, 0x10000)):
            self.class_of[first:] = length
        for i, letter in enumerate(self.letters, 5):
            self.class_of[ord(letter)] = i
        self.class_of[ord(" ")] = self.class_of[ord(SPACE)]
        self.n_classes = 5 + len(self.letters)
        self.apart: dict[tuple[str, str], bool] = {}
        self.next_state = 1
        self.left_in = np.zeros(0, np.int32)  # states at the chunks' ends, which are needed again
        self._forget({FRESH: ((0, "", 0),)}, {FRESH: ""})

    def _forget(self, states: dict[int, tuple], endings: dict[int, str]) -> None:
        """Start afresh with these states and no transitions."""
        self.states, self.endings = states, endings
        self.numbers = {(endings[i], state): i for i, state in states.items()}
        self._resize(1 << 16)

    def _resize(self, size: int) -> None:
        self.keys = np.full(size, -1, np.int64)
        self.targets = np.zeros(size, np.int32)
        self.counts = np.zeros(size, np.int16)
        self.filled = 0

    # Compilation

    def tokens(self, text: str) -> list[str]:
        """Encode a short text by merging its characters, the best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are the encoding of their text."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 4 * MOST_STATES:
                self.apart.clear()
            known = self.apart[left, right] = self.tokens(left + right) == ([left, right] if left else [right])
        return known

    def step(self, state: int, letter_class: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens.

        A state is a tuple of (length, token, count) for each beginning of a token that the
        text ends with, longest first: its length, the token before it ("" if that can't
        matter) and the tokens up to there less those of the whole text.
        """
        if letter_class == CUT:
            return FRESH, 0
        if letter_class < 5:
            return FRESH, letter_class
        letter, ending, places = self.letters[letter_class - 5], self.endings[state], self.states[state]
        for length, before, count in places:
            token = ending[len(ending) - length:] + letter
            # A single character is a token even if no piece spells it.
            if (token in self.scores or length == 0) and self.stay_apart(before, token):
                change = count + 1
                break
        else:
            raise ValueError(f"no token ends with {ending + letter!r}")
        ending += letter
        kept = []
        for length, before, count in places:
            if ending[len(ending) - length - 1:] in self.beginnings:
                if letter == SPACE and length == 0 and not before.endswith(SPACE):
                    before = ""  # no token goes on from a word into a space
                kept.append((length + 1, before, count - change))
        kept.append((0, token, 0))
        new = tuple(kept)
        ending = ending[len(ending) - new[0][0]:]
        number = self.numbers.get((ending, new))
        if number is None:
            number = self.numbers[ending, new] = self.next_state
            self.states[number], self.endings[number] = new, ending
            self.next_state += 1
        return number, change

    # Transitions, in a hash table of numpy arrays

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it belongs."""
        shift = np.uint64(64 - (len(self.keys).bit_length() - 1))
        slots = ((keys.astype(np.uint64) * _SPREAD) >> shift).astype(np.int64)
        found = self.keys[slots]
        astray = np.flatnonzero((found != keys) & (found != -1))
        while len(astray):
            slots[astray] = (slots[astray] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[astray]]
            astray = astray[(found != keys[astray]) & (found != -1)]
        return slots

    def _add(self, keys: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        """Put new transitions into the table; keys are distinct."""
        if 2 * (self.filled + len(keys)) > len(self.keys):
            old = self.keys != -1
            keys, targets, counts = (np.concatenate([a[old], b]) for a, b in (
                (self.keys, keys), (self.targets, targets), (self.counts, counts)))
            self._resize(1 << (4 * len(keys)).bit_length())
        self.filled += len(keys)
        while len(keys):
            slots = self._slots(keys)
            _, first = np.unique(slots, return_index=True)  # one key a slot; the others look again
            self.keys[slots[first]] = keys[first]
            self.targets[slots[first]], self.counts[slots[first]] = targets[first], counts[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, targets, counts = keys[rest], targets[rest], counts[rest]

    def advance(self, states: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move each state by one character: the new states and the changes in tokens."""
        keys = states.astype(np.int64) * self.n_classes + classes
        slots = self._slots(keys)
        missing = self.keys[slots] == -1
        if missing.any():
            if len(self.states) > MOST_STATES:
                used = {FRESH, *states.tolist(), *self.left_in.tolist()} - {-1}
                self._forget({i: self.states[i] for i in used}, {i: self.endings[i] for i in used})
                missing[:] = True
            new = np.unique(keys[missing])
            steps = [self.step(*divmod(key, self.n_classes)) for key in new.tolist()]
            self._add(new, np.array([s[0] for s in steps], np.int32), np.array([s[1] for s in steps], np.int16))
            slots = self._slots(keys)
        return self.targets[slots], self.counts[slots]

    # Texts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if not texts:
            return np.zeros(0, np.int64)
        if self.next_state > 2**30:
            self.next_state = 1
            self._forget({FRESH: ((0, "", 0),)}, {FRESH: ""})
        parts, lengths = [], []
        for text in texts:
            letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            # Each text begins with a cut and, unless it is empty, with a space.
            lead = [CUT, self.class_of[ord(SPACE)]] if text else [CUT]
            parts += [np.array(lead, np.int16), self.class_of[letters].astype(np.int16)]
            lengths.append(len(lead) + len(letters))
        total = sum(lengths)
        n_chunks = -(-total // CHUNK)
        classes = np.zeros(n_chunks * CHUNK, np.int16)
        classes[:total] = np.concatenate(parts)
        classes = np.ascontiguousarray(classes.reshape(n_chunks, CHUNK).T)

        # trail[i, c]: state of chunk c after its i-th character
        trail = np.full((CHUNK, n_chunks), -1, np.int32)
        change = np.zeros((CHUNK, n_chunks), np.int16)
        self.left_in = trail[-1]
        entered = np.full(n_chunks, -1, np.int32)
        entry = np.full(n_chunks, FRESH, np.int32)
        while True:
            running = np.flatnonzero(entered != entry)
            if not len(running):
                break
            entered[running] = states = entry[running]
            for i in range(CHUNK):
                states, change[i, running] = self.advance(states, classes[i, running])
                news = states != trail[i, running]
                trail[i, running] = states
                if not news.all():
                    running, states = running[news], states[news]
                    if not len(running):
                        break
            entry[1:] = trail[-1, :-1]

        sums = np.concatenate([[0], np.cumsum(change.T.ravel(), dtype=np.int64)])
        ends = np.cumsum(lengths, dtype=np.int64)
        return sums[ends] - sums[ends - lengths]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The machine of a file, which each worker keeps."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, column: str = "text", most: int = MOST_TOKENS) -> DataFrame:
    """Add the number of tokens of ``column``.

    New columns: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``most``
    tokens).  Every row is kept, repeated ones too, with all its other columns; columns named
    like a new one are replaced.  A null or empty text has no bytes and no tokens.  Control
    strings such as ``</s>`` inside a text are ordinary text.  ``path`` names a vocabulary
    file that every executor can open.
    """
    new = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
           T.StructField("over_limit", T.BooleanType())]
    names = {f.name for f in new}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names],
                       plain_text(f"`{column}`").alias("__text"))
    schema = T.StructType([*kept.schema.fields[:-1], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = counter(path)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            sizes = np.array([len(text.as_buffer()) for text in column], np.int64)
            counts, first = np.zeros(len(sizes), np.int64), 0
            while first < len(sizes):
                end = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), BATCH, "right")))
                counts[first:end] = machine.count(column[first:end].to_pylist())
                first = end
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes), pa.array(counts), pa.array(counts > most)],
                names=schema.names)

    # Numbered columns, since mapInArrow can't look up names that hold a dot.
    return kept.toDF(*map(str, range(len(kept.columns)))).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it is over the limit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
