"""Benchmark decontamination: training documents that contain items of a test set.

The test items form a BM25 inverted index, and every passage of every document is a query
against it.  An item's score is the share of its own BM25 weight that the passage's words
hold, so one threshold serves items of all lengths.  Block-max WAND returns all items at or
above the threshold: it skips passages, and blocks of items, whose best possible score is
too low.  An item found counts as leaked when the document also repeats enough of the word
sequences of its question and of its answer.

Items shorter than a word sequence, such as "yes", stand in countless texts by chance.  They
count as leaked only into a document that has no other words.

Items are indexed by length class.  Passages are twice as long as the longest item of the
class and overlap by half, so every copy of an item lies within one passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from namelens.llm.storage import plain_text, saved, table
from namelens.llm.words import window_hashes, word_hashes

THRESHOLD = 0.7         # share of an item's weight that a passage has to hold
OVERLAP = 0.5           # share of the question's, and of the answer's, word sequences
SEQUENCE = 5            # words of such a sequence
BLOCK = 8               # items in a block of the index
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b
INDEX_ITEMS = 2_000     # items of one index; a larger test set takes several
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words in lower case, without ASCII punctuation."""
    return word_hashes(text.lower().encode().translate(_PUNCTUATION))


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text before its last sentence, and that sentence.

    A text of one sentence is all question.
    """
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+|\n+", text.strip())]
    return (text.strip()[: ends[-1]], text.strip()[ends[-1]:]) if ends else (text, "")


def sequences(words: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences of a part; a shorter part is one sequence."""
    return np.unique(window_hashes(words, min(SEQUENCE, len(words)))) if len(words) else np.zeros(0, np.uint64)


class ItemIndex:
    """Inverted index of items of one length class.

    ``items`` are (item_id, text).  ``holders`` has the number of items that hold each word,
    ``count`` and ``mean`` are the number of items and their mean length; all three cover the
    whole class, of which ``items`` may be a part.
    """

    def __init__(self, items: list[tuple], length: int, holders: dict[int, int], count: int, mean: float):
        self.length, self.items = length, items
        words = [np.unique(plain_words(text), return_counts=True) for _, text in items]
        self.vocabulary = np.unique(np.concatenate([w for w, _ in words]))
        held_by = np.array([holders[w] for w in self.vocabulary.view(np.int64).tolist()])
        rarity = np.log(1 + (count - held_by + 0.5) / (held_by + 0.5))
        found: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, (own, n) in enumerate(words):
            terms = np.searchsorted(self.vocabulary, own)
            damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * n.sum() / mean)
            weight = rarity[terms] * n * (SATURATION + 1) / (n + damping)
            for term, share in zip(terms.tolist(), (weight / weight.sum()).tolist()):
                found[term].append((item, share))
        # Per word: its items in order, their shares, and the best share of each block.
        self.postings = [([i for i, _ in found[t]], [s for _, s in found[t]]) for t in range(len(self.vocabulary))]
        blocks = -(-len(items) // BLOCK)
        self.block_best = np.zeros((len(self.vocabulary), blocks), np.float32)
        for term, (held, shares) in enumerate(self.postings):
            np.maximum.at(self.block_best[term], np.array(held) // BLOCK, shares)
        self.best = self.block_best.max(1)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for these distinct words reaches the threshold."""
        block_best = self.block_best[terms]
        bound = block_best.sum(0)
        if not (bound >= THRESHOLD).any():
            return []
        lists = [(*self.postings[t], float(self.best[t]), i) for i, t in enumerate(terms.tolist())]
        at, found, end = [0] * len(lists), [], len(self.items)
        here = lambda i: lists[i][0][at[i]] if at[i] < len(lists[i][0]) else end
        while True:
            order = sorted(range(len(lists)), key=here)
            total, pivot = 0.0, end
            for rank, i in enumerate(order):
                total += lists[i][2]
                if total >= THRESHOLD:
                    pivot = here(i)
                    break
            if pivot == end:
                return found
            block = pivot // BLOCK
            if bound[block] < THRESHOLD:
                goal = (block + 1) * BLOCK  # no item of this block can reach it
            else:
                score = 0.0
                for i in order:
                    if here(i) > pivot:
                        break
                    held, shares = lists[i][:2]
                    at[i] = bisect_left(held, pivot, at[i])
                    if here(i) == pivot:
                        score += shares[at[i]]
                if score >= THRESHOLD:
                    found.append((pivot, score))
                goal = pivot + 1
            for i in order:
                if here(i) >= goal:
                    break
                at[i] = bisect_left(lists[i][0], goal, at[i])

    def candidates(self, words: np.ndarray, places: np.ndarray) -> dict[int, float]:
        """Items that any passage of a text finds, with their best score.

        ``words`` are the text's words that may be in the vocabulary, and ``places`` their
        positions in the text.
        """
        terms = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[terms] == words)
        if not len(known):
            return {}
        terms, places = terms[known], places[known]
        # A passage is two neighbouring halves.  Each half's words count once, by block.
        size = len(self.vocabulary)
        own = np.unique(places // self.length * size + terms)
        half, term = own // size, own % size
        halves = int(places[-1]) // self.length + 2
        edges = np.searchsorted(half, np.arange(halves + 1))
        bounds = np.zeros((halves, self.block_best.shape[1]), np.float32)
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        bounds[filled] = np.add.reduceat(self.block_best[term], edges[filled])
        found: dict[int, float] = {}
        for k in np.flatnonzero((bounds[:-1] + bounds[1:]).max(1) >= THRESHOLD - 1e-4):
            for item, score in self.search(np.unique(term[edges[k]:edges[k + 2]])):
                found[item] = max(score, found.get(item, 0.0))
        return found


class Leaks:
    """Indexes of all length classes, and the check of what they find.

    ``items`` are rows of :func:`items_with_statistics`.
    """

    def __init__(self, items: list[Row]):
        classes = defaultdict(list)
        self.parts, self.short = {}, {}
        for row in items:
            item = row["item_id"], row["text"]
            classes[row["length"]].append(row)
            self.parts[item] = [sequences(plain_words(p)) for p in question_and_answer(row["text"])]
            words = plain_words(row["text"])
            if len(words) < SEQUENCE:
                self.short[item] = words
        self.indexes = []
        for length, rows in sorted(classes.items()):
            holders = {word: n for row in rows for word, n in zip(row["words"], row["holders"])}
            self.indexes.append(ItemIndex([(r["item_id"], r["text"]) for r in rows], length, holders,
                                          rows[0]["class_items"], rows[0]["class_mean"]))
        self.likely = np.zeros(1 << 16, bool)  # first bits of the words of all items
        for index in self.indexes:
            self.likely[index.vocabulary >> np.uint64(48)] = True

    def of(self, text: str) -> list[dict]:
        words, found, repeated = plain_words(text), [], {}

        def share(part: np.ndarray) -> float:
            if not len(part):
                return 1.0
            return float(np.isin(part, own).mean())

        places = np.flatnonzero(self.likely[words >> np.uint64(48)])
        known = words[places]
        for index in self.indexes:
            for item, score in index.candidates(known, places).items():
                short = self.short.get(index.items[item])
                if short is not None and not np.array_equal(short, words):
                    continue
                if not repeated:
                    repeated = {n: window_hashes(words, n) for n in range(1, SEQUENCE + 1)}
                    own = np.unique(np.concatenate(list(repeated.values())))
                question, answer = map(share, self.parts[index.items[item]])
                if question >= OVERLAP and answer >= OVERLAP:
                    found.append({"item_id": index.items[item][0], "score": score,
                                  "question_overlap": question, "answer_overlap": answer})
        return found


def best_first(leaks: list[dict]) -> list[dict]:
    """Leaks by falling score, then by item."""
    return sorted(leaks, key=lambda leak: (-leak["score"], str(leak["item_id"])))


def items_with_statistics(benchmark: DataFrame) -> DataFrame:
    """The distinct items that have words, with BM25's statistics over their length class.

    Columns: item_id, text, length (of the class), words (hashes), holders (items of the
    class with each word), class_items and class_mean (words of an item).
    """
    items = benchmark.select("item_id", plain_text().alias("text")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [plain_words(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([1 << max(0, len(w) - 1).bit_length() for w in words], pa.int64()),
                 pa.array([len(w) for w in words], pa.int64()),
                 pa.array([np.unique(w).view(np.int64) for w in words], pa.list_(pa.int64()))],
                names=["item_id", "text", "length", "n", "words"])

    described = saved(items.mapInArrow(run, StructType([*items.schema.fields]).add("length", "long").add("n", "long")
                                       .add("words", ArrayType(LongType()))).where("n > 0"), "test-items")
    classes = described.groupBy("length").agg(F.count("*").alias("class_items"), F.avg("n").alias("class_mean"))
    each = described.select("item_id", "text", "length", F.explode("words").alias("word"))
    holders = each.groupBy("length", "word").agg(F.count("*").alias("holders"))
    return (each.join(holders, ["length", "word"]).groupBy("item_id", "text", "length")
            .agg(F.collect_list(F.struct("word", "holders")).alias("held")).join(classes, "length")
            .select("item_id", "text", "length", F.col("held.word").alias("words"), F.col("held.holders").alias("holders"),
                    "class_items", "class_mean"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "text", index_items: int = INDEX_ITEMS) -> DataFrame:
    """Add ``leaks`` to every row: the test items its text contains.

    Each leak has item_id, score, question_overlap and answer_overlap, the best first.
    Rows and other columns stay as they are.  Null and empty texts, and items without
    words, have no leaks; repeated items count once.  The index goes to every task, so it
    holds ``index_items`` items at most; more items take further indexes, in one pass.
    """
    items = saved(items_with_statistics(benchmark), "test-item-words")
    shards = -(-items.count() // index_items)
    sent = []
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        index = Leaks(sorted(own, key=lambda row: str((row["item_id"], row["text"]))))
        sent.append(docs.sparkSession.sparkContext.broadcast(index))
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "leaks"], plain_text(column).alias("__text"))
    leak = (StructType().add("item_id", benchmark.schema["item_id"].dataType).add("score", "double")
            .add("question_overlap", "double").add("answer_overlap", "double"))
    schema = StructType(rows.schema.fields[:-1]).add("leaks", ArrayType(leak))
    id_kind = {"string": pa.string(), "int": pa.int32()}.get(leak["item_id"].dataType.simpleString(), pa.int64())
    kind = pa.list_(pa.struct([("item_id", id_kind), *[(name, pa.float64()) for name in leak.names[1:]]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [[leak for index in sent for leak in index.value.of(text.as_py())] for text in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([best_first(found) for found in leaks], kind)],
                                             names=[*batch.schema.names[:-1], "leaks"])

    return rows.mapInArrow(run, schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each leak of an item of ``benchmark`` into a text of ``documents``."""
    return (find_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"),
                       table(spark, tables_dir, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
