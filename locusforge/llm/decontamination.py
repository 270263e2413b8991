"""Benchmark passages inside documents, found by edit distance.

The CGK random walk rewrites a word sequence so that two sequences at a small edit distance
agree in most places: a step repeats the current word or moves to the next one, as a random
function of the step and the word says, so walks that were set apart by an insertion soon
meet again.  Windows as long as the benchmark items are walked, samples of the walk are the
keys of a locality-sensitive index, and what meets there is verified word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions

#: Least edit similarity, ``1 - edits / words of the item``, of a benchmark passage.
SIMILARITY = 0.8
#: Walks, each with its own random function and its own sampled steps.
WALKS = 32
#: Steps sampled from each walk.
SAMPLED = 4
#: Benchmark items looked for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: What a pass returns for each document row with a passage; ``digest`` is that of its text.
FOUND = "doc_id bigint, digest binary, item_ids array<bigint>, similarity array<double>"

#: Bytes that separate words: everything in ASCII but letters and digits.
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def passage_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation and symbols."""
    return text.lower().translate(_SPACED).split() if text else []


def edits(item: np.ndarray, words: np.ndarray, most: int) -> int:
    """Fewest word edits between ``item`` and a prefix of ``words``."""
    row = np.arange(len(words) + 1)
    for k, word in enumerate(item, 1):
        cost = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        # A cell may also come from its left neighbour: a running minimum of cost - position.
        row = np.r_[k, cost] - np.arange(len(words) + 1)
        row = np.minimum.accumulate(row) + np.arange(len(words) + 1)
        if row.min() > most:
            break
    return int(row.min())


class PassageIndex:
    """Benchmark items of one pass, keyed by samples of their walks.

    Items are grouped by length; the windows of a group are as long as its shortest item.
    """

    def __init__(self, items: Iterable[tuple[int, str]], similarity: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.similarity = similarity
        self.ids: dict[bytes, int] = {}
        self.items = []
        for item, text in items:
            words = passage_words(text.encode() if text else None)
            if words:
                coded = [self.ids.setdefault(w, len(self.ids) + 1) for w in words]
                self.items.append((item, np.array(coded, np.int32)))
        self.items.sort(key=lambda x: len(x[1]))
        # Each group's lengths lie within a quarter of its shortest one.
        self.groups: list[tuple[int, list[int]]] = []
        for k, (_, coded) in enumerate(self.items):
            if not self.groups or len(coded) > 1.25 * self.groups[-1][0]:
                self.groups.append((len(coded), []))
            self.groups[-1][1].append(k)
        longest = max((n for n, _ in self.groups), default=0)
        # Word 0 stands for every word that no item has.
        self.moves = rng.integers(0, 2, (WALKS, 2 * longest + 1, len(self.ids) + 1), np.int8)
        self.plans, self.tables = [], []
        for size, members in self.groups:
            plans = [np.sort(rng.choice(2 * size, min(SAMPLED, 2 * size), replace=False))
                     for _ in range(WALKS)]
            words = np.concatenate([self.items[k][1] for k in members])
            starts = np.r_[0, np.cumsum([len(self.items[k][1]) for k in members])[:-1]]
            tables = []
            for walk, steps in enumerate(plans):
                keys = self.sample(words, starts, size, walk, steps)[:-1]
                table = defaultdict(list)
                for k, key in zip(members, keys.T.tolist()):
                    table[tuple(key)].append(k)
                tables.append((dict(table), [np.isin(np.arange(len(self.ids) + 1), column)
                                             for column in keys]))
            self.plans.append(plans)
            self.tables.append(tables)

    def sample(self, words: np.ndarray, starts: np.ndarray, size: int, walk: int,
               steps: np.ndarray, allowed: list[np.ndarray] | None = None) -> np.ndarray:
        """Words at the sampled ``steps`` of the walks over the windows at ``starts``.

        With ``allowed``, windows are left as soon as a sampled word is none that an item
        has there.  The last row holds the starts of the windows that remain.
        """
        at, end, found = starts, starts + size, [starts]
        for step in range(int(steps[-1]) + 1):
            # A walk that has left its window reads word 0.
            word = np.where(at < end, words.take(at, mode="clip"), 0)
            if step in steps:
                if allowed is not None:
                    stay = np.flatnonzero(allowed[len(found) - 1][word])
                    found = [x[stay] for x in found]
                    at, end, word = at[stay], end[stay], word[stay]
                found.append(word)
            at = at + self.moves[walk, step][word]
        return np.array([*found[1:], found[0]])

    def windows(self, words: np.ndarray, size: int, longest: int) -> np.ndarray:
        """Starts of the windows with enough words of the benchmark to hold an item.

        An item of at most ``longest`` words that is near shares all but the edited words.
        """
        known = np.r_[0, np.cumsum(words > 0, dtype=np.int32)]
        ends = np.minimum(np.arange(1, len(words) + 1) + size - 1, len(words))
        least = size - int((1 - self.similarity) * longest + 1e-9)
        return np.flatnonzero((known[ends] - known[:-1] >= least) & (words > 0))

    def find(self, texts: list[bytes | None]) -> list[dict[int, float]]:
        """For each text, its items with the best similarity found."""
        get, coded, ends = self.ids.get, [], []
        for text in texts:
            coded.extend(map(get, passage_words(text), repeat(0)))
            ends.append(len(coded))
        best: list[dict[int, float]] = [{} for _ in texts]
        words, ends = np.array(coded, np.int32), np.array(ends)
        if not len(words):
            return best
        for (size, members), plans, tables in zip(self.groups, self.plans, self.tables):
            starts = self.windows(words, size, len(self.items[members[-1]][1]))
            tried = set()
            for walk, (steps, (table, allowed)) in enumerate(zip(plans, tables)):
                for *key, start in self.sample(words, starts, size, walk, steps, allowed).T.tolist():
                    tried.update((k, start) for k in table.get(tuple(key), ()))
            for k, start in sorted(tried):
                text = int(np.searchsorted(ends, start, side="right"))
                self.verify(k, words[start:ends[text]], best[text])
        return best

    def verify(self, k: int, words: np.ndarray, best: dict[int, float]) -> None:
        """Record item ``k`` if it is near the start of ``words``."""
        item, coded = self.items[k]
        most = int((1 - self.similarity) * len(coded) + 1e-9)
        words = words[:len(coded) + most]
        if best.get(item, 0) == 1 or len(coded) - np.isin(coded, words).sum() > most:
            return
        n = edits(coded, words, most)
        if n <= most:
            best[item] = max(best.get(item, 0), 1 - n / len(coded))


def find_passages(documents: DataFrame, benchmark: DataFrame,
                  similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a passage of ``benchmark (item_id, text)``, near copies included.

    Returns one row per document row with a passage: ``doc_id``, ``item_ids`` in ascending
    order and ``similarity``, the best of each item.  Words are compared in lower case
    without ASCII punctuation.  Null or empty texts on either side match nothing; repeated
    items count once.

    The items are looked for in blocks of fixed size, each in a pass over the documents, so
    that what a task holds does not grow with the benchmark.  The finds of all passes are then
    merged by row; rows with equal ids and texts have equal finds, so only their number is kept.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")) \
        .where("item_id is not null and text is not null").distinct().toLocalIterator()
    found, passes = None, 0
    while block := [tuple(row) for _, row in zip(range(ITEMS_PER_PASS), rows)]:
        index = spark.sparkContext.broadcast(PassageIndex(sorted(block), similarity))
        part = texts.mapInArrow(_search(index), FOUND).withColumn("pass", F.lit(passes))
        found, passes = part if found is None else found.union(part), passes + 1
    if found is None:
        return spark.createDataFrame(
            [], "doc_id bigint, item_ids array<bigint>, similarity array<double>")
    return _merge(found)


def _merge(found: DataFrame) -> DataFrame:
    """One row per document row from the finds of all passes, with the best of each item."""
    rows = (found.groupBy("doc_id", "digest", "pass")
            .agg(F.count("*").alias("copies"),
                 F.any_value(F.arrays_zip("item_ids", "similarity")).alias("hits"))
            .groupBy("doc_id", "digest")
            .agg(F.max("copies").alias("copies"), F.flatten(F.collect_list("hits")).alias("hits"))
            .withColumn("item_ids", F.array_sort(F.array_distinct("hits.item_ids"))))
    best = F.transform("item_ids", lambda i: F.array_max(
        F.filter("hits", lambda hit: hit["item_ids"] == i)["similarity"]))
    return rows.select("doc_id", "item_ids", best.alias("similarity"),
                       F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            hits = [sorted(found.items()) for found in index.value.find(texts)]
            at = [k for k, hit in enumerate(hits) if hit]
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(at, pa.int64())),
                 pa.array([hashlib.sha256(texts[k]).digest() for k in at], pa.binary()),
                 pa.array([[i for i, _ in hits[k]] for k in at], pa.list_(pa.int64())),
                 pa.array([[s for _, s in hits[k]] for k in at], pa.list_(pa.float64()))],
                names=["doc_id", "digest", "item_ids", "similarity"])

    return run
