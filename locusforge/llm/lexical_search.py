"""Ranked lexical search over a sharded inverted index.

The index has one segment for every stretch of documents.  A segment keeps the postings of a
term in compressed blocks, with the largest count and the shortest document of each block.
From these follow upper bounds of a term's share in any score, for a whole list and for each
block.  A search takes candidates only from the lists that could still lift a document into the
results (the essential ones), and opens a block of another list only for candidates that its
bound leaves in the race.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.scratch import Scratch

#: Bytes of text in a segment, but for a single longer text.
SEGMENT = 1 << 24
#: Postings in a block.
BLOCK = 128
#: Terms of all queries searched at a time; more queries take further passes over the index.
TERMS_PER_PASS = 1 << 20
#: Documents ranked before the bounds are first used; each next stretch is twice as long.
FIRST_STRETCH = 256

#: Terms are the longest runs of these: digits, letters and everything outside ASCII.
NO_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The same for UTF-8: capitals become small, and bytes of no term become spaces.
PLAIN = bytes(b + 32 if chr(b) in CAPITALS else b if b > 127 or chr(b).isalnum() else 32
              for b in range(256))

INDEX = ("segment bigint, term string, postings bigint, last array<int>, most array<int>, "
         "shortest array<int>, blocks array<binary>")


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in groups of seven bits, lowest first; all but the last byte of each are over 127.

    Returns the bytes, and where each number's bytes end.
    """
    values = values.astype(np.uint64)
    sizes = 1 + sum((values >> np.uint64(7 * k) > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(sizes.max(initial=0)):
        some = sizes > k
        group = (values[some] >> np.uint64(7 * k)) & np.uint64(127)
        out[ends[some] - sizes[some] + k] = group + np.where(sizes[some] > k + 1, 128, 0).astype(np.uint64)
    return out, ends


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    data = np.frombuffer(data, np.uint8).astype(np.int64)
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127) << (7 * place), first) if len(last) else data


class SegmentWriter:
    """Collects the terms of documents and turns them into the rows of one segment."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.ids, self.lengths, self.size = [], array("q"), 0
        self.terms, self.counts, self.distinct = array("q"), array("q"), array("q")

    def add(self, doc_id: int | None, text: str | None) -> None:
        text = (text or "").encode()
        counts = Counter(text.translate(PLAIN).split())
        for term in counts:
            self.numbers.setdefault(term, len(self.numbers))
        self.terms.extend(map(self.numbers.__getitem__, counts))
        self.counts.extend(counts.values())
        self.distinct.append(len(counts))
        self.lengths.append(counts.total())
        self.ids.append(doc_id)
        self.size += len(text)

    def rows(self, segment: int) -> pa.RecordBatch:
        """One row for each term, and one without a term for the documents.

        Documents are numbered in the order of their ids.  The latter row holds their ids,
        with those that have none last, and their numbers of terms.
        """
        lengths = np.array(self.lengths)
        order = sorted(range(len(self.ids)), key=lambda k: (self.ids[k] is None, self.ids[k] or 0))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        docs = np.repeat(number, self.distinct)
        terms, counts = np.array(self.terms), np.array(self.counts)
        by_term = np.lexsort((docs, terms))
        docs, terms, counts = docs[by_term], terms[by_term], counts[by_term]

        sizes = np.bincount(terms, minlength=len(self.numbers)).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        within = np.arange(len(docs)) - np.repeat(starts, sizes)
        first = np.flatnonzero(within % BLOCK == 0)  # of each block
        gaps = np.diff(docs, prepend=0)
        gaps[first] = docs[first]
        data, ends = packed(np.column_stack([gaps, counts]).ravel())
        offsets = np.concatenate([[0], ends[1::2]])[np.append(first, len(docs))]
        blocks = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK))])
        lists = pa.array(blocks, pa.int32())

        def each(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(lists, pa.array(values, pa.int32()))

        last = np.append(first, len(docs))[1:] - 1
        some = len(first) > 0
        shortest = lengths[order][docs]
        table = pa.record_batch([
            pa.array(np.full(len(sizes), segment)),
            pa.array([term.decode() for term in self.numbers], pa.string()),
            pa.array(sizes),
            each(docs[last]), each(np.maximum.reduceat(counts, first) if some else first),
            each(np.minimum.reduceat(shortest, first) if some else first),
            pa.ListArray.from_arrays(lists, pa.Array.from_buffers(
                pa.binary(), len(first),
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])),
        ], names=["segment", "term", "postings", "last", "most", "shortest", "blocks"])
        ids = [self.ids[k] for k in order]
        known = sum(doc is not None for doc in ids)
        documents = pa.record_batch([
            pa.array([segment]), pa.array([None], pa.string()), pa.array([int(lengths.sum())]),
            pa.array([[len(ids), int((lengths > 0).sum())]], pa.list_(pa.int32())),
            *[pa.array([[]], pa.list_(pa.int32()))] * 2,
            pa.array([[np.array(ids[:known], np.int64).tobytes(), lengths[order].tobytes()]],
                     pa.list_(pa.binary())),
        ], schema=table.schema)
        return pa.Table.from_batches([documents, table]).combine_chunks()


def build_index(documents: DataFrame) -> DataFrame:
    """Index rows of ``documents (doc_id, text)``, in segments of neighbouring rows.

    Write them before searching: a segment must not be built twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, done, writer = TaskContext.get().partitionId(), 0, SegmentWriter()
        for batch in portions(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                writer.add(doc_id, text)
                if writer.size >= SEGMENT:
                    yield from writer.rows((partition << 32) + done).to_batches()
                    done, writer = done + 1, SegmentWriter()
        if writer.ids:
            yield from writer.rows((partition << 32) + done).to_batches()

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, INDEX)


class Scoring:
    """Shares of terms in the score of a document, from counts over all documents."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, terms

    def weight(self, holding: int) -> int:
        """Weight of a term that ``holding`` documents hold."""
        return int(np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holding + 1))))

    def share(self, weight: int, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of a term, given its counts in documents of ``lengths`` terms."""
        relative = 10 + 90 * lengths * self.documents // self.terms
        return weight * (1_000_000_000 * counts // (1000 * counts + 8 * relative))


class Postings:
    """The documents of one segment that hold a term, in blocks that open when needed."""

    def __init__(self, row: dict, weight: int, scoring: Scoring, lengths: np.ndarray):
        self.last, self.blocks = np.array(row["last"]), row["blocks"]
        self.weight, self.scoring, self.lengths = weight, scoring, lengths
        self.bounds = scoring.share(weight, np.array(row["most"]), np.array(row["shortest"]))
        self.bound = int(self.bounds.max())
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the term's shares in their scores."""
        if k not in self.opened:
            pairs = unpacked(self.blocks[k]).reshape(-1, 2)
            docs = np.cumsum(pairs[:, 0])
            self.opened[k] = docs, self.scoring.share(self.weight, pairs[:, 1], self.lengths[docs])
        return self.opened[k]

    def add_all(self, scores: np.ndarray, start: int) -> None:
        """Add the shares of the documents ``start, start + 1, ...`` to ``scores``."""
        end = start + len(scores)
        for k in range(np.searchsorted(self.last, start), len(self.last)):
            docs, shares = self.block(k)
            inside = slice(*np.searchsorted(docs, (start, end)))
            scores[docs[inside] - start] += shares[inside]
            if self.last[k] >= end - 1:
                break

    @cached_property
    def block_bounds(self) -> np.ndarray:
        return np.append(self.bounds, 0)  # documents after the last block hold no posting

    def add(self, docs: np.ndarray, scores: np.ndarray, needed: int) -> tuple:
        """Candidates that can still score over ``needed``, with this term's shares added."""
        at = np.searchsorted(self.last, docs)
        able = scores + self.block_bounds[at] > needed
        docs, scores, at = docs[able], scores[able], at[able]
        for k in np.unique(at[at < len(self.last)]):
            held, shares = self.block(k)
            some = np.flatnonzero(at == k)
            place = np.minimum(np.searchsorted(held, docs[some]), len(held) - 1)
            scores[some] += np.where(held[place] == docs[some], shares[place], 0)
        return docs, scores


def best_documents(lists: list[Postings], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``size`` documents and their scores; equal scores by number."""
    lists = sorted(lists, key=lambda p: p.bound)
    reach = np.cumsum([p.bound for p in lists])
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, width = 0, FIRST_STRETCH
    while start < size:
        # A later document needs more than the last score kept, as equal ones come first.
        least = int(scores[-1]) if len(docs) == k else 0
        others = int(np.searchsorted(reach, least, side="right"))
        if others == len(lists):
            break
        sums = np.zeros(min(width, size - start), np.int64)
        for postings in lists[others:]:
            postings.add_all(sums, start)
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + start
        for n in range(others - 1, -1, -1):
            found, sums = lists[n].add(found, sums, least - (int(reach[n - 1]) if n else 0))
        docs, scores = np.append(docs, found[sums > least]), np.append(scores, sums[sums > least])
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]
        start, width = start + width, 2 * width
    return docs, scores


def _search(index: DataFrame, wanted: DataFrame, k: int, scoring: Scoring) -> DataFrame:
    """The best ``k`` documents of every segment for each item of ``wanted (item_id, term)``."""
    spark = index.sparkSession
    terms = wanted.select("term").distinct()
    lists = index.where("term is not null").join(terms, "term", "left_semi").select(index.columns)
    held = {row.term: row.n for row in lists.groupBy("term").agg(F.sum("postings").alias("n")).collect()}
    items: dict[int | None, list[str]] = {}
    for row in wanted.collect():
        items.setdefault(row.item_id, []).append(row.term)
    shared = spark.sparkContext.broadcast((items, {t: scoring.weight(n) for t, n in held.items()}))

    def run(segment: pa.Table) -> pa.Table:
        items, weights = shared.value
        rows = segment.to_pylist()
        documents = next(row for row in rows if row["term"] is None)
        ids, lengths = (np.frombuffer(data, np.int64) for data in documents["blocks"])
        postings = {row["term"]: Postings(row, weights[row["term"]], scoring, lengths)
                    for row in rows if row["term"] is not None}
        found = []
        for item, terms in items.items():
            docs, scores = best_documents([postings[t] for t in terms if t in postings], len(lengths), k)
            found += [(item, int(ids[d]) if d < len(ids) else None, int(s))
                      for d, s in zip(docs, scores)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return lists.union(index.where("term is null")).groupBy("segment").applyInArrow(
        run, "item_id bigint, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``documents (doc_id, text)`` for the text of each of ``items``.

    ``items`` has the columns ``item_id`` and ``text``; both kinds of ids are integers.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest first and equal
    scores by ``doc_id``, for scores above 0.  A score adds up the shares of the item's terms,
    each once; a term's share grows with its count in the document and shrinks with the
    document's length and with the number of documents that hold the term.

    Null texts have no terms.  Repeated rows of ``documents`` are ranked once each, and those
    without an id come after equal ones that have one.  Rows of ``items`` with the same id are
    one item.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "lexical-search")
    index = scratch.save(build_index(documents), "index")
    plain = F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower())
    wanted = scratch.save(
        items.select(F.col("item_id").cast("bigint"), F.explode(F.split(plain, NO_TERM)).alias("term"))
        .where("term <> ''").distinct(), "item-terms")
    total = index.where("term is null").agg(
        F.coalesce(F.sum(F.col("last")[1]), F.lit(0)), F.coalesce(F.sum("postings"), F.lit(0))).first()
    scoring = Scoring(*total)
    passes = wanted.count() // TERMS_PER_PASS + 1
    of_pass = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = None
    for n in range(passes):
        part = _search(index, wanted.where(of_pass == n), k, scoring)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
