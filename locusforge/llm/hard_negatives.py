"""Hard negatives: for an anchor and one of its positives, the closest rows of other labels.

Both the positives and the negatives are found by joins with a lower bound on the inner
product.  A join reads all vectors once for many anchors.  Blocks of vectors are indexed by
dimension, and a vector's leading dimensions stay out of the index while their norm alone rules
a match out.  Partial sums over the indexed dimensions are dropped as soon as the norms of what
is left cannot lift them over the bound.  An anchor that finds too few rows joins again with a
lower bound, until its result is full or its lowest bound is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from locusforge.llm.scratch import Scratch

#: Vectors indexed at a time.
BLOCK = 4096
#: Anchors compared with a block of vectors at a time.
ANCHORS = 256
#: Dimensions added up between two looks at the bounds.
SLAB = 8
#: Bytes of searches that one pass over the vectors carries; more of them take further passes.
PASS_BYTES = 1 << 26
#: Rows hoped for in a first join, as a multiple of those needed, and the factor of each next one.
FIRST, NEXT = 4, 32
#: Bounds of a search that takes every score.
LOWEST, HIGHEST = -float(1 << 62), float(1 << 62)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``.

    Of rows with the same id, the one with the smallest label and vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint"), F.struct(
                F.col("label").cast("bigint").alias("label"), numbers.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components are 0."""
    sizes = np.diff(vectors.offsets)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten()
    return out


class Moments:
    """Number, mean and second moments of all vectors, from which scores are foreseen."""

    def __init__(self, vectors: DataFrame):
        self.width = width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width + 1, width + 1))
            for batch in batches:
                rows = np.pad(_matrix(batch["vector"], width), ((0, 0), (0, 1)), constant_values=1)
                sums += rows.T @ rows
            yield pa.record_batch([pa.array(range(sums.size)), pa.array(sums.ravel())],
                                  names=["place", "value"])

        sums = np.zeros((width + 1) ** 2)
        for row in vectors.select("vector").mapInArrow(run, "place bigint, value double") \
                .groupBy("place").agg(F.sum("value").alias("value")).collect():
            sums[row.place] = row.value
        sums = sums.reshape(width + 1, width + 1) / max(sums[-1], 1)
        self.mean = sums[-1, :-1]
        self.spread = sums[:-1, :-1] - np.outer(self.mean, self.mean)

    def bound(self, vector: np.ndarray, high: float, share: float) -> float:
        """Score from which up to ``high`` about ``share`` of all vectors lie."""
        normal, mean = NormalDist(), float(vector @ self.mean)
        deviation = float(max(vector @ self.spread @ vector, 1)) ** 0.5
        tail = normal.cdf((mean - high) / deviation) + share
        return mean - deviation * normal.inv_cdf(tail) if 0 < tail < 0.5 else LOWEST


def _left_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the dimensions before each slab, and of all, one row for each."""
    squares = np.cumsum(np.pad(vectors, ((0, 0), (1, SLAB))) ** 2, axis=1)
    return np.sqrt(squares[:, :vectors.shape[1] + SLAB:SLAB].T)


class Index:
    """Dimensions of a block of vectors, for anchors up to a norm and scores from ``least`` on.

    Sums start at the last slab of dimensions.  The first slabs of a vector are left out as
    long as their norm keeps what they add under ``least``: a match needs a slab after them.
    """

    def __init__(self, vectors: np.ndarray, norm: float, least: float):
        self.vectors, self.norms = vectors, _left_norms(vectors)
        self.slabs = [slice(n, n + SLAB) for n in range(0, vectors.shape[1], SLAB)]
        self.left_out = (self.norms[1:] * norm < least).sum(axis=0)

    def matches(self, anchors: np.ndarray, least: np.ndarray) -> tuple:
        """Anchor, vector and score of all pairs that score at least the anchor's bound."""
        norms, least = _left_norms(anchors), least - 0.5  # scores are whole, norms are not
        half = len(self.slabs) // 2
        sums = np.zeros((len(anchors), len(self.vectors)))
        for n in range(len(self.slabs) - 1, half - 1, -1):
            listed = np.flatnonzero(self.left_out <= n)
            sums[:, listed] += anchors[:, self.slabs[n]] @ self.vectors[listed, self.slabs[n]].T
        # What is left of a pair adds at most the product of the norms.
        todo = np.maximum(self.left_out, half)
        rest = norms[todo].T * self.norms[todo, np.arange(len(todo))]
        a, v = np.nonzero(sums + rest >= least[:, None])
        scores, todo = sums[a, v], todo[v]
        for n in range(len(self.slabs) - 1, -1, -1):
            some = np.flatnonzero(todo > n)
            scores[some] += np.einsum("ij,ij->i", anchors[a[some], self.slabs[n]],
                                      self.vectors[v[some], self.slabs[n]])
            if n < half:
                able = scores + norms[n][a] * self.norms[n][v] >= least[a]
                a, v, scores, todo = a[able], v[able], scores[able], todo[able]
        return a, v, scores


class Searches:
    """Searches of one pass, by anchor, with the best rows found so far for each."""

    def __init__(self, rows: list, width: int, k: int):
        rows = sorted(rows, key=lambda r: (r.anchor_id, r.number))
        self.keys = [(r.anchor_id, r.number) for r in rows]
        self.k, self.same = k, np.array([r.same for r in rows])
        self.low, self.high = np.array([r.low for r in rows]), np.array([r.high for r in rows])
        self.ids, self.first, self.sizes = np.unique(
            [r.anchor_id for r in rows], return_index=True, return_counts=True)
        self.labels = np.array([rows[n].label for n in self.first])
        self.vectors = _matrix(pa.array([rows[n].vector for n in self.first], pa.list_(pa.float64())), width)
        self.found = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a block of vectors with all anchors, and keep the best of each search."""
        low = np.minimum.reduceat(self.low, self.first)
        index = Index(vectors, np.sqrt((self.vectors ** 2).sum(axis=1).max()), low.min())
        new = [self.found]
        for start in range(0, len(self.ids), ANCHORS):
            part = slice(start, start + ANCHORS)
            a, v, scores = index.matches(self.vectors[part], low[part])
            a += start
            other = ids[v] != self.ids[a]
            a, v, scores = a[other], v[other], scores[other]
            # Each pair takes part in all searches of its anchor.
            pair = np.repeat(np.arange(len(a)), self.sizes[a])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(self.sizes[a]) - self.sizes[a], self.sizes[a])
            a, v, scores = a[pair], v[pair], scores[pair]
            search = self.first[a] + place
            fits = ((scores >= self.low[search]) & (scores <= self.high[search])
                    & ((labels[v] == self.labels[a]) == self.same[search]))
            new.append(self.best(search[fits], ids[v[fits]], scores[fits]))
        search, ids, scores = self.found = self.best(*map(np.concatenate, zip(*new)))
        # A full search takes nothing below its last row any more.
        last = np.flatnonzero(np.bincount(search, minlength=len(self.low)) == self.k)
        ends = np.searchsorted(search, last, side="right") - 1
        self.low[last] = scores[ends]

    def best(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple:
        """The first ``k`` rows of each search: highest scores, then smallest ids."""
        order = np.lexsort((ids, -scores, search))
        search = search[order]
        kept = np.arange(len(search)) - np.searchsorted(search, search) < self.k
        return search[kept], ids[order][kept], scores[order][kept]


def _join(vectors: DataFrame, searches: DataFrame, width: int, k: int) -> DataFrame:
    """The best ``k`` rows of every search among all vectors, ranked."""
    spark = vectors.sparkSession
    passes = searches.count() * (8 * width + 200) // PASS_BYTES + 1
    of_pass = F.pmod(F.xxhash64("anchor_id"), F.lit(passes))
    found = None
    for n in range(passes):
        shared = spark.sparkContext.broadcast(searches.where(of_pass == n).collect())

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if not shared.value:
                return
            searches = Searches(shared.value, width, k)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    searches.add(np.array(part["vec_id"]), np.array(part["label"]),
                                 _matrix(part["vector"], width))
            search, ids, scores = searches.found
            keys = np.array(searches.keys)[search]
            yield pa.record_batch(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1], pa.int32()), pa.array(ids),
                 pa.array(scores.astype(np.int64))], names=["anchor_id", "number", "vec_id", "score"])

        part = vectors.mapInArrow(run, "anchor_id bigint, number int, vec_id bigint, score bigint")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _closest(vectors: DataFrame, searches: DataFrame, moments: Moments, k: int,
             scratch: Scratch, name: str) -> DataFrame:
    """The best ``k`` rows of every search, by joins with ever lower bounds."""
    shared = vectors.sparkSession.sparkContext.broadcast(moments)
    key, done, hoped = ["anchor_id", "number"], [], FIRST * k
    searches = searches.withColumn("lowest", F.col("low"))
    while True:
        def bounded(batches: Iterator[pa.RecordBatch], hoped=hoped) -> Iterator[pa.RecordBatch]:
            moments = shared.value
            for batch in batches:
                rows = zip(_matrix(batch["vector"], moments.width), batch["high"].to_pylist(),
                           batch["lowest"].to_pylist(), batch["choice"].to_pylist())
                low = [max(lowest, np.ceil(moments.bound(vector, high, hoped / max(choice, 1))))
                       for vector, high, lowest, choice in rows]
                yield batch.set_column(batch.schema.get_field_index("low"), "low",
                                       pa.array(low, pa.float64()))

        step = f"{name}-{len(done) + 1}"
        tried = scratch.save(searches.mapInArrow(bounded, searches.schema), f"{step}-searches")
        found = scratch.save(_join(vectors, tried, moments.width, k), f"{step}-found")
        full = found.where(F.col("rank") == k).select(*key, F.lit(True).alias("full"))
        tried = scratch.save(tried.join(full, key, "left"), f"{step}-tried")
        over = F.col("full").isNotNull() | (F.col("low") <= F.col("lowest"))
        done.append(found.join(tried.where(over).select(key), key, "left_semi"))
        searches, hoped = tried.where(~over).drop("full"), hoped * NEXT
        if searches.isEmpty():
            break
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``rows (vec_id, embedding, label)`` that are ``anchors``.

    Components count as ``floor(scale * x)``, and a score is the inner product of two such
    vectors.  Higher scores come first, equal ones by ``vec_id``.  An anchor's positives are its
    first ``positives`` other rows of the same label.  For each of them the first ``negatives``
    rows of other labels are returned whose score is between ``window`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.  Where there are fewer, all are returned.

    Rows take no part when their id, label or vector is null, or when a component is null, NaN
    or infinite.  Shorter vectors count as 0 in the dimensions they lack.  Ids are integers; of
    rows with the same id one is taken.  Other columns are ignored.
    """
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    parts = rows.count() // BLOCK + 1
    vectors = scratch.save(whole_vectors(rows, scale).repartition(parts, "vec_id"), "vectors")
    labels = vectors.groupBy("label").agg(F.count("*").alias("alike"))
    total = vectors.count()
    moments = Moments(vectors)
    chosen = vectors.where(anchors).join(labels, "label").withColumnRenamed("vec_id", "anchor_id")
    searches = chosen.select(
        "anchor_id", F.lit(0).alias("number"), "label", "vector", F.lit(True).alias("same"),
        F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"), F.col("alike").alias("choice"))
    near = scratch.save(_closest(vectors, searches, moments, positives, scratch, "positives").select(
        "anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * part / 100 for part in window)
    searches = near.join(chosen, "anchor_id").select(
        "anchor_id", "number", "label", "vector", F.lit(False).alias("same"),
        F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"),
        (F.lit(total) - F.col("alike")).alias("choice")).where("low <= high")
    found = _closest(vectors, searches, moments, negatives, scratch, "negatives")
    return near.join(found, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
