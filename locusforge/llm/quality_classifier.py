"""A quality score learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no examples of bad text: the risk on bad texts is that on
all texts less the share that the good ones contribute, kept from going below zero.  The share
of good texts, the class prior, is estimated first.

Bin edges, prior and weights come from all rows.  Each Newton step is one aggregation over the
binned features, so only sums of a fixed size reach Spark's driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.quality_rules import histograms, text_counts
from locusforge.llm.scratch import Scratch

#: Bins into which each feature is cut; every bin has its own weight.
BINS = 12
#: Share taken off the estimated prior, which errs upwards.
PRIOR_MARGIN = 0.07
#: Newton steps; the pull of weights towards zero, and that of neighbouring bins towards each
#: other, which is shared out among the good texts.
STEPS, DECAY, SMOOTHING = 12, 5e-4, 10.0
#: Levels of the score at which the shares of good and of all texts are compared.
LEVELS = 1000


def text_features(text: bytes | None) -> list[float]:
    """Shape of a text: length, repetition, and shares of character classes and words."""
    n_words, word_chars, symbols, dup_lines, repeated = text_counts(text)
    classes, common = histograms(text)
    words = max(n_words, 1)
    counts = Counter((text or b"").split())
    top = max(counts.values(), default=0)
    return [np.log1p(n_words), word_chars / words, symbols / words, dup_lines / words,
            repeated / words, len(counts) / words, top / words,
            1 - common[-1] / max(common.sum(), 1), *(classes / max(classes.sum(), 1))]


FEATURES = 16
#: Weights of the model: one per bin of each feature, and the bias.
WEIGHTS = FEATURES * BINS + 1


def _penalty(n_good: float) -> np.ndarray:
    """Curvature of the penalty on the weights: their size, and steps between next bins."""
    steps = np.diff(np.eye(BINS), axis=0)
    smooth = np.kron(np.eye(FEATURES), steps.T @ steps)
    penalty = np.diag(np.append(np.full(WEIGHTS - 1, DECAY + 0.05 * SMOOTHING / n_good), 1e-6))
    penalty[:-1, :-1] += SMOOTHING / n_good * smooth
    return penalty


def margins(weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Log-odds of being good for rows of bins, one per feature."""
    return weights[-1] + weights[np.arange(FEATURES) * BINS + bins].sum(axis=1)


def _bins(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(-1, FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sums(binned: DataFrame, models: np.ndarray) -> list[np.ndarray]:
    """For each model, what a Newton step needs, summed over all rows it learns from.

    One matrix per model and kind of text (all, good): curvature of the loss of calling a text
    bad, with its slope, the sum of the features and the loss itself in three more rows.  Two
    models learn from one half of the rows each, a single one from all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), 2, WEIGHTS + 3, WEIGHTS))
        for batch in batches:
            for part in portions(iter([batch])):
                bins, half = _bins(part), part["half"].to_numpy()
                good = part["good"].to_numpy(zero_copy_only=False)
                x = np.zeros((len(bins), WEIGHTS))
                x[np.arange(len(bins))[:, None], np.arange(FEATURES) * BINS + bins] = 1
                x[:, -1] = 1
                for m, weights in enumerate(models):
                    own = half == m if len(models) > 1 else np.ones(len(bins), bool)
                    for kind, rows in enumerate((own, own & good)):
                        z, margin = x[rows], margins(weights, bins[rows])
                        p = _sigmoid(margin)
                        into = total[m, kind]
                        into[:WEIGHTS] += z.T @ (z * (p * (1 - p))[:, None])
                        into[WEIGHTS] += p @ z
                        into[WEIGHTS + 1] += z.sum(axis=0)
                        into[WEIGHTS + 2] += np.logaddexp(0, margin).sum()
        flat = total.reshape(-1)
        at = np.flatnonzero(flat)
        yield pa.record_batch([pa.array(at), pa.array(flat[at])], names=["at", "value"])

    sums = np.zeros((len(models), 2, WEIGHTS + 3, WEIGHTS))
    rows = (binned.mapInArrow(run, "at bigint, value double").groupBy("at")
            .agg(F.sum("value").alias("value")).toArrow())
    sums.reshape(-1)[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return list(sums)


def _bad_risk(sums: np.ndarray, prior: float) -> float:
    """Risk on bad texts: that of calling all texts bad, less the good ones' share of it."""
    every, good = (s[-1, 0] / max(s[WEIGHTS + 1, -1], 1) for s in sums)
    return every - prior * good


def _step(weights: np.ndarray, sums: np.ndarray, prior: float | None, pull: float) -> np.ndarray:
    """The next weights: with a prior those of lower positive-unlabelled risk, else those that
    better tell good texts from all texts."""
    every, good = (s / max(s[WEIGHTS + 1, -1], 1) for s in sums)
    penalty = pull * _penalty(max(sums[1][WEIGHTS + 1, -1], 1))
    if prior is None:
        slope = every[WEIGHTS] + good[WEIGHTS] - good[WEIGHTS + 1]
        curve = every[:WEIGHTS] + good[:WEIGHTS]
    else:
        # The losses of calling a text good and of calling it bad differ by its margin.
        slope, curve = every[WEIGHTS] - prior * good[WEIGHTS + 1], every[:WEIGHTS]
    # The constant keeps steps short where the model is already sure.
    move = np.linalg.solve(curve + penalty + 1e-4 * np.eye(WEIGHTS), slope + penalty @ weights)
    return weights - move * min(1.0, 4 / max(np.abs(move).max(), 1e-9))


def fit(binned: DataFrame, models: int, prior: float | None) -> np.ndarray:
    """Weights of least non-negative risk, or without a prior those that tell good from all.

    A risk on bad texts below zero shows that the model has begun to fit chance.  Its weights
    are then pulled together twice as hard, as often as it takes.
    """
    weights, pull = np.zeros((models, WEIGHTS)), np.ones(models)
    for _ in range(STEPS):
        for m, sums in enumerate(_sums(binned, weights)):
            if prior is not None and _bad_risk(sums, prior) < 0:
                pull[m] *= 2
            weights[m] = _step(weights[m], sums, prior, pull[m])
    return weights


def class_prior(binned: DataFrame) -> float:
    """Share of good texts among all.

    Where scores are high nearly all texts are good, so the share of all texts above a score is
    that of the good ones times the prior, and a little more for the bad ones there: the least
    ratio is taken, less ``PRIOR_MARGIN``.  Each half of the rows is scored by a model that
    was fitted to tell good texts from all texts on the other half.
    """
    models = fit(binned, 2, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2, LEVELS), np.int64)
        for batch in batches:
            half, bins = batch["half"].to_numpy(), _bins(batch)
            good = batch["good"].to_numpy(zero_copy_only=False)
            for h in (0, 1):
                level = (_sigmoid(margins(models[1 - h], bins)) * (LEVELS - 1)).astype(int)
                for kind, rows in enumerate((half == h, (half == h) & good)):
                    seen[h, kind] += np.bincount(level[rows], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(seen.size)), pa.array(seen.reshape(-1))],
                              names=["at", "n"])

    rows = binned.mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    seen = np.zeros((2, 2, LEVELS))
    for row in rows.collect():  # 4 * LEVELS numbers
        seen.reshape(-1)[row["at"]] = row["n"]
    above = seen[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    ratios = []
    for every, good in above:
        if good[0]:
            at = [np.flatnonzero(good >= share * good[0])[-1] for share in np.linspace(0.5, 0.9, 9)]
            ratios += [every[k] / every[0] * good[0] / good[k] for k in at]
    return float(np.clip((1 - PRIOR_MARGIN) * min(ratios, default=1.0), 0.05, 0.99))


def score(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Probability that each text is a good one, from its content alone.

    ``trusted (doc_id)`` names texts known to be good; all of them and all other texts take part
    in the fit.  Every row of ``documents (doc_id, text)`` gets ``doc_id, score``.  A null text
    counts as empty.  With fewer than two trusted texts the score is 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield pa.record_batch(
                [batch["doc_id"], pa.array(list(map(text_features, texts)), pa.list_(pa.float64()))],
                names=["doc_id", "features"])

    scratch = Scratch(documents.sparkSession, "quality-scores")
    measured = scratch.save(documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id bigint, features array<double>"), "features")
    shares = [float(s) for s in np.linspace(0, 1, BINS + 1)[1:-1]]
    edges = measured.agg(*(F.percentile_approx(F.col("features")[k], shares, 1000)
                           for k in range(FEATURES))).first()
    known = trusted.select("doc_id").distinct().withColumn("good", F.lit(True))
    marked = measured.join(known, "doc_id", "left").select(
        "doc_id", "features", F.coalesce("good", F.lit(False)).alias("good"),
        F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, FEATURES)
            bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
            yield pa.record_batch(
                [batch["doc_id"], batch["good"], batch["half"],
                 pa.array([row.tobytes() for row in bins.astype(np.uint8)], pa.binary())],
                names=["doc_id", "good", "half", "bins"])

    binned = scratch.save(marked.mapInArrow(
        cut, "doc_id bigint, good boolean, half bigint, bins binary"), "bins")
    if binned.where("good").count() < 2:
        return binned.select("doc_id", F.lit(0.5).alias("score"))
    weights = fit(binned, 1, class_prior(binned))[0]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(_sigmoid(margins(weights, _bins(batch))))],
                                  names=["doc_id", "score"])

    return binned.select("doc_id", "bins").mapInArrow(judge, "doc_id bigint, score double")
