"""Log-probabilities of texts under a hashed maximum-entropy language model.

The softmax over words is factored by nested word classes.  A word's hash names its class among
sixteen, then a class within that one, then a group of words in there; a common word makes up
nearly all of its group.  Each choice is a maximum-entropy model of the words before: its
features are the last word, the last two, and the one before the last alone, and their weights
lie in one hashed table.  A choice among sixteen is made in four steps of two ways each, which
gives every step a normaliser of two terms.  Within a group, words share by their counts.

Texts are tokenised once, into blocks that hold each distinct word once.  Word counts travel
between the blocks and the vocabulary as numbers; the texts are never moved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.taskcontext import TaskContext

from locusforge.llm.arrow import portions, single_rows
from locusforge.llm.scratch import Scratch

#: Nested choices among sixteen, the two-way steps they take, and the word groups they lead to.
CHOICES = 3
STEPS = 4 * CHOICES
GROUPS = 1 << STEPS
#: Hashed weights, as a power of two.
WEIGHT_BITS = 21
WEIGHTS = 1 << WEIGHT_BITS
#: Tokens whose gradients are summed before the weights move: an eighth of those seen so far,
#: within these bounds.
BATCH = 1024, 262_144
#: How far a weight moves at first.
RATE = 0.2
#: Tokens worked on at a time.
SLICE = 2048
#: Pieces in which trained weights are added up.
PIECES = 256
#: Bytes of text after which a block is closed; a longer text is a block of its own.
BLOCK_BYTES = 8_000_000
#: What stands at the end of every text; no word holds a line feed.
END = b"\n"
#: Group of the one outcome that stands for all words outside the training texts.
UNKNOWN = 0

_depth, _group = np.arange(STEPS), np.arange(GROUPS)[:, None]
#: For each group, the steps on its way: their nodes in a binary tree, and the side taken.
NODES = (1 << _depth) | (_group >> (STEPS - _depth))
SIDES = ((_group >> (STEPS - 1 - _depth) & 1) * 2 - 1).astype(np.float32)
#: The node at which each choice begins, hashed, and the steps' places among its weights.
_BEGINS = NODES[:, ::4].astype(np.uint32) * np.uint32(0x9E3779B1)
_WITHIN = ((1 << _depth % 4) | (NODES & ((1 << _depth % 4) - 1))).reshape(GROUPS, CHOICES, 4)


def word_groups(words: np.ndarray) -> np.ndarray:
    """Group of each word, from the low half of its hash."""
    return (words >> np.uint32(32 - STEPS)).astype(np.int64)


def features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words before each token: the last, the last two, the one before the last.

    ``words`` are the low halves of the tokens' hashes.  Texts begin at ``starts``, and what
    stands before them is 1.
    """
    last, second = np.ones_like(words), np.ones_like(words)
    last[1:], second[2:] = words[:-1], words[:-2]
    last[starts] = second[starts] = 1
    second[starts[starts + 1 < len(words)] + 1] = 1
    return np.stack([last * np.uint32(2654435761) + np.uint32(1),
                     last * np.uint32(2246822519) ^ second * np.uint32(3266489917),
                     second * np.uint32(668265263) + np.uint32(7)])


def prior_steps(sizes: np.ndarray) -> np.ndarray:
    """Log-odds of each group's steps by the ``sizes`` of the groups alone."""
    tree = np.zeros(2 * GROUPS)
    tree[GROUPS:] = sizes + 1e-9
    for depth in reversed(range(STEPS)):
        tree[1 << depth:2 << depth] = tree[2 << depth:4 << depth].reshape(-1, 2).sum(axis=1)
    odds = np.log(tree[1::2][:GROUPS] / np.r_[1.0, tree[2::2]][:GROUPS])
    return (odds[NODES] * SIDES).astype(np.float32)


def step_scores(weights: np.ndarray, prior: np.ndarray, active: np.ndarray,
                groups: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log-odds of the steps to each token's group, and the weights that each feature adds."""
    begins, within = _BEGINS.take(groups, axis=0), _WITHIN.take(groups, axis=0)
    scores, used = np.zeros((len(groups), STEPS), np.float32), []
    for feature in active:
        rows = (begins ^ feature[:, None]) * np.uint32(0x85EBCA6B) >> np.uint32(36 - WEIGHT_BITS)
        used.append(((rows.astype(np.int64) << 4)[:, :, None] + within).reshape(-1, STEPS))
        scores += weights.take(used[-1])
    return scores * SIDES.take(groups, axis=0) + prior.take(groups, axis=0), used


def step_slopes(scores: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How each step's log-probability grows with its weights, for all tokens in one row.

    Arrays that reach a task pickled have a copy of numpy's float32 for their type, and so has all
    that is computed with them.  ``np.add.at`` is many times slower on it, so this returns the
    original.
    """
    return (SIDES.take(groups, axis=0) / (1 + np.exp(scores))).ravel().astype(np.float32)


def group_log_probabilities(weights: np.ndarray, prior: np.ndarray, active: np.ndarray,
                            groups: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's group after the words before it."""
    found = np.empty(len(groups))
    for at in range(0, len(groups), SLICE):
        part = slice(at, at + SLICE)
        scores, _ = step_scores(weights, prior, active[:, part], groups[part])
        found[part] = -np.logaddexp(0, -scores).sum(axis=1)
    return found


def _blocks(documents: DataFrame) -> DataFrame:
    """Tokenised blocks: the texts' rows, their lengths, their tokens and distinct words.

    Words are 64-bit hashes in two halves.  ``uses`` counts each in the block's training texts.
    """
    schema = ("block bigint, docs binary, missing binary, trained binary, sizes binary, "
              "tokens binary, low binary, high binary, uses binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks follow from the partition and its order alone, so a rerun names them alike.
        numbers = count(TaskContext.get().partitionId() << 32)

        def block(rows: list, sizes: list, tokens: list, ids: dict) -> pa.RecordBatch:
            docs, trained = (np.array(c) for c in zip(*rows))
            missing = np.array([d is None for d in docs])
            sizes, coded = np.array(sizes, np.int32), np.array(tokens, np.int32)
            words = np.fromiter(map(xxhash.xxh64_intdigest, ids), np.uint64, len(ids))
            uses = np.bincount(coded[np.repeat(trained, sizes)], minlength=len(ids))
            columns = [np.where(missing, 0, docs).astype(np.int64), missing, trained, sizes, coded,
                       words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint32),
                       uses.astype(np.int32)]
            return pa.record_batch(
                [pa.array([next(numbers)], pa.int64()),
                 *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                names=[c.split()[0] for c in schema.split(", ")])

        ids: dict[bytes, int] = defaultdict(lambda: len(ids))
        rows, sizes, tokens, held = [], [], [], 0
        for batch in portions(batches):
            for doc, trained, text in zip(batch["doc_id"].to_pylist(), batch["trained"].to_pylist(),
                                          batch["text"].cast(pa.binary()).to_pylist()):
                words = (text or b"").lower().split()
                words.append(END)
                tokens.extend(map(ids.__getitem__, words))
                rows.append((doc, trained))
                sizes.append(len(words))
                held += len(text or b"")
                if held >= BLOCK_BYTES:
                    yield block(rows, sizes, tokens, ids)
                    ids.clear()
                    rows, sizes, tokens, held = [], [], [], 0
        if rows:
            yield block(rows, sizes, tokens, ids)

    return documents.mapInArrow(run, schema)


def _vocabulary(blocks: DataFrame) -> DataFrame:
    """``block, at, word, n``: every distinct word of every block with its uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, low, high, uses in zip(*(batch[c].to_pylist() for c in (
                    "block", "low", "high", "uses"))):
                words = np.stack([np.frombuffer(low, np.uint32), np.frombuffer(high, np.uint32)], axis=1)
                yield pa.record_batch(
                    [pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)),
                     pa.array(words.view(np.int64).ravel()),
                     pa.array(np.frombuffer(uses, np.int32).astype(np.int64))],
                    names=["block", "at", "word", "n"])

    return blocks.select("block", "low", "high", "uses").mapInArrow(
        run, "block bigint, at int, word bigint, n bigint")


def _group_sizes(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens and distinct training words of each group."""
    used = _vocabulary(blocks).where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    group = F.shiftrightunsigned("word", 32 - STEPS).bitwiseAND(F.lit(GROUPS - 1))
    sizes = np.zeros((2, GROUPS), np.int64)
    for row in used.groupBy(group.alias("group")).agg(
            F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, row["group"]] = row["n"], row["words"]
    return sizes[0], sizes[1]


def train(blocks: DataFrame, prior: np.ndarray) -> np.ndarray:
    """Fit the weights by gradient ascent in one pass over all training tokens.

    Each task learns from its blocks, and a weight becomes the mean of what the tasks found,
    by how much each of them learned of it.  A weight's steps shorten as its gradients add up.
    There are as many tasks as the session has cores, so what is added up does not grow with
    the texts.
    """
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(prior)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, learned = np.zeros(WEIGHTS, np.float32), np.ones(WEIGHTS, np.float32)
        seen = 0
        for batch in batches:
            for trained, sizes, tokens, low in zip(*(batch[c] for c in (
                    "trained", "sizes", "tokens", "low"))):
                trained, sizes = np.frombuffer(trained.as_py(), bool), np.frombuffer(sizes.as_py(), np.int32)
                tokens = np.frombuffer(tokens.as_py(), np.int32)[np.repeat(trained, sizes)]
                words, sizes = np.frombuffer(low.as_py(), np.uint32)[tokens], sizes[trained]
                active = features(words, np.cumsum(sizes) - sizes)
                groups = word_groups(words)
                end = 0
                while end < len(groups):
                    start, end = end, min(end + min(max(seen // 8, BATCH[0]), BATCH[1]), len(groups))
                    seen += end - start
                    gradient = np.zeros(WEIGHTS, np.float32)
                    for at in range(start, end, SLICE):
                        part = slice(at, min(at + SLICE, end))
                        scores, used = step_scores(weights, shared.value, active[:, part], groups[part])
                        slopes = step_slopes(scores, groups[part])
                        for places in used:
                            np.add.at(gradient, places.ravel(), slopes)
                    learned += gradient * gradient
                    gradient /= np.sqrt(learned)
                    gradient *= RATE
                    weights += gradient
        learned -= 1
        weights *= learned
        yield pa.record_batch(
            [pa.array(range(PIECES), pa.int32()),
             *(pa.array([p.tobytes() for p in np.split(a, PIECES)]) for a in (weights, learned))],
            names=["piece", "weighted", "learned"])

    def mean(pieces: pa.Table) -> pa.Table:
        weighted, learned = (sum(np.frombuffer(p.as_py(), np.float32) for p in pieces[c])
                             for c in ("weighted", "learned"))
        found = np.divide(weighted, learned, out=np.zeros_like(weighted), where=learned > 0)
        return pa.table({"piece": pieces["piece"][:1], "weights": pa.array([found.tobytes()])})

    found = (blocks.select("trained", "sizes", "tokens", "low")
             .coalesce(spark.sparkContext.defaultParallelism)
             .mapInArrow(run, "piece int, weighted binary, learned binary")
             .groupBy("piece").applyInArrow(mean, "piece int, weights binary").collect())
    weights = np.zeros((PIECES, WEIGHTS // PIECES), np.float32)
    for row in found:
        weights[row.piece] = np.frombuffer(row.weights, np.float32)
    return weights.ravel()


def score(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learning from the rows where ``trained`` is true.

    ``documents`` has ``doc_id, text, trained``.  Tokens are the lower-cased words between
    ASCII white space and one end per text; a null text has only its end.  Returns per row:
    ``doc_id``; ``trained``; ``n_tokens``; ``n_known``, those in the training texts;
    ``train_tokens``, the size of the training texts; ``base_score``, with add-one unigrams;
    and ``score``, with the model.  Words are told apart by 64-bit hashes.
    """
    scratch = Scratch(documents.sparkSession, "language-model")
    blocks = scratch.save(_blocks(documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("trained", F.lit(False)).alias("trained"),
        F.col("text").cast("string"))), "blocks")
    with single_rows(documents.sparkSession):
        words = _vocabulary(blocks).withColumn("n", F.sum("n").over(Window.partitionBy("word")))
        words = scratch.save(words.select("block", "at", "n"), "words")

        # Add-one smoothing gives every distinct word a use more, and one to all unknown words.
        uses_in, words_in = _group_sizes(blocks)
        total, distinct = int(uses_in.sum()), int(words_in.sum())
        in_group = uses_in + words_in
        in_group[UNKNOWN] += 1
        prior = prior_steps(in_group)
        weights = train(blocks, prior)
    model = documents.sparkSession.sparkContext.broadcast((weights, prior, in_group))

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        weights, prior, in_group = model.value
        block = {c: left[c][0].as_py() for c in left.column_names}
        docs, missing = np.frombuffer(block["docs"], np.int64), np.frombuffer(block["missing"], bool)
        sizes, tokens = (np.frombuffer(block[c], np.int32) for c in ("sizes", "tokens"))
        low = np.frombuffer(block["low"], np.uint32)
        uses = np.zeros(len(low), np.int64)
        uses[right["at"].to_numpy()] = right["n"].to_numpy()
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        groups = np.where(uses > 0, word_groups(low), UNKNOWN)
        expected = group_log_probabilities(
            weights, prior, features(low[tokens], starts), groups[tokens]) / np.log(10)
        log_uses = np.log10(uses + 1.0)
        within = (log_uses - np.log10(in_group[groups]))[tokens]
        log_uses = log_uses[tokens]
        return pa.table({
            "doc_id": pa.array(docs, mask=missing),
            "trained": pa.array(np.frombuffer(block["trained"], bool)),
            "n_tokens": pa.array(sizes.astype(np.int64)),
            "n_known": pa.array(np.add.reduceat((uses > 0)[tokens].astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(docs), total)),
            "base_score": pa.array(np.add.reduceat(log_uses, starts)
                                   - sizes * np.log10(total + distinct + 1.0)),
            "score": pa.array(np.add.reduceat(expected + within, starts))})

    texts = blocks.drop("high", "uses").groupBy("block")
    return texts.cogroup(words.select("block", "at", "n").groupBy("block")).applyInArrow(
        run, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, "
             "train_tokens bigint, base_score double, score double")
