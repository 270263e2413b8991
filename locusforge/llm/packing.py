"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

Piece lengths fall into classes of reciprocal capacity: a piece of class ``k`` is at most
``capacity / k`` tokens long, so ``k`` of them fill one sequence whatever they are.  Each
worker fills the sequences of its classes on its own, and only the few pieces left over in
its last, partly filled sequences are packed together afterwards.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.scratch import Scratch

#: Split pattern of the byte-level vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Share of a class's length that a piece may leave unused before it is cut to fit.
SLACK = 0.01
#: Encoded words that a worker remembers.
REMEMBERED = 300_000
#: Pieces that one worker deals out.
PIECES_PER_WORKER = 200_000
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class SpaceRun(Exception):
    """A word that begins with further white space, whose split depends on its neighbours."""


class WordEncoder(dict):
    """Token ids of single words with the space before them, as 4-byte integers.

    The vocabulary's split pattern always cuts before a single space between words, so a text
    is the concatenation of its words' ids, and a frequent word is encoded once.  As in
    ``tokenizers``, the string of a special token in a text is that token.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        # The file writes bytes as printable characters: those that print as themselves, the
        # others in order from code point 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = {text: array("I", [number]).tobytes() for text, number in special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, special)) + ")").split
        ranks = {bytes(byte_of[c] for c in word): rank
                 for word, rank in spec["model"]["vocab"].items() if word not in special}
        coder = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
        self.ids = lambda text: array("I", coder.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word == " " or word[0] == " " and word[1].isspace():
            raise SpaceRun
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.ids(word)
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text."""
        if any(special in text for special in self.special):
            return b"".join(self.special.get(part) or self.encode_plain(part)
                            for part in self.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """Token ids of a text without special tokens."""
        if text and "\0" not in text:
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").lstrip("\0").split("\0")))
            except SpaceRun:
                pass
        return self.ids(text)


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


def cuts(length: int, capacity: int) -> list[int]:
    """Lengths into which a document of ``length`` tokens is cut, in order.

    Full sequences come first.  The rest stays whole if it nearly fills its class, else the
    length of the next class is cut from it.
    """
    parts = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        room = capacity // k
        part = rest if room - rest <= SLACK * room else capacity // (k + 1)
        parts.append(part)
        rest -= part
    return parts


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Every document's tokens and a closing id 0, cut into pieces; a null text is empty."""
    with open(vocabulary, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in portions(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.encode(text or "") + bytes(4)
                start, total = 0, len(ids) // 4
                for part in cuts(total, capacity):
                    crc = zlib.crc32(ids[4 * start:4 * (start + part)])
                    rows.append((doc, start, part, crc, total))
                    start += part
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, PIECES)


def _fill(pieces: DataFrame, capacity: int) -> DataFrame:
    """Number the pieces of each ``(per, worker)`` and deal ``per`` of them to a sequence.

    Adds ``sequence_id``, ``offset`` and ``full``, false in a last sequence with too few.
    """
    ordered = ("doc_id", "start", "length", "ids_crc32")
    group = Window.partitionBy("per", "worker")
    before = (Window.partitionBy("per", "worker", "turn").orderBy("rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("rank", F.row_number().over(group.orderBy(*ordered)) - 1)
            .withColumn("turn", F.floor(F.col("rank") / F.col("per")))
            .withColumn("full", (F.col("turn") + 1) * F.col("per") <= F.count("*").over(group))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .withColumn("sequence_id", F.expr(
                "shiftleft(cast(per as bigint), 48) + shiftleft(cast(worker as bigint), 28) + turn")))


def _pack_last(rows: list, capacity: int) -> list[tuple]:
    """First-fit decreasing for the last pieces of all classes, at most ``per - 1`` of each."""
    used: list[int] = []
    packed = []
    for row in sorted(rows, key=lambda r: (-r.length, r.doc_id is not None, r.doc_id, r.start)):
        k = next((k for k, n in enumerate(used) if n + row.length <= capacity), len(used))
        if k == len(used):
            used.append(0)
        packed.append((*row, k, used[k]))
        used[k] += row.length
    return packed


def pack(documents: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in the JSON form of
    ``tokenizers``, readable where the job starts.  Each document's tokens, and an id 0 that
    ends it, are cut into pieces.  Returns one row per piece: ``doc_id``; ``start``,
    ``length`` and ``ids_crc32`` of its ids; ``doc_tokens``; ``sequence_id``; and ``offset``
    in that sequence.  Offsets leave no gap, so a sequence is padded only at its end.  A null
    or empty text is the single id 0.  Repeated rows are packed once each.

    Workers fill their sequences on their own.  What does not fill one is passed on to fewer
    workers, and after the last of them less than one sequence of each class is left.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.save(token_pieces(documents, vocabulary, capacity), "pieces")
    workers = pieces.count() // PIECES_PER_WORKER + 1
    left = pieces.withColumn("per", F.floor(capacity / F.col("length"))) \
        .withColumn("worker", F.pmod(F.xxhash64("doc_id", "start"), F.lit(workers)))
    columns = [*pieces.columns, "sequence_id", "offset"]
    done, first = [], 0
    while True:
        dealt = scratch.save(_fill(left, capacity), f"dealt-{first}")
        done.append(dealt.where("full").select(columns))
        left = dealt.where("not full").select(*pieces.columns, "per", "worker")
        if workers == 1:
            break
        # The next workers get numbers after those of this pass.
        workers, first = -(-workers // 64), first + workers
        left = left.withColumn("worker", F.pmod(F.col("worker"), F.lit(workers)) + first)
    last = _pack_last(left.select(pieces.columns).collect(), capacity)
    done.append(spark.createDataFrame(
        last, f"{PIECES}, sequence_id bigint, offset bigint"))
    packed = done[0]
    for part in done[1:]:
        packed = packed.union(part)
    return packed
