"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``max_bits`` of each other, cut into ``max_bits // 2 + 1``
segments, have a segment in which they differ by at most one bit.  Each fingerprint is
therefore indexed under every segment with one bit position left open.  Fingerprints that
share such an entry are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.graph import connected_components
from locusforge.llm.scratch import Scratch

#: Buckets up to this size are compared in one vectorised sweep over all of them.
SWEEP = 64


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash of the word shingles, repeats included; no words give zero.

    A text shorter than a shingle is hashed whole.
    """
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        grams = [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` of every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            marks = [fingerprint(text.lower().split() if text else [], shingle)
                     for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(marks, pa.int64())],
                                  names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id bigint, fingerprint bigint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of each segment."""
    edges = np.linspace(0, 64, max_bits // 2 + 2).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def open_bit_entries(marks: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and open bit: ``bit, rest`` (the segment without it)."""
    parts = segments(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, mark = batch["node"], batch["fingerprint"].to_numpy().view(np.uint64)
            for first, width in parts:
                part = mark & np.uint64(((1 << width) - 1) << first)
                for bit in range(first, first + width):
                    rest = (part & np.uint64(~(1 << bit) & (2**64 - 1))).view(np.int64)
                    yield pa.record_batch(
                        [pa.array(np.full(len(rest), bit, np.int32)), pa.array(rest),
                         batch["fingerprint"], node],
                        names=["bit", "rest", "fingerprint", "node"])

    return marks.mapInArrow(run, "bit int, rest bigint, fingerprint bigint, node bigint")


def near(x: np.ndarray, bit: np.ndarray, first: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences ``x`` count in the bucket of the open ``bit``.

    Pairs with equal segments meet in every bucket of the segment, so only the bucket of
    its first bit takes them.
    """
    return (np.bitwise_count(x) <= max_bits) & (first | ((x >> bit) & np.uint64(1) == 1))


def bucket_links(bit: np.ndarray, rest: np.ndarray, mark: np.ndarray, node: np.ndarray,
                 starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of each bucket; rows are sorted by bucket.

    Small buckets give all their near pairs.  A large one gives a spanning forest, found by
    a breadth-first search that compares each member with those not reached yet.
    """
    new = np.r_[True, (bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])]
    run = np.cumsum(new) - 1
    sizes = np.bincount(run)
    bits, first = bit.astype(np.uint64), np.isin(bit, starts)
    left, right = [], []
    small = np.flatnonzero((sizes <= SWEEP)[run])
    for step in range(1, min(SWEEP, int(sizes.max()))):
        small = small[small + step < len(run)]
        small = small[run[small + step] == run[small]]
        if not len(small):
            break
        hit = small[near(mark[small] ^ mark[small + step], bits[small], first[small], max_bits)]
        left.append(node[hit])
        right.append(node[hit + step])
    offsets = np.r_[0, np.cumsum(sizes)]
    for k in np.flatnonzero(sizes > SWEEP):
        a, b = offsets[k], offsets[k + 1]
        waiting, reached = np.arange(a, b), []
        while len(waiting):
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            at = reached.pop()
            hit = near(mark[waiting] ^ mark[at], bits[at], first[at], max_bits)
            found, waiting = waiting[hit], waiting[~hit]
            reached.extend(found)
            left.append(np.full(len(found), node[at]))
            right.append(node[found])
    return np.concatenate([node[:0], *left]), np.concatenate([node[:0], *right])


def near_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the fingerprints that meet in a bucket and are near."""
    starts = np.array([first for first, _ in segments(max_bits)])
    columns = ["bit", "rest", "fingerprint", "node"]

    def links(table: pa.Table) -> pa.RecordBatch:
        bit, rest, mark, node = (table[c].to_numpy() for c in columns)
        a, b = bucket_links(bit, rest, mark.view(np.uint64), node, starts, max_bits)
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            bit, rest = table["bit"].to_numpy(), table["rest"].to_numpy()
            last = np.flatnonzero((bit != bit[-1]) | (rest != rest[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0  # the last bucket may go on
            held = table.slice(whole)
            if whole:
                yield links(table.slice(0, whole))
        if held:
            yield links(held)

    return (entries.repartition("bit", "rest").sortWithinPartitions("bit", "rest")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Texts without words, null ones
    included, have fingerprint zero and are linked like any other.  Rows with the same
    ``doc_id`` are grouped by their own texts.  A null ``doc_id`` stays null and gets the
    group of its fingerprint, or a null group if no row there has an id.

    Copies share a fingerprint, so the index holds each distinct fingerprint once, named by
    its smallest ``doc_id``.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    marked = scratch.save(fingerprints(documents, shingle), "fingerprints")
    nodes = scratch.save(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    links = near_links(open_bit_entries(nodes.where("node is not null"), max_bits), max_bits)
    groups = connected_components(links, scratch)
    groups = scratch.save(nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
