"""Scalar column expressions: identifiers, validity tests and join bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_id(chrom: str | Column = "chr", start: str | Column = "start",
             end: str | Column = "end") -> Column:
    """Block identifier ``chr_start_end`` with coordinates in decimal."""
    return F.concat(_col(chrom), F.lit("_"), _col(start).cast("string"), F.lit("_"),
                    _col(end).cast("string"))


def variant_id(chrom: str | Column, pos: str | Column, ref: str | Column,
               alt: str | Column) -> Column:
    """Variant identifier ``CHROM_POS_REF_ALT``; null when any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would skip a null part and build a
    plausible but wrong key.
    """
    return F.concat(_col(chrom), F.lit("_"), _col(pos).cast("string"), F.lit("_"),
                    _col(ref), F.lit("_"), _col(alt))


def has_valid_span(start: str | Column = "start", end: str | Column = "end") -> Column:
    """True for an interval that can be counted: both ends present and ``end > start``."""
    s, e = _col(start), _col(end)
    return s.isNotNull() & e.isNotNull() & (e > s)


def bin_of(position: str | Column, width: int) -> Column:
    """Bin holding a 0-based base position."""
    return F.floor(_col(position) / F.lit(width)).cast("long")


def bin_range(start: str | Column, end: str | Column, width: int) -> Column:
    """Array of every bin that a valid half-open interval ``[start, end)`` touches."""
    return F.sequence(bin_of(start, width), bin_of(_col(end) - 1, width))
