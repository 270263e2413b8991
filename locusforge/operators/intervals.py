"""Interval operators built on binned equi-joins.

Spark has no interval join: with ``chrom`` as the only equality key it would compare
every variant with every interval of its chromosome, and with none it plans a
nested-loop join.  Here every interval is exploded over the fixed-width bins it
touches and every point gets the one bin that holds it, so the join is an equi-join
on ``(chrom, bin)`` plus the exact range test.  A point lies in exactly one bin, so
each point-interval pair meets once and no repair is needed.  For interval-interval
overlap both sides are exploded and a pair is kept only in the first bin they share.

Coordinates are 0-based half-open ``[start, end)``; a 1-based position ``pos`` is the
base ``pos - 1``, i.e. the interval ``[pos - 1, pos)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusforge.config import BIN_WIDTH, BLOCK_BIN_WIDTH
from locusforge.functions.columns import bin_of, bin_range, has_valid_span


def to_intervals(variants: DataFrame, pos: str = "pos") -> DataFrame:
    """Replace a 1-based ``pos`` with the one-base interval ``[pos - 1, pos)``.

    Every variant is one base wide whatever the length of its alleles.
    """
    others = [c for c in variants.columns if c != pos]
    head = [c for c in others if c in ("block", "chrom")]
    tail = [c for c in others if c not in head]
    return variants.select(*head, (F.col(pos) - 1).alias("start"), F.col(pos).alias("end"),
                           *[F.col(f"`{c}`") for c in tail])


def valid_intervals(intervals: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Keep intervals that can be counted: both ends present and ``end > start``."""
    return intervals.filter(has_valid_span(start, end))


def explode_bins(intervals: DataFrame, start: str = "start", end: str = "end",
                 width: int = BIN_WIDTH, name: str = "bin") -> DataFrame:
    """One row per valid interval and bin it touches."""
    return (valid_intervals(intervals, start, end)
            .withColumn(name, F.explode(bin_range(start, end, width))))


def points_in_intervals(points: DataFrame, intervals: DataFrame, *, how: str = "inner",
                        chrom: str = "chrom", pos: str = "pos",
                        start: str = "start", end: str = "end",
                        width: int = BIN_WIDTH, long_width: int | None = BLOCK_BIN_WIDTH,
                        extra=None) -> DataFrame:
    """Join each 1-based point to every interval that holds its base ``pos - 1``.

    ``intervals`` must carry ``chrom``, ``start`` and ``end`` under the given names
    and no other column named like a column of ``points``.  ``how`` is ``inner`` or
    ``left``; with ``left`` every point is kept once when no interval holds it.
    ``extra`` is an optional further join condition on the two frames.

    In an inner join, intervals longer than ``long_width`` bases are binned
    ``long_width`` wide, so one very long interval adds a handful of rows rather than
    one per ``width`` bases.  A point has one bin of each width, tagged with it, and an
    interval has bins of one width, so each pair meets once in a single join.  A left
    join keeps one width, since a point must be kept once when no bin of it matches.

    Adaptive execution broadcasts the intervals when they turn out small.
    """
    fine = F.struct(F.lit(0).alias("_t"), bin_of(F.col(pos) - 1, width).alias("_b"))
    if how != "inner" or long_width is None or long_width <= width:
        bins, tiers = F.array(fine), [(0, width, F.lit(True))]
    else:
        long = F.col(end) - F.col(start) > long_width
        bins = F.array(fine, F.struct(F.lit(1).alias("_t"),
                                      bin_of(F.col(pos) - 1, long_width).alias("_b")))
        tiers = [(0, width, ~long), (1, long_width, long)]
    # A point without a position has bins too: a left join keeps it.
    p = points.withColumn("_tb", F.explode(bins)).alias("_p")
    i = (valid_intervals(intervals, start, end)
         .withColumn("_tb", F.explode(_tagged_bins(start, end, tiers)))
         .withColumnRenamed(chrom, "_ichrom").alias("_i"))
    cond = ((F.col(f"_p.{chrom}") == F.col("_i._ichrom"))
            & (F.col("_p._tb._t") == F.col("_i._tb._t"))
            & (F.col("_p._tb._b") == F.col("_i._tb._b"))
            & (F.col(f"_i.{start}") < F.col(f"_p.{pos}"))
            & (F.col(f"_i.{end}") > F.col(f"_p.{pos}") - 1))
    if extra is not None:
        cond = cond & extra
    return p.join(i, cond, how).select(*[F.col(f"_p.`{c}`") for c in points.columns],
                                       *[F.col(f"_i.`{c}`") for c in intervals.columns if c != chrom])


def coverage_segments(intervals: DataFrame, keys: Sequence[str] = ("track", "chrom"),
                      start: str = "start", end: str = "end", chunk: int = BLOCK_BIN_WIDTH,
                      every_cut: bool = False) -> DataFrame:
    """Cut each key's valid intervals into disjoint segments of equal depth.

    Returns ``*keys, start, end, depth``; ``depth`` counts the intervals that hold the
    segment, repeats included, and is never 0.  With ``every_cut``, segments also end where
    as many intervals end as begin, so that the same ones hold all of a segment.

    The depth is a running sum: one more where an interval starts, one less where it ends.
    Intervals are clipped to chunks of fixed width, so chunks are swept in parallel and need
    nothing of one another.  Segments end at the borders of chunks too.
    """
    keys = [*keys, "_chunk"]
    low, high = F.col("_chunk") * chunk, (F.col("_chunk") + 1) * chunk
    edges = F.array(F.struct(F.greatest(start, low).alias("_at"), F.lit(1).alias("_by")),
                    F.struct(F.least(end, high).alias("_at"), F.lit(-1).alias("_by")))
    cuts = (explode_bins(intervals, start, end, chunk, "_chunk").select(*keys, F.inline(edges))
            .groupBy(*keys, "_at").agg(F.sum("_by").alias("_by")))
    if not every_cut:
        cuts = cuts.filter(F.col("_by") != 0)
    order = Window.partitionBy(*keys).orderBy("_at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cuts.select(*keys[:-1], F.col("_at").alias(start), F.lead("_at").over(order).alias(end),
                        F.sum("_by").over(upto).alias("depth"))
            .filter(F.col("depth") > 0))


def count_point_overlaps(sites: DataFrame, intervals: DataFrame, key: str = "track",
                         chrom: str = "chrom", pos: str = "pos",
                         width: int = BIN_WIDTH,
                         long_width: int | None = BLOCK_BIN_WIDTH) -> DataFrame:
    """Count, per distinct site and ``key``, the valid intervals holding the site.

    The intervals are first cut into disjoint segments with a depth.  A site lies in at most
    one segment of a key and takes its depth, so a hot spot of many intervals still gives one
    joined row, and nothing is counted after the join.  Only pairs with at least one overlap
    appear.
    """
    segments = coverage_segments(intervals, (key, chrom)).withColumnRenamed("depth", "n")
    return points_in_intervals(sites.select(chrom, pos), segments, chrom=chrom, pos=pos,
                               width=width, long_width=long_width).select(chrom, pos, key, "n")


TAGGED_BINS_TYPE = "array<struct<_t:int,_b:bigint>>"


def _tag_with(tag: int):
    return lambda b: F.struct(F.lit(tag).alias("_t"), b.alias("_b"))


def _tagged_bins(start: str, end: str, tiers) -> Column:
    """Array of ``(tag, bin)`` for every tier ``(tag, width, applies)`` the row is in."""
    parts = [F.when(applies, F.transform(bin_range(start, end, width), _tag_with(tag)))
             .otherwise(F.array().cast(TAGGED_BINS_TYPE))
             for tag, width, applies in tiers]
    return F.concat(*parts)


def overlapping_pairs(left: DataFrame, right: DataFrame, *, chrom: str = "chrom",
                      width: int = BIN_WIDTH, long_width: int | None = BLOCK_BIN_WIDTH,
                      lprefix: str = "l_", rprefix: str = "r_") -> DataFrame:
    """Pairs of valid intervals of ``left`` and ``right`` that share at least one base.

    Both frames carry ``chrom, start, end``; their other columns are prefixed.  Each
    pair is kept only in the bin of ``greatest(left.start, right.start)``, so it
    appears once per pair of rows.

    Intervals longer than ``long_width`` bases are binned ``long_width`` wide, so one
    very long interval adds a handful of rows.  Bins carry a tag naming the kind of
    pair they serve: short with short on fine bins (0), long left with any right (1)
    and short left with long right (2) on coarse bins.  Each pair meets under one tag
    only, in one join, and no tag pairs up all the short intervals of a coarse bin.
    """
    if long_width is None or long_width <= width:
        long_width, tiers_l, tiers_r = width, [(0, width, F.lit(True))], [(0, width, F.lit(True))]
    else:
        def long_(prefix):
            return (F.col(prefix + "end") - F.col(prefix + "start")) > long_width
        tiers_l = [(0, width, ~long_(lprefix)), (1, long_width, long_(lprefix)),
                   (2, long_width, ~long_(lprefix))]
        tiers_r = [(0, width, ~long_(rprefix)), (1, long_width, F.lit(True)),
                   (2, long_width, long_(rprefix))]

    def prep(df: DataFrame, prefix: str, tiers) -> DataFrame:
        renamed = valid_intervals(
            df.select(*[F.col(f"`{c}`").alias(c if c == chrom else prefix + c)
                        for c in df.columns]), prefix + "start", prefix + "end")
        tagged = F.explode(_tagged_bins(prefix + "start", prefix + "end", tiers))
        return renamed.select("*", tagged.alias("_tb")).select(
            "*", F.col("_tb._t").alias("_t"), F.col("_tb._b").alias("_bin")).drop("_tb")

    l = prep(left, lprefix, tiers_l)
    r = prep(right, rprefix, tiers_r)
    ls, le, rs, re = (F.col(lprefix + "start"), F.col(lprefix + "end"),
                      F.col(rprefix + "start"), F.col(rprefix + "end"))
    tag_width = F.when(F.col("_t") == 0, F.lit(width)).otherwise(F.lit(long_width))
    first_bin = F.floor(F.greatest(ls, rs) / tag_width).cast("long")
    joined = l.join(r, [chrom, "_t", "_bin"], "inner").filter(
        (ls < re) & (rs < le) & (F.col("_bin") == first_bin))
    return joined.drop("_t", "_bin")


def merge_intervals(intervals: DataFrame, keys: Sequence[str] = ("track", "chrom"),
                    start: str = "start", end: str = "end",
                    chunk: int = BLOCK_BIN_WIDTH) -> DataFrame:
    """Merge overlapping or touching valid intervals into maximal intervals.

    Returns ``*keys, start, end, n_merged`` where ``n_merged`` counts the input rows
    merged into each interval, repeats included.

    In start order, a merged interval begins at an interval that starts after the
    largest end seen before it.  The sweep runs in parallel over fixed ``chunk``-wide
    slices of each key, by interval start.  Two per-chunk summaries supply what a
    chunk needs from all earlier ones: the largest end so far, and the start of the
    merged interval still open.  Each summary has at most one row per chunk, so its
    size is set by the chromosome length, not the data.  Identical intervals are
    collapsed with a multiplicity first.
    """
    keys = list(keys)
    weighted = (valid_intervals(intervals, start, end)
                .groupBy(*keys, start, end).agg(F.count(F.lit(1)).alias("_w"))
                .withColumn("_chunk", bin_of(start, chunk)))
    slice_keys = [*keys, "_chunk"]
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)

    # Largest end of all intervals starting in earlier chunks.
    reach_in = (weighted.groupBy(*slice_keys).agg(F.max(end).alias("_m"))
                .withColumn("_reach_in", F.max("_m").over(earlier)).drop("_m"))
    order = Window.partitionBy(*slice_keys).orderBy(start, end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # The summaries are small aggregates; adaptive execution broadcasts them once
    # their real size is known.
    with_reach = weighted.join(reach_in, slice_keys, "left")
    reach = F.greatest(F.col("_reach_in"), F.max(end).over(before))
    flagged = with_reach.withColumn(
        "_opens", F.when(reach.isNull() | (F.col(start) > reach), F.col(start)))

    # Start of the merged interval still open when a chunk begins.
    open_in = (flagged.groupBy(*slice_keys).agg(F.max("_opens").alias("_o"))
               .withColumn("_open_in", F.max("_o").over(earlier)).drop("_o"))
    grouped = (flagged.join(open_in, slice_keys, "left")
               .withColumn("_group", F.coalesce(F.max("_opens").over(upto), F.col("_open_in"))))
    return (grouped.groupBy(*keys, "_group")
            .agg(F.min(start).alias(start), F.max(end).alias(end),
                 F.sum("_w").alias("n_merged"))
            .drop("_group"))


def covered_bases(merged: DataFrame, keys: Sequence[str] = ("track",)) -> DataFrame:
    """Bases covered per key, from merged (non-overlapping) intervals."""
    return merged.groupBy(*keys).agg(F.sum(F.col("end") - F.col("start")).alias("covered_bases"))


def nearest_distances(points: DataFrame, intervals: DataFrame,
                      chunk: int = BLOCK_BIN_WIDTH) -> DataFrame:
    """Distance in bases of each 1-based point from its nearest valid interval.

    ``points`` carries ``chrom, pos`` and ``intervals`` ``chrom, start, end``.  Returns
    ``chrom, pos, distance``: 0 for a point inside an interval, 1 for one right beside it.
    Points of a chromosome without intervals are left out.

    The largest end among the intervals that start at or before a point tells both whether
    one holds it and, if none does, where the nearest one before it ends.  As in
    ``merge_intervals``, chunks are swept in parallel and a summary row per chunk says what
    lies before and after it.  What follows a point is found by sweeping backwards: a frame that
    reaches to the end would be evaluated anew for each row.
    """
    none = F.lit(None).cast("long")
    first = (F.col("start") + 1).alias("pos")
    marks = (valid_intervals(intervals).select("chrom", "start", "end").distinct()
             .select("chrom", first, F.col("end").alias("_end"), (F.col("start") + 1).alias("_first"))
             .union(points.filter(F.col("pos").isNotNull()).select("chrom", "pos", none, none))
             .withColumn("_chunk", bin_of("pos", chunk)))
    earlier, later = (Window.partitionBy("chrom").orderBy(by).rowsBetween(
        Window.unboundedPreceding, -1) for by in (F.asc("_chunk"), F.desc("_chunk")))
    around = marks.groupBy("chrom", "_chunk").agg(
        F.max("_end").alias("_e"), F.min("_first").alias("_f")).select(
        "chrom", "_chunk",
        F.max("_e").over(earlier).alias("_before"), F.min("_f").over(later).alias("_after"))
    upto, onwards = (Window.partitionBy("chrom", "_chunk").orderBy(by).rangeBetween(
        Window.unboundedPreceding, Window.currentRow) for by in (F.asc("pos"), F.desc("pos")))
    swept = (marks.join(around, ["chrom", "_chunk"])
             .withColumn("_reach", F.greatest("_before", F.max("_end").over(upto)))
             .withColumn("_next", F.least("_after", F.min("_first").over(onwards))))
    back = F.when(F.col("_reach") >= F.col("pos"), 0).otherwise(F.col("pos") - F.col("_reach"))
    return (swept.filter(F.col("_first").isNull())
            .select("chrom", "pos", F.least(back, F.col("_next") - F.col("pos")).alias("distance"))
            .filter(F.col("distance").isNotNull()))
