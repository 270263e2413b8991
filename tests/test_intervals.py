"""Binned interval operators equal brute-force answers for any bin width."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from locusforge.operators.intervals import (
    count_point_overlaps,
    coverage_segments,
    merge_intervals,
    nearest_distances,
    overlapping_pairs,
    points_in_intervals,
)

CHROMS = st.sampled_from(["chr1", "chr2", "chr10"])
interval = st.tuples(st.sampled_from(["A", "B"]), CHROMS, st.integers(0, 400),
                     st.integers(-5, 120))
point = st.tuples(CHROMS, st.integers(1, 520))
SETTINGS = settings(max_examples=16, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _intervals(spark, rows):
    data = [(t, c, s, s + ln) for t, c, s, ln in rows]
    return spark.createDataFrame(data, "track string, chrom string, start bigint, end bigint")


@SETTINGS
@given(st.lists(interval, max_size=30), st.lists(point, max_size=30),
       st.sampled_from([1, 7, 64, 1024]), st.sampled_from([None, 3, 40, 1 << 20]))
def test_point_counts_equal_brute_force(spark, intervals, points, width, long_width):
    df = _intervals(spark, intervals)
    sites = spark.createDataFrame(points or [("chr1", 1)], "chrom string, pos bigint").distinct()
    got = {(r.chrom, r.pos, r.track): r.n
           for r in count_point_overlaps(sites, df, width=width, long_width=long_width).collect()}
    expected = Counter()
    for c, p in set(points or [("chr1", 1)]):
        for t, ic, s, ln in intervals:
            e = s + ln
            if ic == c and e > s and s < p and e > p - 1:
                expected[(c, p, t)] += 1
    assert got == dict(expected)


@SETTINGS
@given(st.lists(interval, max_size=25), st.lists(interval, max_size=25),
       st.sampled_from([1, 16, 1024]), st.sampled_from([None, 5, 60, 1 << 20]))
def test_overlapping_pairs_equal_brute_force(spark, left, right, width, long_width):
    l = _intervals(spark, left).withColumn("i", F.monotonically_increasing_id())
    r = _intervals(spark, right).withColumn("j", F.monotonically_increasing_id())
    pairs = overlapping_pairs(l, r, width=width, long_width=long_width).collect()
    got = Counter((p.chrom, p.l_start, p.l_end, p.r_start, p.r_end) for p in pairs)
    expected = Counter()
    for _, c1, s1, n1 in left:
        for _, c2, s2, n2 in right:
            e1, e2 = s1 + n1, s2 + n2
            if c1 == c2 and e1 > s1 and e2 > s2 and s1 < e2 and s2 < e1:
                expected[(c1, s1, e1, s2, e2)] += 1
    assert got == expected


@SETTINGS
@given(st.lists(interval, max_size=40), st.sampled_from([1, 16, 100, 1 << 20]))
def test_merge_equals_coverage_runs(spark, intervals, chunk):
    merged = merge_intervals(_intervals(spark, intervals), ("track", "chrom"),
                             chunk=chunk).collect()
    got = sorted((m.track, m.chrom, m.start, m.end, m.n_merged) for m in merged)
    expected = []
    groups = {}
    for t, c, s, ln in intervals:
        if ln > 0:
            groups.setdefault((t, c), []).append((s, s + ln))
    for (t, c), spans in groups.items():
        spans.sort()
        cur_s, cur_e, n = spans[0][0], spans[0][1], 0
        for s, e in spans:
            if s > cur_e:
                expected.append((t, c, cur_s, cur_e, n))
                cur_s, cur_e, n = s, e, 0
            cur_e, n = max(cur_e, e), n + 1
        expected.append((t, c, cur_s, cur_e, n))
    assert got == sorted(expected)


@settings(SETTINGS, max_examples=6)
@given(st.lists(interval, max_size=30), st.sampled_from([1, 16, 100, 1 << 20]), st.booleans())
def test_coverage_segments_hold_each_base_once(spark, intervals, chunk, every_cut):
    segments = coverage_segments(_intervals(spark, intervals), chunk=chunk, every_cut=every_cut)
    depth = Counter((t, c, base) for t, c, s, ln in intervals for base in range(s, s + ln))
    rows = segments.collect()
    assert Counter({(r.track, r.chrom, base): r.depth for r in rows
                    for base in range(r.start, r.end)}) == depth
    assert sum(r.end - r.start for r in rows) == len(depth)
    edges = {(t, c, e) for t, c, s, ln in intervals if ln > 0 for e in (s, s + ln)}
    starts = {(r.track, r.chrom, r.start) for r in rows}
    assert starts == {(t, c, e) for t, c, e in depth if e % chunk == 0 or (t, c, e) in edges and (
        every_cut or depth[t, c, e] != depth[t, c, e - 1])}


def test_a_hot_spot_gives_one_joined_row_per_track(spark):
    """A thousand intervals over one site meet it once, in one segment with their number."""
    rows = _intervals(spark, [("A", "chr1", k, 2000 - k) for k in range(1000)])
    sites = spark.createDataFrame([("chr1", 1500)], "chrom string, pos bigint")
    segments = coverage_segments(rows)
    assert [tuple(r) for r in points_in_intervals(sites, segments).select("track", "depth").collect()] \
        == [tuple(r) for r in count_point_overlaps(sites, rows).select("track", "n").collect()] == [("A", 1000)]


def test_left_containment_keeps_every_point(spark):
    points = spark.createDataFrame([("chr1", 5), ("chr1", 50), ("chr2", 5)], "chrom string, pos bigint")
    elements = spark.createDataFrame([("chr1", 0, 10, "x"), ("chr1", 4, 5, "y")],
                                     "chrom string, start bigint, end bigint, tag string")
    rows = points_in_intervals(points, elements, how="left").collect()
    got = sorted((r.chrom, r.pos, r.tag) for r in rows)
    assert got == [("chr1", 5, "x"), ("chr1", 5, "y"), ("chr1", 50, None), ("chr2", 5, None)]


def test_reversed_and_broken_intervals_never_count(spark):
    df = spark.createDataFrame([("A", "chr1", 10, 5), ("A", "chr1", 3, None), ("A", "chr1", 4, 4)],
                               "track string, chrom string, start bigint, end bigint")
    sites = spark.createDataFrame([("chr1", 5), ("chr1", 8)], "chrom string, pos bigint")
    assert count_point_overlaps(sites, df).count() == 0


def test_very_long_interval_counts_once_per_site(spark):
    df = _intervals(spark, [("A", "chr1", 0, 50_000_000), ("A", "chr1", 99, 1),
                            ("B", "chr1", 2_000_000, 3_000_000)])
    sites = spark.createDataFrame([("chr1", 1), ("chr1", 100), ("chr1", 2_500_000),
                                   ("chr1", 50_000_001), ("chr2", 5)], "chrom string, pos bigint")
    got = sorted(tuple(r) for r in count_point_overlaps(sites, df).select(
        "chrom", "pos", "track", "n").collect())
    assert got == [("chr1", 1, "A", 1), ("chr1", 100, "A", 2), ("chr1", 2_500_000, "A", 1),
                   ("chr1", 2_500_000, "B", 1)]


@SETTINGS
@given(st.lists(interval, max_size=30), st.lists(point, min_size=1, max_size=30),
       st.sampled_from([1, 16, 1 << 20]))
def test_nearest_distances_equal_brute_force(spark, intervals, points, chunk):
    df = _intervals(spark, intervals)
    sites = spark.createDataFrame(sorted(set(points)), "chrom string, pos bigint")
    found = nearest_distances(sites, df, chunk=chunk)
    expected = {}
    for chrom, pos in set(points):
        gaps = [max(s + 1 - pos, pos - (s + ln), 0) for _, c, s, ln in intervals if c == chrom and ln > 0]
        if gaps:
            expected[chrom, pos] = min(gaps)
    assert {(r.chrom, r.pos): r.distance for r in found.collect()} == expected
    # Spark evaluates a frame that ends at the last row anew for every row of a chunk.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
