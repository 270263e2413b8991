"""Interval tracks: catalogue, validation, overlap counts and track-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import BLOCK_BIN_WIDTH, CONSERVATION_TRACKS, LABELS
from locusforge.functions.columns import has_valid_span
from locusforge.operators.intervals import (
    count_point_overlaps,
    coverage_segments,
    covered_bases,
    merge_intervals,
    overlapping_pairs,
    points_in_intervals,
    to_intervals,
    valid_intervals,
)
from locusforge.operators.reshape import widen_counts
from locusforge.plans.common import Inputs
from locusforge.session import work_path
from locusforge.sources.sinks import write_bed_gz, write_parquet


def _names_array(names) -> Column:
    return F.array(*[F.lit(n) for n in names])


def dense_grid(spark: SparkSession, **axes) -> DataFrame:
    """Every combination of the given short literal lists, one column per axis."""
    grid = spark.range(1).select()
    for name, values in axes.items():
        grid = grid.select("*", F.explode(_names_array(values)).alias(name))
    return grid


def resolve_track_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each expected track's source directory, file path and output column position.

    Cell-type tracks whose name contains ``Fetal`` come from the fetal directory,
    other cell types from the adult one and the conservation tracks from their own;
    the stored directory is not trusted.
    """
    inp = Inputs(spark, root)
    order = _names_array(inp.track_names)
    track = F.col("track")
    directory = (F.when(track.isin(*CONSERVATION_TRACKS), "conservation")
                 .when(track.contains("Fetal"), "fetal").otherwise("adult"))
    return inp.table("track_catalog").select(
        "track",
        F.array_position(order, track).cast("int").alias("position"),
        directory.alias("directory_used"),
        F.concat(directory, F.lit("/"), F.col("file_name")).alias("path"))


def track_reasons(intervals: DataFrame, chromosomes: DataFrame) -> DataFrame:
    """Track intervals with ``reason``, the first failed check, or null when valid."""
    known = chromosomes.select(F.col("chr").alias("chrom"), F.lit(True).alias("_known"))
    joined = intervals.join(known, "chrom", "left")
    reason = (F.when(F.col("start").isNull() | F.col("end").isNull(), "null_coordinate")
              .when(F.col("end") <= F.col("start"), "empty_or_reversed")
              .when(F.col("_known").isNull(), "unknown_chromosome"))
    return joined.select("track", "chrom", "start", "end", "name", reason.alias("reason"))


def validate_tracks(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine track intervals that cannot be counted or lie on unknown chromosomes.

    Invalid rows, with their reason, are written as a Parquet quarantine table and
    returned from it; valid rows pass on unchanged (see ``countable_intervals``).
    """
    inp = Inputs(spark, root)
    checked = track_reasons(inp.table("track_intervals"), inp.chromosomes())
    invalid = checked.filter(F.col("reason").isNotNull()).select(
        "track", "chrom", "start", "end", "reason")
    path = quarantine or work_path(spark, "track_quarantine")
    write_parquet(invalid, path)
    return spark.read.parquet(path)


def countable_intervals(inp: Inputs) -> DataFrame:
    """Track intervals that enter overlap counts: both ends present and ``end > start``."""
    return valid_intervals(inp.table("track_intervals").select("track", "chrom", "start", "end"))


def catalogued_intervals(inp: Inputs) -> DataFrame:
    """Countable intervals of the catalogued tracks only."""
    return countable_intervals(inp).filter(F.col("track").isin(*inp.track_names))


def overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct variant site and track, the number of valid intervals holding it."""
    inp = Inputs(spark, root)
    return count_point_overlaps(inp.sites(), countable_intervals(inp)).select(
        "chrom", "pos", "track", "n")


def site_count_maps(inp: Inputs, sites: DataFrame) -> DataFrame:
    """Per site with any overlap, a ``map<track, count>`` over the catalogued tracks.

    One site holds at most one entry per catalogued track, so each map is small.
    """
    pairs = count_point_overlaps(sites, catalogued_intervals(inp))
    return pairs.groupBy("chrom", "pos").agg(
        F.map_from_entries(F.collect_list(F.struct("track", "n"))).alias("_counts"))


def with_track_counts(inp: Inputs, rows: DataFrame, dtype: str = "long",
                      maps: DataFrame | None = None) -> DataFrame:
    """Add one count column per catalogued track, in order, to rows with ``chrom, pos``.

    Counts are computed once per distinct site and joined back, so repeated rows
    and alleles at one position do not multiply the interval join.  ``maps`` is an
    already computed ``site_count_maps`` table covering the rows' sites.
    """
    if maps is None:
        maps = site_count_maps(inp, rows.select("chrom", "pos").distinct())
    return widen_counts(rows.join(maps, ["chrom", "pos"], "left"), "_counts",
                        inp.track_names, dtype=dtype)


def annotate_tracks(spark: SparkSession, root: str,
                    site_counts: DataFrame | None = None) -> DataFrame:
    """Track counts for every variant row of every catalogued block.

    One row per variant list row (repeats kept): ``block``, the one-base interval
    ``chrom, start, end``, ``variant_id, ref, alt`` and one count column per
    catalogued track (cell types in name order, then RoCC and UCE).  A variant no
    interval touches has zeros.  ``site_counts`` is an already computed
    ``site_count_maps`` table; without it the counts are computed here.
    """
    inp = Inputs(spark, root)
    rows = inp.listed().select("block", "chrom", "pos", "variant_id", "ref", "alt")
    counted = with_track_counts(inp, rows, maps=site_counts)
    return to_intervals(counted).select(
        "block", "chrom", "start", "end", "variant_id", "ref", "alt",
        *[F.col(f"`{t}`") for t in inp.track_names])


def export_bed(spark: SparkSession, root: str, out: str | None = None,
               site_counts: DataFrame | None = None) -> DataFrame:
    """The genome-wide track counts, sorted by chromosome as text and then start.

    So ``chr10`` precedes ``chr2``.  The global sort range-partitions the rows, so
    the gzip BED parts are written in parallel and read back in order.
    """
    # Written once: the BED and the returned rows both read it.
    counted = work_path(spark, "track_counts")
    write_parquet(annotate_tracks(spark, root, site_counts).drop("block"), counted)
    counts = spark.read.parquet(counted)
    ordered = counts.orderBy("chrom", "start", "end", "variant_id", "ref", "alt")
    path = out or work_path(spark, "all_variants_bed")
    write_bed_gz(ordered, path, counts.columns)
    return ordered


def merge_track_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each track's overlapping or touching valid intervals merged into maximal ones."""
    inp = Inputs(spark, root)
    return merge_intervals(countable_intervals(inp), ("track", "chrom")).select(
        "track", "chrom", "start", "end", "n_merged")


def track_segments(spark: SparkSession, root: str) -> DataFrame:
    """Longest stretches of the genome covered by the same tracks, and the sites in them.

    Returns ``chrom, start, end``, the ``tracks`` that cover every base of the segment, in name
    order, and ``n_sites``, the distinct variant sites in it.  All valid intervals count, also
    of tracks outside the catalogue.  Bases that no track covers belong to no segment.

    The ends of all tracks' merged intervals cut the genome into pieces.  The first base of a
    piece tells its tracks, and touching pieces with equal tracks are joined again.
    """
    inp = Inputs(spark, root)
    # Written once each: cuts and tracks read the merged intervals, sites and result the segments.
    path = work_path(spark, "merged_intervals")
    write_parquet(merge_intervals(countable_intervals(inp), ("track", "chrom")).select(
        "track", "chrom", "start", "end"), path)
    merged = spark.read.parquet(path)
    pieces = coverage_segments(merged, ("chrom",), every_cut=True).withColumn(
        "pos", F.col("start") + 1)
    tracks = (points_in_intervals(pieces.select("chrom", "pos"), merged)
              .groupBy("chrom", "pos").agg(F.array_sort(F.collect_set("track")).alias("tracks")))
    path = work_path(spark, "track_segments")
    write_parquet(merge_intervals(pieces.join(tracks, ["chrom", "pos"]), ("chrom", "tracks")).select(
        "chrom", "start", "end", "tracks"), path)
    segments = spark.read.parquet(path)
    sites = (points_in_intervals(inp.sites(), segments.select("chrom", "start", "end"))
             .groupBy("chrom", "start").agg(F.count(F.lit(1)).alias("n_sites")))
    return segments.join(sites, ["chrom", "start"], "left").select(
        "chrom", "start", "end", "tracks", F.coalesce("n_sites", F.lit(0)).alias("n_sites"))


def track_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued track: valid intervals, bases covered and variant rows overlapped."""
    inp = Inputs(spark, root)
    valid = countable_intervals(inp)
    n_intervals = valid.groupBy("track").agg(F.count(F.lit(1)).alias("n_intervals"))
    covered = covered_bases(merge_intervals(valid, ("track", "chrom")))
    multiplicity = inp.listed().groupBy("chrom", "pos").agg(F.count(F.lit(1)).alias("_m"))
    pairs = count_point_overlaps(multiplicity, valid)
    rows = (pairs.join(multiplicity, ["chrom", "pos"], "inner")
            .groupBy("track").agg(F.sum("_m").alias("n_variant_rows")))
    out = (inp.table("track_catalog").select("track")
           .join(n_intervals, "track", "left").join(covered, "track", "left")
           .join(rows, "track", "left"))
    return out.select("track", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("n_intervals", "covered_bases", "n_variant_rows")])


def track_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued track, its share of variant sites against its share of the genome.

    The genome is the union of the catalogued block ranges.  ``site_fraction`` is
    the share of distinct in-genome sites a valid interval of the track holds,
    ``base_fraction`` the share of genome bases inside the track's merged
    intervals, and ``enrichment`` their ratio (null when the track covers nothing).
    """
    inp = Inputs(spark, root)
    ranges = inp.catalogue().select(F.col("chr").alias("chrom"), "start", "end")
    genome = merge_intervals(ranges, ("chrom",)).select("chrom", "start", "end")
    inside_genome = points_in_intervals(inp.sites(), genome, width=BLOCK_BIN_WIDTH)
    path = work_path(spark, "genome_sites")  # read for the total and for the overlaps
    write_parquet(inside_genome.select("chrom", "pos").distinct(), path)
    sites = spark.read.parquet(path)
    # Two totals, each a single number, become literals of the final projection.
    genome_bases = genome.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    n_sites = sites.count()
    valid = countable_intervals(inp)
    hits = (count_point_overlaps(sites, valid).groupBy("track")
            .agg(F.count(F.lit(1)).alias("_hit_sites")))
    merged = merge_intervals(valid, ("track", "chrom")).select("track", "chrom", "start", "end")
    inside = (overlapping_pairs(merged, genome, width=BLOCK_BIN_WIDTH, lprefix="t_", rprefix="g_")
              .groupBy("t_track")
              .agg(F.sum(F.least("t_end", "g_end") - F.greatest("t_start", "g_start"))
                   .alias("_bases"))
              .withColumnRenamed("t_track", "track"))
    out = (inp.table("track_catalog").select("track")
           .join(hits, "track", "left").join(inside, "track", "left"))
    site_fraction = F.try_divide(F.coalesce("_hit_sites", F.lit(0)).cast("double"),
                                 F.lit(float(n_sites)))
    base_fraction = F.try_divide(F.coalesce("_bases", F.lit(0)).cast("double"),
                                 F.lit(float(genome_bases)))
    return out.select(
        "track", site_fraction.alias("site_fraction"), base_fraction.alias("base_fraction"),
        F.when(base_fraction > 0, F.try_divide(site_fraction, base_fraction)).alias("enrichment"))


def _pairs_of(sorted_names: Column) -> Column:
    """All ``(a, b)`` with ``a`` before ``b`` in a sorted array, as structs."""
    n = F.size(sorted_names)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(
            F.slice(sorted_names, i + 1, n - i),
            lambda b: F.struct(F.element_at(sorted_names, i).alias("track_a"), b.alias("track_b")))))


def track_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of tracks, the distinct variant sites both overlap.

    Sites are first grouped by the set of tracks that overlap them, and pairs are
    generated once per distinct set with its site count, so the pair expansion
    follows the number of track combinations rather than the number of sites.
    """
    inp = Inputs(spark, root)
    pairs = count_point_overlaps(inp.sites(), countable_intervals(inp))
    sets = (pairs.groupBy("chrom", "pos").agg(F.array_sort(F.collect_set("track")).alias("_set"))
            .filter(F.size("_set") >= 2)
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_sites")))
    return (sets.select(F.explode(_pairs_of(F.col("_set"))).alias("_p"), "_sites")
            .groupBy(F.col("_p.track_a").alias("track_a"), F.col("_p.track_b").alias("track_b"))
            .agg(F.sum("_sites").alias("n_sites")))


def track_hits_per_block(spark: SparkSession, root: str) -> DataFrame:
    """Per block with rows and catalogued track: rows overlapped and overlaps summed."""
    inp = Inputs(spark, root)
    listed = inp.listed()
    multiplicity = listed.groupBy("block", "chrom", "pos").agg(F.count(F.lit(1)).alias("_m"))
    site_pairs = count_point_overlaps(multiplicity.select("chrom", "pos").distinct(),
                                      catalogued_intervals(inp))
    hits = (multiplicity.join(site_pairs, ["chrom", "pos"], "inner")
            .groupBy("block", "track")
            .agg(F.sum("_m").alias("n_rows"), F.sum(F.col("_m") * F.col("n")).alias("n_overlaps")))
    grid = (listed.select("block").distinct()
            .select("block", F.explode(_names_array(inp.track_names)).alias("track")))
    return grid.join(hits, ["block", "track"], "left").select(
        "block", "track", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                            for c in ("n_rows", "n_overlaps")])


def element_track_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per element label and catalogued track, distinct element intervals sharing a base.

    An element shares a base with some valid interval of a track exactly when it
    overlaps the track's merged intervals, which are fewer and disjoint.
    """
    inp = Inputs(spark, root)
    elements = (inp.table("ccre_elements")
                .filter(F.col("cCRE_label").isin(*LABELS) & has_valid_span())
                .select("chrom", "start", "end", F.col("cCRE_label").alias("label"))
                .distinct())
    merged = merge_intervals(catalogued_intervals(inp), ("track", "chrom")).select(
        "track", "chrom", "start", "end")
    found = (overlapping_pairs(elements, merged, lprefix="e_", rprefix="t_")
             .select("e_label", "t_track", "chrom", "e_start", "e_end").distinct()
             .groupBy(F.col("e_label").alias("cCRE_label"), F.col("t_track").alias("track"))
             .agg(F.count(F.lit(1)).alias("n_elements")))
    grid = dense_grid(spark, cCRE_label=LABELS, track=inp.track_names)
    return grid.join(found, ["cCRE_label", "track"], "left").select(
        "cCRE_label", "track", F.coalesce("n_elements", F.lit(0)).cast("long").alias("n_elements"))
