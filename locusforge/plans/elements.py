"""Candidate regulatory elements: containment and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import LABELS
from locusforge.operators.intervals import (nearest_distances, points_in_intervals,
                                            valid_intervals)
from locusforge.plans.common import Inputs
from locusforge.session import work_path
from locusforge.sources.sinks import write_parquet


def element_containment(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct variant site, every element line that contains it.

    A repeated element line gives a repeated row; no block extent applies.
    """
    inp = Inputs(spark, root)
    elements = inp.table("ccre_elements").select("chrom", "start", "end", "accession1",
                                                 "cCRE_label")
    return points_in_intervals(inp.sites(), elements).select(
        "chrom", "pos", "start", "end", "accession1", "cCRE_label")


def element_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Element intervals listed under two or more known labels.

    Such an interval splits each variant it contains into several annotated rows.
    """
    elements = Inputs(spark, root).table("ccre_elements")
    known = F.when(F.col("cCRE_label").isin(*LABELS), F.col("cCRE_label"))
    return (elements.groupBy("chrom", "start", "end")
            .agg(F.array_sort(F.collect_set(known)).alias("labels"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.size("labels") >= 2))


def unknown_labels(spark: SparkSession, root: str) -> DataFrame:
    """Element rows whose label is none of the known eight and never reaches the output."""
    elements = Inputs(spark, root).table("ccre_elements").filter(
        ~F.col("cCRE_label").isin(*LABELS))
    return (elements.groupBy("cCRE_label", "chrom", "start", "end")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("cCRE_label")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_intervals")))


def nearest_elements(spark: SparkSession, root: str) -> DataFrame:
    """The regulatory elements nearest to every distinct variant site, and their distance.

    Most variants lie in no element.  The distance is 0 inside an element and 1 right beside
    it; all elements at the smallest distance are returned, on either side, repeated lines
    once.  Sites on a chromosome without elements give no row.
    """
    inp = Inputs(spark, root)
    elements = valid_intervals(
        inp.table("ccre_elements").select("chrom", "start", "end", "cCRE_label")).distinct()
    # Written once: the sites inside elements and those outside take different joins.
    path = work_path(spark, "element_distances")
    write_parquet(nearest_distances(inp.sites(), elements), path)
    sites = spark.read.schema("chrom string, pos bigint, distance bigint").parquet(path)

    inside = points_in_intervals(sites.filter("distance = 0"), elements)
    # Outside, the nearest element ends ``distance`` before the site or begins that far after.
    ends = elements.select("*", F.explode(F.expr(
        "array(struct('before' as side, end as at), struct('after' as side, start + 1 as at))"))
        .alias("_edge"))
    reached = sites.filter("distance > 0").select("*", F.explode(F.expr(
        "array(struct('before' as side, pos - distance as at),"
        " struct('after' as side, pos + distance as at))")).alias("_edge"))
    outside = reached.join(ends, ["chrom", "_edge"])
    columns = ["chrom", "pos", "start", "end", "cCRE_label", "distance"]
    return inside.select(columns).union(outside.select(columns))
