"""Audit of the expected input sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.plans.common import Inputs

# Input tables every run expects, besides the track files.
EXPECTED_TABLES = ("ld_blocks", "variant_lists", "ccre_elements", "allele_freqs",
                   "regulome_evidence", "rsid_map", "missense_scores")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """Row count and status of each expected source: ``ok``, ``empty`` or ``unlisted``.

    Each catalogued track is a source of kind ``track`` counted by its interval
    rows, invalid ones included; each expected table is a source of kind ``table``.
    A track with intervals but no catalogue row is reported as ``unlisted``.  All
    counts come from one aggregation over a union of the narrow scans.
    """
    inp = Inputs(spark, root)
    track_rows = inp.table("track_intervals").select(F.lit("track").alias("kind"),
                                                     F.col("track").alias("source"))
    counted = track_rows
    for name in EXPECTED_TABLES:
        counted = counted.unionByName(
            inp.table(name).select(F.lit("table").alias("kind"), F.lit(name).alias("source")))
    counts = counted.groupBy("kind", "source").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = (inp.table("track_catalog").select(F.lit("track").alias("kind"),
                                                  F.col("track").alias("source"))
                .unionByName(spark.range(1).select(
                    F.lit("table").alias("kind"),
                    F.explode(F.array(*[F.lit(t) for t in EXPECTED_TABLES])).alias("source"))))
    listed = expected.join(counts, ["kind", "source"], "left").select(
        "source", "kind", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    listed = listed.withColumn(
        "status", F.when(F.col("n_rows") == 0, "empty").otherwise("ok"))
    unlisted = (counts.filter(F.col("kind") == "track").join(expected, ["kind", "source"], "left_anti")
                .select("source", "kind", "n_rows", F.lit("unlisted").alias("status")))
    return listed.unionByName(unlisted)
