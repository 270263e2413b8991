"""Annotation of single variants, one row each, and sets of variants for burden tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import AF_DEFAULT, EVIDENCE_FLAGS, LABELS, POPULATIONS, SCORE_DEFAULT
from locusforge.functions.columns import variant_id
from locusforge.operators.intervals import count_point_overlaps, points_in_intervals
from locusforge.plans.common import Inputs
from locusforge.plans.lookups import keyed_evidence, keyed_scores
from locusforge.plans.tracks import countable_intervals


def _number(column: str) -> Column:
    """The column's value, or null where it is NaN."""
    return F.when(~F.isnan(column), F.col(column))


def variant_annotations(inp: Inputs, variants: DataFrame) -> DataFrame:
    """Annotate each of ``variants``, which hold ``chrom, pos, variant_id``, in one row.

    Adds ``tracks`` and ``labels``, the names of the tracks and known element classes at the
    site; the largest stored frequency of each population on the variant's chromosome, 1e-7
    without one; the evidence flags, true if any evidence says so; and the largest
    ``am_pathogenicity``, 0 without one.  Nulls and NaN are no values.

    Lookup tables are cut down to the given variants before anything is grouped, so a few
    new variants cost one scan of each table and little more.
    """
    sites, ids = (variants.select(*c).distinct() for c in (("chrom", "pos"), ("variant_id",)))

    def names(found: DataFrame, name: str, out: str) -> DataFrame:
        return found.groupBy("chrom", "pos").agg(F.array_sort(F.collect_set(name)).alias(out))

    tracks = names(count_point_overlaps(sites, countable_intervals(inp)), "track", "tracks")
    elements = inp.table("ccre_elements").filter(F.col("cCRE_label").isin(*LABELS)).select(
        "chrom", "start", "end", "cCRE_label").distinct()
    labels = names(points_in_intervals(sites, elements), "cCRE_label", "labels")
    populations = [f"AF_{p}" for p in POPULATIONS]
    frequencies = (inp.table("allele_freqs").join(ids, "variant_id", "left_semi")
                   .groupBy("variant_id", "chrom")
                   .agg(*[F.max(_number(c)).cast("float").alias(c) for c in populations]))
    mapped = inp.table("rsid_map").select("RSID", F.col("ID").alias("variant_id")).distinct() \
        .join(ids, "variant_id", "left_semi").withColumnRenamed("variant_id", "ID")
    evidence = (keyed_evidence(inp.table("regulome_evidence").select("rsid", *EVIDENCE_FLAGS), mapped)
                .groupBy(F.col("ID").alias("variant_id"))
                .agg(*[F.bool_or(f).alias(f) for f in EVIDENCE_FLAGS]))
    scores = (keyed_scores(inp.table("missense_scores")).join(ids, "variant_id", "left_semi")
              .groupBy("variant_id").agg(F.max(_number("am_pathogenicity")).alias("am_pathogenicity")))
    none = F.array().cast("array<string>")
    joined = (variants.join(tracks, ["chrom", "pos"], "left").join(labels, ["chrom", "pos"], "left")
              .join(frequencies, ["variant_id", "chrom"], "left").join(evidence, "variant_id", "left")
              .join(scores, "variant_id", "left"))
    return joined.select(
        *variants.columns, *[F.coalesce(c, none).alias(c) for c in ("tracks", "labels")],
        *[F.coalesce(c, F.lit(AF_DEFAULT).cast("float")).alias(c) for c in populations],
        *[F.coalesce(c, F.lit(False)).alias(c) for c in EVIDENCE_FLAGS],
        F.coalesce("am_pathogenicity", F.lit(SCORE_DEFAULT)).alias("am_pathogenicity"))


def protein_variant_sets(spark: SparkSession, root: str, rare: float = 0.01) -> DataFrame:
    """Per protein, its listed variants and those that are rare and likely pathogenic.

    Returns ``uniprot_id``; ``n_variants``, the distinct listed variants with a score for the
    protein; ``n_pathogenic``, those that some transcript calls likely pathogenic; and
    ``rare_pathogenic``, the ids of those whose largest population frequency is below
    ``rare``, in byte order.  A variant without any stored frequency is rare.
    """
    inp = Inputs(spark, root)
    listed = (inp.listed().filter(F.col("variant_id").isNotNull()).select("variant_id").distinct())
    harmful = F.coalesce(F.col("am_class") == "likely_pathogenic", F.lit(False))
    scored = (inp.table("missense_scores")
              .select(variant_id("chrom", "pos", "ref", "alt").alias("variant_id"), "uniprot_id",
                      harmful.alias("harmful"))
              .groupBy("variant_id", "uniprot_id").agg(F.bool_or("harmful").alias("harmful"))
              .join(listed, "variant_id", "left_semi"))
    common = (inp.table("allele_freqs")
              .filter(F.greatest(*[_number(f"AF_{p}") for p in POPULATIONS]) >= rare)
              .select("variant_id").distinct().withColumn("common", F.lit(True)))
    kept = F.when(F.col("harmful") & F.col("common").isNull(), F.col("variant_id"))
    return (scored.join(common, "variant_id", "left").groupBy("uniprot_id")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.count_if("harmful").alias("n_pathogenic"),
                 F.array_sort(F.collect_list(kept)).alias("rare_pathogenic")))
