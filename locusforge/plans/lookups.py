"""Lookup tables keyed by variant id: frequencies, regulatory evidence, pathogenicity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import AF_DEFAULT, EVIDENCE_FLAGS, POPULATIONS, SCORE_DEFAULT
from locusforge.functions.columns import variant_id
from locusforge.operators.intervals import points_in_intervals
from locusforge.operators.lookups import left_lookup
from locusforge.operators.reshape import distinct_by
from locusforge.plans.common import Inputs
from locusforge.session import work_path
from locusforge.sources.files import read_evidence_tsv
from locusforge.sources.sinks import write_parquet

ROW_COLUMNS = ("block", "chrom", "pos", "variant_id", "ref", "alt")


def frequency_columns(freqs: DataFrame) -> list[str]:
    """Population frequency columns: names starting with ``AF_``, in table order."""
    return [c for c in freqs.columns if c.startswith("AF_")]


def frequency_table(inp: Inputs) -> DataFrame:
    """Frequency rows of catalogued chromosomes with ``AF_*`` columns as floats.

    ``chrom`` names the per-chromosome file a row belongs to; only the files of
    catalogued chromosomes are read, through a semi-join with their short list.
    """
    freqs = inp.table("allele_freqs")
    kept = freqs.join(inp.chromosomes().withColumnRenamed("chr", "chrom"), "chrom", "left_semi")
    return kept.select("variant_id", "chrom",
                       *[F.col(c).cast("float").alias(c) for c in frequency_columns(freqs)])


def scan_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Allele frequency rows of the catalogued chromosomes, population columns as floats.

    Columns not starting with ``AF_`` (such as the overall ``AF``) are dropped;
    nulls and NaN are kept as stored.
    """
    return frequency_table(Inputs(spark, root))


def convert_evidence_file(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Store a tab-separated evidence file, read by its header names, as Parquet."""
    write_parquet(read_evidence_tsv(spark, source), out)
    return spark.read.parquet(out)


def convert_evidence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the regulatory evidence table as Parquet, every row and column kept.

    The table is read by its column names and written unchanged: repeated rows stay
    repeated and null flags stay null.  The written table feeds ``prepare_evidence``.
    """
    path = out or work_path(spark, "regulomedb")
    write_parquet(Inputs(spark, root).table("regulome_evidence"), path)
    return spark.read.parquet(path)


def keyed_evidence(evidence: DataFrame, id_map: DataFrame) -> DataFrame:
    """Evidence rows paired with every identifier-map row of their rsid.

    ``rsid`` is renamed ``RSID``.  Evidence with a null or unmapped rsid drops out;
    an rsid with several map rows copies its evidence to each.  Flags are not
    imputed here.
    """
    ev = evidence.withColumnRenamed("rsid", "RSID")
    return ev.join(id_map.select("RSID", "ID"), "RSID", "inner").select(
        *[c for c in ev.columns], "ID")


def prepare_evidence(spark: SparkSession, root: str, evidence: str | None = None,
                     out: str | None = None, write=write_parquet) -> DataFrame:
    """Attach variant identifiers to the evidence through the rsid map; write as Parquet.

    ``evidence`` is the Parquet table ``convert_evidence`` wrote; by default the
    evidence input table is read directly, which holds the same rows.  ``write(table, path)``
    stores the result.
    """
    inp = Inputs(spark, root)
    ev = spark.read.parquet(evidence) if evidence else inp.table("regulome_evidence")
    path = out or work_path(spark, "regulomedb_with_id")
    write(keyed_evidence(ev, inp.table("rsid_map")), path)
    return spark.read.parquet(path)


def keyed_scores(scores: DataFrame) -> DataFrame:
    """The five score columns plus ``variant_id = chrom_pos_ref_alt`` (null if a part is)."""
    return scores.select("chrom", "pos", "ref", "alt", "am_pathogenicity",
                         variant_id("chrom", "pos", "ref", "alt").alias("variant_id"))


def prepare_pathogenicity(spark: SparkSession, root: str, out: str | None = None,
                          write=write_parquet) -> DataFrame:
    """Build the keyed pathogenicity table, one row per input row; ``write(table, path)`` stores it."""
    path = out or work_path(spark, "pathogenicity")
    write(keyed_scores(Inputs(spark, root).table("missense_scores")), path)
    return spark.read.parquet(path)


def evidence_lookup(inp: Inputs, keyed: DataFrame | None = None) -> DataFrame:
    """``variant_id`` plus the four evidence flags, from the keyed evidence.

    ``keyed`` is a table ``prepare_evidence`` wrote; without it the keyed evidence
    is derived from the input tables.
    """
    ev = keyed if keyed is not None else keyed_evidence(
        inp.table("regulome_evidence"), inp.table("rsid_map"))
    return ev.select(F.col("ID").alias("variant_id"), *EVIDENCE_FLAGS)


def distinct_evidence_flags(inp: Inputs, keyed: DataFrame | None = None) -> DataFrame:
    """Distinct ``variant_id`` and flag combinations, for jobs that keep distinct rows.

    A missing flag is false.
    Copies in the evidence are removed before the rsid join, so a row of the map gives at most
    one row per combination of flags there; copies in the map go with those of the result.
    ``keyed`` is a table ``prepare_evidence`` wrote.
    """
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in EVIDENCE_FLAGS]
    if keyed is not None:
        return keyed.select(F.col("ID").alias("variant_id"), *flags).distinct()
    ev = inp.table("regulome_evidence").select(F.col("rsid").alias("RSID"), *flags).distinct()
    ids = inp.table("rsid_map").select("RSID", "ID")
    return distinct_by(ev.join(ids, "RSID", "inner").select(
        F.col("ID").alias("variant_id"), *EVIDENCE_FLAGS), "variant_id")


def score_lookup(inp: Inputs, keyed: DataFrame | None = None) -> DataFrame:
    """``variant_id`` plus ``am_pathogenicity``, from the keyed scores.

    ``keyed`` is a table ``prepare_pathogenicity`` wrote; without it the keys are
    built from the input table.
    """
    scores = keyed if keyed is not None else keyed_scores(inp.table("missense_scores"))
    return scores.select("variant_id", "am_pathogenicity")


def frequency_defaults(columns) -> dict:
    return {c: F.lit(AF_DEFAULT).cast("float") for c in columns}


def attach_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Every listed variant row with its population frequencies, 1e-7 where missing.

    Frequencies come from the file of the block's chromosome.  A variant with
    several frequency rows gives several rows; a stored 0 stays 0 and NaN stays NaN.
    """
    inp = Inputs(spark, root)
    freqs = frequency_table(inp)
    cols = frequency_columns(freqs)
    rows = inp.listed().select(*ROW_COLUMNS, "chr")
    out = left_lookup(rows, freqs, [("variant_id", "variant_id"), ("chr", "chrom")],
                      frequency_defaults(cols))
    return out.select(*ROW_COLUMNS, *cols)


def attach_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Every listed variant row with the four evidence flags, false where missing."""
    inp = Inputs(spark, root)
    rows = inp.listed().select(*ROW_COLUMNS)
    out = left_lookup(rows, evidence_lookup(inp), [("variant_id", "variant_id")],
                      {f: F.lit(False) for f in EVIDENCE_FLAGS})
    return out.select(*ROW_COLUMNS, *EVIDENCE_FLAGS)


def attach_pathogenicity(spark: SparkSession, root: str) -> DataFrame:
    """Every listed variant row with its pathogenicity scores, 0 where missing.

    A variant scored on several transcripts gives one row per score.
    """
    inp = Inputs(spark, root)
    rows = inp.listed().select(*ROW_COLUMNS)
    out = left_lookup(rows, score_lookup(inp), [("variant_id", "variant_id")],
                      {"am_pathogenicity": F.lit(SCORE_DEFAULT)})
    return out.select(*ROW_COLUMNS, "am_pathogenicity")


def frequency_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Variant ids whose frequency rows hold different values (null = null, NaN = NaN)."""
    freqs = Inputs(spark, root).table("allele_freqs")
    values = ["AF", *[f"AF_{p}" for p in POPULATIONS]]
    return (freqs.groupBy("variant_id", *values).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("variant_id")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_distinct") >= 2))


def evidence_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rsids whose evidence rows hold two or more combinations of the four flags."""
    ev = Inputs(spark, root).table("regulome_evidence").filter(F.col("rsid").isNotNull())
    return (ev.groupBy("rsid", *EVIDENCE_FLAGS).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("rsid")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_combinations"))
            .filter(F.col("n_combinations") >= 2))


def score_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Variant ids of the keyed scores with two or more distinct non-null scores."""
    scores = keyed_scores(Inputs(spark, root).table("missense_scores")).filter(
        F.col("variant_id").isNotNull())
    return (scores.groupBy("variant_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("am_pathogenicity").alias("_n"),
                 F.min("am_pathogenicity").alias("min_score"),
                 F.max("am_pathogenicity").alias("max_score"))
            .filter(F.col("_n") >= 2)
            .select("variant_id", "n_rows", "min_score", "max_score"))


def unmapped_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Evidence rows no identifier reaches: null rsid, or an rsid absent from the map."""
    inp = Inputs(spark, root)
    ev = inp.table("regulome_evidence")
    mapped = inp.table("rsid_map").select(F.col("RSID").alias("rsid")).distinct()
    return (ev.filter(F.col("rsid").isNotNull()).join(mapped, "rsid", "left_anti")
            .select(*ev.columns)
            .unionByName(ev.filter(F.col("rsid").isNull())))


def identifier_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rsids mapping to several variant ids, and how many of those ids are listed."""
    inp = Inputs(spark, root)
    pairs = inp.table("rsid_map").filter(F.col("ID").isNotNull()).select("RSID", "ID").distinct()
    multi = (pairs.groupBy("RSID").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2).select("RSID"))
    listed = (inp.table("variant_lists").filter(F.col("variant_id").isNotNull())
              .select(F.col("variant_id").alias("ID"), F.lit(1).alias("_listed")).distinct())
    return (pairs.join(multi, "RSID", "left_semi").join(listed, "ID", "left")
            .groupBy("RSID")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.count("_listed").alias("n_listed")))


def lookup_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct listed variant ids each annotation source actually covers.

    Defaults make a miss look like a stored value, so this measures real coverage:
    an id counts as matched when the source holds it, whatever the stored values.
    """
    inp = Inputs(spark, root)
    rows = inp.listed().filter(F.col("variant_id").isNotNull())
    ids = rows.select("variant_id").distinct()

    def keys(df: DataFrame, flag: str) -> DataFrame:
        return df.filter(F.col("variant_id").isNotNull()).select(
            "variant_id", F.lit(1).alias(flag)).distinct()

    freq = keys(inp.table("allele_freqs").select("variant_id"), "_f")
    # Only which ids have evidence matters, so copies on either side never multiply.
    evidence = keys(inp.table("rsid_map").select("RSID", F.col("ID").alias("variant_id")).join(
        inp.table("regulome_evidence").select(F.col("rsid").alias("RSID")), "RSID", "left_semi"),
        "_e")
    score = keys(score_lookup(inp).select("variant_id"), "_s")
    elements = inp.table("ccre_elements").select("chrom", "start", "end")
    contained_sites = points_in_intervals(rows.select("chrom", "pos").distinct(), elements,
                                          ).select("chrom", "pos").distinct()
    element_ids = keys(rows.join(contained_sites, ["chrom", "pos"], "left_semi")
                       .select("variant_id"), "_c")
    flags = (ids.join(freq, "variant_id", "left").join(evidence, "variant_id", "left")
             .join(score, "variant_id", "left").join(element_ids, "variant_id", "left"))
    totals = flags.agg(F.count(F.lit(1)).alias("n"), F.count("_f").alias("f"),
                       F.count("_e").alias("e"), F.count("_s").alias("s"),
                       F.count("_c").alias("c"))
    long = totals.select("n", F.explode(F.array(
        *[F.struct(F.lit(name).alias("source"), F.col(c).alias("n_matched"))
          for name, c in (("frequencies", "f"), ("evidence", "e"),
                          ("pathogenicity", "s"), ("elements", "c"))])).alias("_r"))
    return long.select(
        F.col("_r.source").alias("source"), F.col("n").alias("n_variants"),
        F.col("_r.n_matched").alias("n_matched"),
        F.try_divide(F.col("_r.n_matched").cast("double"), F.col("n").cast("double"))
        .alias("match_rate"))


def approx_frequency_quantiles(spark: SparkSession, root: str,
                               quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of stored frequencies per population.

    Each task keeps a bounded quantile sketch per population (rank error about
    ``1 / accuracy``); nulls and NaN are left out.
    """
    freqs = Inputs(spark, root).table("allele_freqs")
    qs = list(quantiles)
    aggs = [F.percentile_approx(F.when(~F.isnan(f"AF_{p}"), F.col(f"AF_{p}")), qs, accuracy)
            .alias(p) for p in POPULATIONS]
    sketch = freqs.agg(*aggs)
    rows = [F.struct(F.lit(p).alias("population"), F.lit(q).alias("q"),
                     F.col(p)[i].cast("double").alias("value"))
            for p in POPULATIONS for i, q in enumerate(qs)]
    return sketch.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
