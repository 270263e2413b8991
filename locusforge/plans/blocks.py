"""Block catalogue, variant list checks and the block output manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import BLOCK_BIN_WIDTH
from locusforge.functions.columns import variant_id
from locusforge.operators.intervals import points_in_intervals, to_intervals
from locusforge.plans.common import Inputs
from locusforge.session import work_path
from locusforge.sources.sinks import write_bed_gz, write_parquet

VARIANT_LIST_COLUMNS = ("block", "chrom", "pos", "variant_id", "ref", "alt", "filter")


def block_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued block with its identifier ``chr_start_end``."""
    return Inputs(spark, root).catalogue()


def empty_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued blocks whose variant list has no row; they yield no annotation."""
    inp = Inputs(spark, root)
    listed = inp.table("variant_lists").select("block").distinct()
    return inp.catalogue().join(listed, "block", "left_anti")


def block_extents(spark: SparkSession, root: str) -> DataFrame:
    """Chromosome and span of each catalogued block's listed variants.

    The span runs from the smallest ``pos - 1`` to the largest ``pos`` over all of
    the block's rows, misplaced ones included; the element filter of the
    annotation uses it.  Rows are aggregated per block before the catalogue join.
    """
    inp = Inputs(spark, root)
    spans = (inp.table("variant_lists").groupBy("block")
             .agg((F.min("pos") - 1).alias("min_start"), F.max("pos").alias("max_end"),
                  F.count(F.lit(1)).alias("n_rows")))
    cat = inp.catalogue().select("block", F.col("chr").alias("chrom"))
    return spans.join(cat, "block", "inner").select("block", "chrom", "min_start", "max_end", "n_rows")


def block_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued block: rows, distinct variants, sites, multi-allelic sites, misplaced rows.

    A row is misplaced when it lies on another chromosome than its block or outside
    the block's range ``(start, end]``.  Each count is an aggregation keyed by the
    block plus the counted value, so a block holding a large share of all rows is
    still spread over many tasks.
    """
    inp = Inputs(spark, root)
    cat = inp.catalogue()
    rows = inp.listed()
    misplaced = ((F.col("chrom") != F.col("chr")) | (F.col("pos") <= F.col("block_start"))
                 | (F.col("pos") > F.col("block_end")))
    totals = rows.groupBy("block").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(misplaced.cast("long")).alias("n_misplaced"))
    variants = (rows.filter(F.col("variant_id").isNotNull())
                .select("block", "variant_id").distinct().groupBy("block")
                .agg(F.count(F.lit(1)).alias("n_variants")))
    sites = (rows.groupBy("block", "pos").agg(F.count_distinct("alt").alias("_alts"))
             .groupBy("block")
             .agg(F.count(F.lit(1)).alias("n_sites"),
                  F.sum((F.col("_alts") >= 2).cast("long")).alias("n_multi_allelic")))
    out = (cat.select("block").join(totals, "block", "left").join(variants, "block", "left")
           .join(sites, "block", "left"))
    counts = ["n_rows", "n_variants", "n_sites", "n_multi_allelic", "n_misplaced"]
    return out.select("block", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in counts])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per block of the variant lists: rows, distinct rows and exact repeats.

    Rows compare on all seven columns with nulls equal, as grouping does.
    """
    rows = Inputs(spark, root).table("variant_lists")
    return (rows.groupBy(*VARIANT_LIST_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("block")
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct_rows")))


def approx_distinct_variants(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per block: exact rows and a HyperLogLog++ estimate of distinct variant ids.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps every
    block well within 5% while each task merges only fixed-size sketches.
    """
    rows = Inputs(spark, root).table("variant_lists")
    return rows.groupBy("block").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("variant_id", rsd).cast("double").alias("approx_variants"))


def multi_allelic_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites listed with two or more distinct alternative alleles, and their blocks."""
    rows = Inputs(spark, root).table("variant_lists")
    alleles = rows.groupBy("chrom", "pos").agg(
        F.array_sort(F.collect_set("alt")).alias("alts"),
        F.count_distinct("block").alias("n_blocks"))
    return (alleles.filter(F.size("alts") >= 2)
            .select("chrom", "pos", F.size("alts").cast("long").alias("n_alleles"), "alts", "n_blocks"))


def variants_in_several_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Variant ids listed under two or more blocks, which the genome-wide table repeats."""
    rows = Inputs(spark, root).table("variant_lists").filter(F.col("variant_id").isNotNull())
    blocks = rows.groupBy("variant_id").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    return (blocks.filter(F.size("blocks") >= 2)
            .select("variant_id", F.size("blocks").cast("long").alias("n_blocks"), "blocks"))


def variant_reasons(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Variant list rows with ``reasons``, the sorted names of the checks they fail.

    Checks: ``uncatalogued_block``; ``wrong_chromosome`` and ``outside_block``
    (skipped for uncatalogued blocks); ``bad_alleles`` (empty, or any character
    other than A, C, G, T); ``bad_id`` (null or not ``chrom_pos_ref_alt``).
    """
    cat = catalogue.select("block", "chr", F.col("start").alias("_bs"), F.col("end").alias("_be"),
                           F.lit(True).alias("_known"))
    joined = rows.join(cat, "block", "left")
    known = F.col("_known").isNotNull()
    alleles_ok = F.col("ref").rlike(r"\A[ACGT]+\z") & F.col("alt").rlike(r"\A[ACGT]+\z")
    checks = [
        ("bad_alleles", ~alleles_ok),
        ("bad_id", F.col("variant_id").isNull()
         | (F.col("variant_id") != variant_id("chrom", "pos", "ref", "alt"))),
        ("outside_block", known & ((F.col("pos") <= F.col("_bs")) | (F.col("pos") > F.col("_be")))),
        ("uncatalogued_block", ~known),
        ("wrong_chromosome", known & (F.col("chrom") != F.col("chr"))),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(True)), F.lit(name)) for name, test in checks]),
        lambda x: x.isNotNull())
    return joined.select(*VARIANT_LIST_COLUMNS, reasons.alias("reasons"))


def validate_variants(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine variant list rows that break a block, position, allele or id rule.

    The failing rows, each with the sorted names of its failed checks, are written
    as a Parquet quarantine table (under the shared checkpoint folder unless a path
    is given) and returned from it.  The variant lists themselves are not changed:
    the other jobs still read every row.
    """
    inp = Inputs(spark, root)
    failing = variant_reasons(inp.table("variant_lists"), inp.catalogue()).filter(
        F.size("reasons") > 0)
    path = quarantine or work_path(spark, "variant_quarantine")
    write_parquet(failing, path)
    return spark.read.parquet(path)


def place_variants(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Variant list rows with ``_home``, the block that holds their position, and ``reasons``.

    ``reasons`` says why a clean list leaves a row out: ``outside_blocks`` without such a block,
    ``bad_alleles`` when an allele holds other letters than A, C, G and T in either case.
    """
    homes = catalogue.select(F.col("block").alias("_home"), F.col("chr").alias("chrom"),
                             "start", "end")
    placed = points_in_intervals(rows.select(*VARIANT_LIST_COLUMNS), homes, how="left",
                                 width=BLOCK_BIN_WIDTH)
    spelled = [F.coalesce(F.col(c).rlike(r"\A[ACGTacgt]+\z"), F.lit(False)) for c in ("ref", "alt")]
    reasons = F.array_compact(F.array(
        F.when(~(spelled[0] & spelled[1]), "bad_alleles"),
        F.when(F.col("_home").isNull(), "outside_blocks")))
    return placed.select(*VARIANT_LIST_COLUMNS, "_home", reasons.alias("reasons"))


def left_out_rows(placed: DataFrame) -> DataFrame:
    """Rows that clean lists leave out, as stored, with their ``reasons``."""
    return placed.filter(F.size("reasons") > 0).select(*VARIANT_LIST_COLUMNS, "reasons")


def clean_rows(placed: DataFrame) -> DataFrame:
    """The other rows in their own blocks, with capital alleles and rebuilt identifiers."""
    alleles = [F.translate(c, "acgt", "ACGT") for c in ("ref", "alt")]
    return placed.filter(F.size("reasons") == 0).select(
        F.col("_home").alias("block"), "chrom", "pos",
        variant_id("chrom", "pos", *alleles).alias("variant_id"),
        alleles[0].alias("ref"), alleles[1].alias("alt"))


def rebuild_variant_lists(spark: SparkSession, root: str, out: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Clean variant lists: every listed variant once, in the block that holds its position.

    Lowercase alleles become uppercase and identifiers are rebuilt as ``chrom_pos_ref_alt``,
    so lookups match.  The lists are written as one folder per block, its parts ordered by
    position.  Rows that no block holds (``outside_blocks``) or whose alleles are not made of
    A, C, G and T (``bad_alleles``) go to a quarantine table as stored, with their
    ``reasons``.  ``validate_variants`` finds nothing wrong in the result.
    """
    inp = Inputs(spark, root)
    # Written once: the lists and the quarantine table both read it.
    table = work_path(spark, "placed_variants")
    write_parquet(place_variants(inp.table("variant_lists"), inp.catalogue()), table)
    placed = spark.read.parquet(table)
    write_parquet(left_out_rows(placed), quarantine or work_path(spark, "unplaced_variants"))
    lists = clean_rows(placed).distinct()
    path = out or work_path(spark, "variant_lists")
    write_parquet(lists.repartitionByRange("block", "pos").sortWithinPartitions(
        "block", "pos", "ref", "alt"), path, partition_by=["block"])
    return spark.read.schema(lists.schema).parquet(path).select(lists.columns)


def variant_intervals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each catalogued block's variant list as one-base intervals ``[pos - 1, pos)``.

    Writes one gzip-compressed BED file per block (``block=<id>/part-*.csv.gz``) and
    returns the intervals.
    """
    inp = Inputs(spark, root)
    rows = inp.listed().select("block", "chrom", "pos", "variant_id", "ref", "alt")
    # Written once: the BED files and the returned rows both read it.
    table = work_path(spark, "intervals")
    write_parquet(to_intervals(rows), table)
    intervals = spark.read.parquet(table)
    path = out or work_path(spark, "variant_intervals")
    write_bed_gz(intervals, path, ["chrom", "start", "end", "variant_id", "ref", "alt"],
                 partition_by=["block"])
    return intervals


def pending_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued blocks without a finished output, why, and their latest recorded write.

    A block is finished when the manifest holds a complete write for it.  The
    reason is ``incomplete`` when it has writes but none complete, else ``missing``.
    """
    inp = Inputs(spark, root)
    writes = inp.table("block_outputs").groupBy("block").agg(
        F.max("written_at").alias("last_written_at"),
        F.max(F.col("complete").cast("int")).alias("_done"))
    joined = inp.catalogue().select("block").join(writes, "block", "left")
    pending = joined.filter(F.coalesce(F.col("_done"), F.lit(0)) == 0)
    reason = F.when(F.col("_done").isNull(), "missing").otherwise("incomplete")
    return pending.select("block", reason.alias("reason"), "last_written_at")


def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Recorded outputs of uncatalogued blocks, or superseded by a later write of the block."""
    inp = Inputs(spark, root)
    outputs = inp.table("block_outputs")
    latest = outputs.groupBy("block").agg(F.max("written_at").alias("_latest"))
    known = inp.catalogue().select("block", F.lit(True).alias("_known"))
    joined = outputs.join(latest, "block", "left").join(known, "block", "left")
    reason = (F.when(F.col("_known").isNull(), "uncatalogued")
              .when(F.col("written_at") < F.col("_latest"), "superseded"))
    return (joined.select("block", "path", "written_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
