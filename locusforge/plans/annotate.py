"""The full annotation of every catalogued block and the reports built on it.

``annotate_variants`` gives each variant row of each catalogued block its track
counts, population frequencies, evidence flags, pathogenicity score and the
classes of the regulatory elements that contain it, with fixed defaults for
misses:

* frequencies come from the block chromosome's rows; a missing one is ``1e-7``;
* evidence flags are false and the score is 0 where nothing matches;
* an element counts only when it lies strictly inside the span of the block's
  listed variants (``start > min(pos) - 1`` and ``end < max(pos)``), so the
  first and last variants of a block are never flagged; ``edge_elements=True``
  drops this rule;
* a variant inside several elements with different labels gives one row per
  label set, and repeated lookup keys give one row per stored value.

Rows that are fully equal within a block, including the frequency table's extra
columns and unknown labels, are kept once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusforge.config import AF_DEFAULT, EVIDENCE_FLAGS, LABELS, POPULATIONS, SCORE_DEFAULT
from locusforge.operators.intervals import points_in_intervals, to_intervals
from locusforge.operators.reshape import distinct_by, pivot_labels, widen_counts
from locusforge.plans.common import Inputs
from locusforge.plans.lookups import distinct_evidence_flags, keyed_scores, score_lookup
from locusforge.plans.tracks import site_count_maps
from locusforge.session import work_path
from locusforge.sources.sinks import write_collated, write_parquet


def _frequency_lookup(inp: Inputs) -> tuple[DataFrame, list[str], list[str], list[str]]:
    """Frequency rows keyed by ``(variant_id, chrom)``.

    Returns the lookup, the output ``AF_*`` columns, the extra columns that take
    part in row deduplication but not in the output, and the columns filled with
    the default: those whose name contains ``AF_``, which also become floats.
    """
    freqs = inp.table("allele_freqs")
    values = [c for c in freqs.columns if c not in ("variant_id", "chrom")]
    filled = [c for c in values if "AF_" in c]
    output = [c for c in values if c.startswith("AF_")]
    extra = [c for c in values if c not in output]
    lookup = freqs.select(
        "variant_id", F.col("chrom").alias("_af_chrom"),
        *[F.col(f"`{c}`").cast("float").alias(c) if c in filled else F.col(f"`{c}`")
          for c in values])
    return lookup, output, extra, filled


def annotate_variants(spark: SparkSession, root: str, edge_elements: bool = False,
                      **options) -> DataFrame:
    """Annotated variant rows of every catalogued block (see the module notes).

    Columns: ``block``, the one-base interval ``chrom, start, end``, ``variant_id,
    ref, alt``, one count per catalogued track, the ``AF_*`` floats, the
    four evidence flags, ``am_pathogenicity`` and the eight label flags.
    ``options`` (row rules, defaults, already written tables) go to ``annotate_rows``.
    """
    inp = Inputs(spark, root)
    return annotate_rows(inp, inp.listed(), edge_elements, **options)


def annotate_rows(inp: Inputs, listed: DataFrame, edge_elements: bool = False, *,
                  collapse: bool = False, af_default: float | None = AF_DEFAULT,
                  score_default: float | None = SCORE_DEFAULT, count_type: str = "int",
                  site_counts: DataFrame | None = None, evidence: DataFrame | None = None,
                  scores: DataFrame | None = None,
                  chromosomes: Sequence[str] | None = None) -> DataFrame:
    """Annotate variant rows of whole blocks against the annotation resources of ``inp``.

    ``listed`` holds every row of each block it covers, with the block's ``chr``
    (as ``Inputs.listed`` gives them); block spans are computed from these rows.

    Options beside the default rules:

    * ``collapse=True`` gives one row per listed variant row of a block: flags and
      labels are merged with a logical or, frequencies and the score take their
      largest value (NaN counts as largest, as in Spark's ordering);
    * ``af_default`` and ``score_default`` fill misses; ``None`` leaves them null, so
      an unscored variant is told apart from one that scored 0;
    * ``count_type`` is the type of the count columns; ``tinyint`` takes less room but
      fails on a count above 127.

    Tables already written by an earlier step are used instead of being derived
    again: ``site_counts`` from ``site_count_maps`` (covering the listed sites),
    ``evidence`` from ``prepare_evidence`` and ``scores`` from
    ``prepare_pathogenicity``.  ``chromosomes`` names those of the listed blocks, where
    the caller knows them: frequencies of others are then not read.
    """
    # Fully equal output rows are kept once.  Rows, lookups and labels are each made distinct
    # with their defaults filled in, so their joins give no row twice, a key stored many times
    # multiplies nothing, and the wide result needs no pass of its own.
    freqs, af_out, af_extra, af_filled = _frequency_lookup(inp)
    if chromosomes is not None:
        freqs = freqs.filter(F.col("_af_chrom").isin(*chromosomes))
    fills = {f: F.coalesce(F.col(f), F.lit(False)) for f in EVIDENCE_FLAGS}
    if af_default is not None:
        fills.update({c: F.coalesce(F.col(f"`{c}`"), F.lit(af_default).cast("float"))
                      for c in af_filled})
    if score_default is not None:
        fills["am_pathogenicity"] = F.coalesce(
            "am_pathogenicity", F.lit(score_default).cast("double"))

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumns({c: fill for c, fill in fills.items() if c in df.columns})

    freqs = distinct_by(filled(freqs.filter(F.col("variant_id").isNotNull())), "variant_id")
    evidence = distinct_evidence_flags(inp, evidence).filter(F.col("variant_id").isNotNull())
    scores = filled(score_lookup(inp, scores).filter(F.col("variant_id").isNotNull())).distinct()
    af_values = af_extra + af_out

    # What depends on the site alone comes first, while the rows are narrow: most sites lie in no
    # interval, so it adds little to what the lookups then shuffle.
    maps = site_counts if site_counts is not None else site_count_maps(
        inp, listed.select("chrom", "pos").distinct())

    def located(part: DataFrame) -> DataFrame:
        rows = distinct_by(part.select("block", "chr", "chrom", "pos", "variant_id", "ref", "alt"),
                           "chrom", "pos")
        if not collapse:
            rows = rows.join(maps, ["chrom", "pos"], "left")
        return _with_labels(inp, rows, listed, edge_elements)

    # Lookups.  Rows with a null id match nothing and skip the joins.  The chromosomes are
    # compared as a range: the variant id is then the key of all three joins, and the rows are
    # shuffled once for them.
    keyed = located(listed.filter(F.col("variant_id").isNotNull()))
    looked = (keyed
              .join(freqs, (keyed.variant_id == freqs.variant_id)
                    & (keyed.chr >= freqs._af_chrom) & (keyed.chr <= freqs._af_chrom), "left")
              .drop(freqs.variant_id).drop("_af_chrom")
              .join(evidence, "variant_id", "left")
              .join(scores, "variant_id", "left"))
    nulls = located(listed.filter(F.col("variant_id").isNull())).select(
        "*", *[F.lit(None).cast(dict(freqs.dtypes)[c]).alias(c) for c in af_values],
        *[F.lit(None).cast("boolean").alias(f) for f in EVIDENCE_FLAGS],
        F.lit(None).cast("double").alias("am_pathogenicity"))
    counted = filled(looked.unionByName(nulls))
    if collapse:
        counted = counted.groupBy("block", "chrom", "pos", "variant_id", "ref", "alt").agg(
            *[F.max(F.col(f"`{c}`")).alias(c) for c in af_out],
            *[F.bool_or(f).alias(f) for f in EVIDENCE_FLAGS],
            F.max("am_pathogenicity").alias("am_pathogenicity"),
            *[F.bool_or(l).alias(l) for l in LABELS]).join(maps, ["chrom", "pos"], "left")
    return to_intervals(widen_counts(counted, "_counts", inp.track_names, dtype=count_type)).select(
        "block", "chrom", "start", "end", "variant_id", "ref", "alt",
        *[F.col(f"`{t}`") for t in inp.track_names],
        *[F.col(f"`{c}`") for c in af_out], *EVIDENCE_FLAGS, "am_pathogenicity", *LABELS)


def _with_labels(inp: Inputs, variants: DataFrame, rows: DataFrame, edge_elements: bool) -> DataFrame:
    """Add ``LABELS`` to variants with ``block, chr, chrom, pos``, all false outside elements.

    A variant inside elements with different labels, unknown ones included, gives a row for
    each set of labels.  Elements are matched once per distinct site, whatever the number of
    its alleles and blocks, and then held against the span of each block's variants, which
    ``rows`` tell.
    """
    elements = pivot_labels(inp.table("ccre_elements")).withColumnsRenamed(
        {"start": "_e_start", "end": "_e_end"}).withColumns(
        {l: F.coalesce(F.col(l), F.lit(False)) for l in LABELS})
    held = points_in_intervals(rows.select("chrom", "pos").distinct(), elements,
                               start="_e_start", end="_e_end")
    found = (held.groupBy("chrom", "pos", *LABELS, "other_labels")
             .agg(F.collect_list(F.struct("_e_start", "_e_end")).alias("spans"))
             .groupBy("chrom", "pos")
             .agg(F.collect_list(F.struct(*LABELS, "spans")).alias("_elements")))
    variants = variants.join(found, ["chrom", "pos"], "left")
    counts = F.col("chrom") == F.col("chr")
    if edge_elements:
        kept = F.when(counts, F.col("_elements"))
    else:
        # One short row per block.
        extents = rows.groupBy("block").agg((F.min("pos") - 1).alias("_min_start"),
                                            F.max("pos").alias("_max_end"))
        variants = variants.join(F.broadcast(extents), "block", "left")
        kept = F.when(counts, F.filter("_elements", lambda e: F.exists(e["spans"], lambda s: (
            s["_e_start"] > F.col("_min_start")) & (s["_e_end"] < F.col("_max_end")))))
    others = [F.col(f"`{c}`") for c in variants.columns
              if c not in ("_elements", "_min_start", "_max_end")]
    return variants.select(*others, F.explode_outer(kept).alias("_e")).select(
        *others, *[F.coalesce(F.col("_e")[l], F.lit(False)).alias(l) for l in LABELS])


def write_block_outputs(annotated: DataFrame, out: str, keep_others: bool = False) -> None:
    """Write one Parquet folder per block, rows sorted by start within it.

    Rows are range-partitioned on ``(block, start)``, so a large block is split
    over several tasks, each writing one sorted part; the parts in name order hold
    the block's rows in start order.  ``out`` is replaced; with ``keep_others``, only the
    blocks present in ``annotated`` are.

    Finding the ranges reads the rows before they are sorted, so they are written down first
    rather than annotated again for it.
    """
    spark, unsorted = annotated.sparkSession, work_path(annotated.sparkSession, "unsorted_blocks")
    write_parquet(annotated, unsorted)
    ordered = (spark.read.schema(annotated.schema).parquet(unsorted)
               .repartitionByRange("block", "start")
               .sortWithinPartitions("block", "start"))
    write_parquet(ordered, out, partition_by=["block"], keep_others=keep_others)


def collate_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The genome-wide annotated table: every block's rows, without the block column.

    A variant listed in two blocks appears twice.  Written as Parquet with
    100,000-row row groups and returned from the written table.
    """
    annotated = annotate_variants(spark, root).drop("block")
    path = out or work_path(spark, "all_variants_annotated_complete")
    write_collated(annotated, path)
    return spark.read.parquet(path)


def annotation_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per block, how annotation multiplies rows through repeated keys and elements."""
    n_in = Inputs(spark, root).listed().groupBy("block").agg(
        F.count(F.lit(1)).alias("n_input_rows"))
    named = F.when(F.col("variant_id").isNotNull(), F.col("_k"))
    n_out = (annotate_variants(spark, root).groupBy("block", "variant_id")
             .agg(F.count(F.lit(1)).alias("_k")).groupBy("block")
             .agg(F.sum("_k").alias("n_output_rows"),
                  F.count(F.when(named > 1, 1)).alias("n_split_variants"),
                  F.coalesce(F.max(named), F.lit(0)).alias("max_rows_per_variant")))
    return n_out.join(n_in, "block", "left").select(
        "block", F.coalesce("n_input_rows", F.lit(0)).alias("n_input_rows"), "n_output_rows",
        "n_split_variants", "max_rows_per_variant")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Listed variants with the labels of their elements; no lookup takes part."""
    inp = Inputs(spark, root)
    rows = inp.listed().select("block", "chr", "chrom", "pos", "variant_id").distinct()
    return _with_labels(inp, rows, rows, edge_elements=False)


def _variant_labels(annotated: DataFrame, keys=("variant_id",)) -> DataFrame:
    """Per key, whether any of its annotated rows carries each label."""
    return (annotated.filter(F.col("variant_id").isNotNull()).groupBy(*keys)
            .agg(*[F.max(F.col(l)).alias(l) for l in LABELS]))


def _label_rows(df: DataFrame, keys, exprs) -> DataFrame:
    """Turn one column group per label into one row per label."""
    return df.select(*keys, F.explode(F.array(*exprs)).alias("_r")).select(*keys, "_r.*")


def label_variant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per block with annotated rows and label, the distinct variants flagged with it."""
    annotated = _labelled(spark, root)
    per_block = (_variant_labels(annotated, ("block", "variant_id")).groupBy("block")
                 .agg(*[F.sum(F.col(l).cast("long")).alias(l) for l in LABELS]))
    blocks = annotated.select("block").distinct()
    dense = blocks.join(per_block, "block", "left")
    return _label_rows(dense, ["block"], [
        F.struct(F.lit(l).alias("label"), F.coalesce(F.col(l), F.lit(0)).alias("n_variants"))
        for l in LABELS])


def pathogenicity_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Average pathogenicity of scored variants per element label; unscored ones left out."""
    inp = Inputs(spark, root)
    labels = _variant_labels(_labelled(spark, root))
    best = (keyed_scores(inp.table("missense_scores"))
            .filter(F.col("variant_id").isNotNull() & F.col("am_pathogenicity").isNotNull())
            .groupBy("variant_id").agg(F.max("am_pathogenicity").alias("_score")))
    scored = labels.join(best, "variant_id", "inner")
    sums = scored.agg(*[c for l in LABELS for c in (
        F.count(F.when(F.col(l), 1)).alias(f"n_{l}"),
        F.avg(F.when(F.col(l), F.col("_score"))).alias(f"m_{l}"))])
    return _label_rows(sums, [], [
        F.struct(F.lit(l).alias("cCRE_label"), F.col(f"n_{l}").alias("n_variants"),
                 F.col(f"m_{l}").alias("mean_score")) for l in LABELS])


def _best_frequencies(inp: Inputs, block_ids: DataFrame) -> DataFrame:
    """Per ``(block, variant_id)``, the largest stored value per population.

    Values come from frequency rows of the block's chromosome; nulls and NaN are
    ignored, and a population with no value stays null.
    """
    cat = inp.catalogue().select("block", "chr")
    freqs = inp.table("allele_freqs").select(
        "variant_id", F.col("chrom").alias("chr"),
        *[F.when(~F.isnan(f"AF_{p}"), F.col(f"AF_{p}")).alias(p) for p in POPULATIONS])
    best = freqs.groupBy("variant_id", "chr").agg(*[F.max(p).alias(p) for p in POPULATIONS])
    return (block_ids.join(cat, "block", "inner")
            .join(best, ["variant_id", "chr"], "left").drop("chr"))


def frequency_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Average stored allele frequency per element label and population, defaults ignored."""
    inp = Inputs(spark, root)
    annotated = _labelled(spark, root)
    labels = _variant_labels(annotated)
    pairs = annotated.filter(F.col("variant_id").isNotNull()).select("block", "variant_id").distinct()
    values = (_best_frequencies(inp, pairs).groupBy("variant_id")
              .agg(*[F.max(p).alias(p) for p in POPULATIONS]))
    joined = labels.join(values, "variant_id", "left")
    sums = joined.agg(*[c for l in LABELS for p in POPULATIONS for c in (
        F.count(F.when(F.col(l), F.col(p))).alias(f"n_{l}_{p}"),
        F.avg(F.when(F.col(l), F.col(p))).alias(f"m_{l}_{p}"))])
    return _label_rows(sums, [], [
        F.struct(F.lit(l).alias("cCRE_label"), F.lit(p).alias("population"),
                 F.col(f"n_{l}_{p}").alias("n_variants"),
                 F.col(f"m_{l}_{p}").cast("double").alias("mean_af"))
        for l in LABELS for p in POPULATIONS])


def rare_variant_counts(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Per block with rows and population: rare variants and variants with no stored value."""
    inp = Inputs(spark, root)
    listed = inp.listed()
    pairs = listed.filter(F.col("variant_id").isNotNull()).select("block", "variant_id").distinct()
    values = _best_frequencies(inp, pairs)
    per_block = values.groupBy("block").agg(*[c for p in POPULATIONS for c in (
        F.count(F.when(F.col(p) < threshold, 1)).alias(f"r_{p}"),
        F.count(F.when(F.col(p).isNull(), 1)).alias(f"m_{p}"))])
    dense = listed.select("block").distinct().join(per_block, "block", "left")
    return _label_rows(dense, ["block"], [
        F.struct(F.lit(p).alias("population"),
                 F.coalesce(F.col(f"r_{p}"), F.lit(0)).alias("n_rare"),
                 F.coalesce(F.col(f"m_{p}"), F.lit(0)).alias("n_missing"))
        for p in POPULATIONS])


def evidence_flag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Genome-wide annotated rows and distinct variants per combination of evidence flags."""
    annotated = annotate_variants(spark, root)
    return annotated.groupBy(*EVIDENCE_FLAGS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("variant_id").alias("n_variants"))


def top_pathogenic_per_block(spark: SparkSession, root: str, k: int = 10,
                             salt_buckets: int = 64) -> DataFrame:
    """The ``k`` highest-scoring distinct variants of each catalogued block.

    Ties go to the smaller variant id.  Candidates are first cut to ``k`` per block
    and hash bucket of the id, then ranked per block, so no task ever sorts a whole
    large block: the top ``k`` of a block is always among its buckets' top ``k``.
    """
    inp = Inputs(spark, root)
    ids = (inp.listed().filter(F.col("variant_id").isNotNull())
           .select("block", "variant_id").distinct())
    best = (keyed_scores(inp.table("missense_scores"))
            .filter(F.col("variant_id").isNotNull() & F.col("am_pathogenicity").isNotNull())
            .groupBy("variant_id").agg(F.max("am_pathogenicity").alias("am_pathogenicity")))
    scored = ids.join(best, "variant_id", "inner").withColumn(
        "_salt", F.pmod(F.xxhash64("variant_id"), F.lit(salt_buckets)))
    order = [F.col("am_pathogenicity").desc(), F.col("variant_id").asc()]
    local = (scored.withColumn("_r", F.row_number().over(
        Window.partitionBy("block", "_salt").orderBy(*order))).filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("block").orderBy(*order)).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("block", "rank", "variant_id", "am_pathogenicity")
