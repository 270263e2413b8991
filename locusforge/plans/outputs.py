"""Write every output of an annotation run from one Spark application."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from locusforge.plans.blocks import variant_intervals
from locusforge.plans.common import Inputs
from locusforge.plans.lookups import convert_evidence, prepare_evidence, prepare_pathogenicity
from locusforge.plans.records import RunLog, read_outputs, record_block_outputs
from locusforge.plans.tracks import annotate_tracks, export_bed, site_count_maps
from locusforge.sources.sinks import write_annotated_bed, write_bucketed, write_collated, write_parquet
from locusforge.sources.tables import read_bucketed


def write_all_outputs(spark: SparkSession, root: str, out: str, edge_elements: bool = False,
                      edition: str = "", **options) -> dict[str, str]:
    """Build every output for every catalogued block under ``out``; return their paths.

    ``edge_elements`` and ``options`` (``collapse``, ``af_default``, ``score_default``,
    ``count_type``) shape the block annotation as in ``annotate_rows``.

    Each finished output is logged with the tables and options it was made from.  A run that
    was stopped goes on where it left off when it is started again, and a finished one has
    nothing left to do.  After the input tables have changed, name a new ``edition`` to build
    everything anew; earlier outputs stay.

    Work shared by several outputs is written once and read back:

    * the per-site track counts, the costly interval join, feed the track-count
      BEDs, the block annotation and the genome-wide BED;
    * the keyed evidence and score tables, bucketed by variant id, feed the block annotation
      without being shuffled again;
    * the written block annotation is collated into the genome-wide table.

    Each written table also ends the lineage of what follows, so a lost executor
    costs a re-read of that table rather than a re-run of the steps before it.
    """
    log = RunLog(spark, out, tables=root, edition=edition, edge_elements=edge_elements, **options)
    inp = Inputs(spark, root)
    log.table("variant_intervals", lambda path: variant_intervals(spark, root, out=path))
    site_counts = spark.read.parquet(log.table("site_counts", lambda path: write_parquet(
        site_count_maps(inp, inp.listed().select("chrom", "pos").distinct()), path)))
    log.table("track_counts", lambda path: write_annotated_bed(
        annotate_tracks(spark, root, site_counts), path, inp.track_names))

    evidence = log.table("regulomedb", lambda path: convert_evidence(spark, root, out=path))
    keyed = log.table("regulomedb_with_id", lambda path: prepare_evidence(
        spark, root, evidence=evidence, out=path, write=partial(write_bucketed, key="ID")))
    scores = log.table("pathogenicity", lambda path: prepare_pathogenicity(
        spark, root, out=path, write=partial(write_bucketed, key="variant_id")))

    blocks = log.folder("blocks")
    record_block_outputs(spark, root, blocks, edge_elements=edge_elements, site_counts=site_counts,
                         evidence=read_bucketed(spark, keyed, "ID"),
                         scores=read_bucketed(spark, scores, "variant_id"), **options)
    log.table("all_variants_annotated_complete", lambda path: write_collated(
        read_outputs(spark, blocks).drop("block"), path))
    log.table("all_variants_bed", lambda path: export_bed(spark, root, out=path, site_counts=site_counts))
    return {**log.finished, "blocks": blocks}
