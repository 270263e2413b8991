"""Turn the files that annotation data is published in into the input tables.

``python -m locusforge.sources.importing sources.json /data/tables`` reads the paths from a
JSON object with the fields of ``SourceFiles``.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import CONSERVATION_TRACKS
from locusforge.session import build_session
from locusforge.sources.files import (
    read_block_catalogue_tsv,
    read_elements_bed,
    read_evidence_tsv,
    read_score_tsv,
    read_tracks,
    read_variant_list_tsv,
    track_files,
)
from locusforge.sources.sinks import write_parquet

MANIFEST = "block string, path string, written_at timestamp, complete boolean, n_bytes bigint"


@dataclass
class SourceFiles:
    """Paths of the source files; text files may be gzip-compressed (``.gz``)."""

    blocks: str  # block catalogue: tab-separated, with a header
    variant_lists: str  # folder with <block>/variant_list.tsv
    adult_tracks: str  # folder of BED files, one per cell type
    fetal_tracks: str  # the same for the fetal cell types
    conserved_regions: str  # BED files of the two conservation tracks
    conserved_elements: str
    elements: str  # regulatory elements, a six-column BED file
    evidence: str  # regulatory evidence: tab-separated, with a header
    identifiers: str  # folder of Parquet files that map RSID to ID
    scores: str  # pathogenicity scores: tab-separated, with a preamble
    frequencies: str  # allele frequencies: <this prefix><chromosome>.parquet


def _frequencies(spark: SparkSession, prefix: str, blocks: DataFrame) -> DataFrame:
    """The files of all catalogued chromosomes, each row with its file's chromosome."""
    chroms = sorted(r.chr for r in blocks.select("chr").distinct().collect())
    frames = [spark.read.parquet(f"{prefix}{c}.parquet").withColumn("chrom", F.lit(c))
              for c in chroms]
    table = frames[0]
    for frame in frames[1:]:
        table = table.unionByName(frame, allowMissingColumns=True)
    return table


def import_tables(spark: SparkSession, files: SourceFiles, out: str) -> None:
    """Write every input table as ``<out>/<name>.parquet``.

    The manifest of written blocks starts empty.  A gzip file is read by one task, so tracks
    and scores are dealt out again before they are written.  Frequencies get a folder for each
    chromosome, so a job for a few blocks reads only theirs.
    """
    blocks = read_block_catalogue_tsv(spark, files.blocks)
    paths = track_files(spark, files.adult_tracks, files.fetal_tracks, dict(zip(
        CONSERVATION_TRACKS, (files.conserved_regions, files.conserved_elements))))
    catalog = [(name, "conservation" if name in CONSERVATION_TRACKS
                else "fetal" if "Fetal" in name else "adult", path.rsplit("/", 1)[-1])
               for name, path in paths.items()]
    scores = read_score_tsv(spark, files.scores)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {
        "ld_blocks": blocks,
        "variant_lists": read_variant_list_tsv(spark, files.variant_lists),
        "track_catalog": spark.createDataFrame(
            catalog, "track string, directory string, file_name string"),
        "track_intervals": read_tracks(spark, paths).withColumn(
            "name", F.lit(None).cast("string")).repartition(partitions),
        "ccre_elements": read_elements_bed(spark, files.elements),
        "allele_freqs": _frequencies(spark, files.frequencies, blocks),
        "regulome_evidence": read_evidence_tsv(spark, files.evidence),
        "rsid_map": spark.read.parquet(files.identifiers).select("RSID", "ID"),
        "missense_scores": scores.toDF("chrom", "pos", "ref", "alt", "am_pathogenicity")
        .repartition(partitions),
        "block_outputs": spark.createDataFrame([], MANIFEST),
    }
    for name, table in tables.items():
        write_parquet(table, f"{out.rstrip('/')}/{name}.parquet",
                      partition_by=["chrom"] if name == "allele_freqs" else ())


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn source files into the input tables.")
    parser.add_argument("sources", help="JSON file with the paths of the source files")
    parser.add_argument("out", help="folder to write the tables into")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    with open(args.sources) as file:
        files = SourceFiles(**json.load(file))
    spark = build_session(master=args.master)
    import_tables(spark, files, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
