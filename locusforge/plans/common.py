"""Inputs and derived frames shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import CONSERVATION_TRACKS
from locusforge.functions.columns import block_id
from locusforge.sources.tables import read_table


def track_column_order(names) -> list[str]:
    """Track columns: cell types in byte order of name, then the conservation tracks."""
    names = list(names)
    cell_types = sorted(n for n in names if n not in CONSERVATION_TRACKS)
    return cell_types + [n for n in CONSERVATION_TRACKS if n in names]


class Inputs:
    """Lazy access to the input tables of one run and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def catalogue(self) -> DataFrame:
        """Block catalogue with its identifiers: ``block, chr, start, end``."""
        blocks = self.table("ld_blocks")
        return blocks.select(block_id("chr", "start", "end").alias("block"), "chr", "start", "end")

    def listed(self) -> DataFrame:
        """Variant list rows of catalogued blocks, with the block's ``chr`` and range.

        Adds ``chr, block_start, block_end``; repeated rows are kept.
        """
        cat = self.catalogue().select(
            "block", "chr", F.col("start").alias("block_start"), F.col("end").alias("block_end"))
        return self.table("variant_lists").join(cat, "block", "inner")

    def sites(self) -> DataFrame:
        """Distinct ``(chrom, pos)`` of every variant list row."""
        return self.table("variant_lists").select("chrom", "pos").distinct()

    @cached_property
    def track_names(self) -> list[str]:
        """Catalogued tracks in output column order.

        The catalogue names the output columns, so it is read to the driver once; it
        is one short row per track file.
        """
        names = [r.track for r in self.table("track_catalog").select("track").collect()]
        return track_column_order(names)

    def chromosomes(self) -> DataFrame:
        """Distinct catalogued chromosome names."""
        return self.table("ld_blocks").select("chr").distinct()
