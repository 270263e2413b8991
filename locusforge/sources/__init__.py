"""Readers for the annotation inputs: named Parquet tables and the text formats."""

from locusforge.sources.tables import TABLE_NAMES, read_table
from locusforge.sources.files import (
    read_annotated_bed,
    read_bed,
    read_block_catalogue_tsv,
    read_elements_bed,
    read_evidence_tsv,
    read_score_tsv,
    read_tracks,
    read_variant_list_tsv,
    track_files,
)

__all__ = [
    "TABLE_NAMES",
    "read_table",
    "read_annotated_bed",
    "read_bed",
    "read_block_catalogue_tsv",
    "read_elements_bed",
    "read_evidence_tsv",
    "read_score_tsv",
    "read_tracks",
    "read_variant_list_tsv",
    "track_files",
]
