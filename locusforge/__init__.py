"""locusforge: genome-wide variant annotation as composable Spark DataFrame jobs.

The library enriches a table of genetic variants, split into linkage-disequilibrium
blocks, with interval-track overlap counts, population allele frequencies,
regulatory evidence flags, pathogenicity scores and the classes of the regulatory
elements that contain each variant.  Every step is a DataFrame transformation built
from Spark's own functions, so one plan covers every block of the genome.
"""

from locusforge.config import (
    AF_DEFAULT,
    CONSERVATION_TRACKS,
    EVIDENCE_FLAGS,
    LABELS,
    POPULATIONS,
    SCORE_DEFAULT,
    VARIANT_COLUMNS,
)

__all__ = [
    "AF_DEFAULT",
    "CONSERVATION_TRACKS",
    "EVIDENCE_FLAGS",
    "LABELS",
    "POPULATIONS",
    "SCORE_DEFAULT",
    "VARIANT_COLUMNS",
]
