"""Column expressions used across the jobs."""

from locusforge.functions.columns import (
    bin_of,
    bin_range,
    block_id,
    has_valid_span,
    variant_id,
)

__all__ = ["bin_of", "bin_range", "block_id", "has_valid_span", "variant_id"]
