"""Structured Streaming form of the annotation."""

from locusforge.streaming.incremental import (
    start_block_annotation,
    start_variant_annotation,
    stream_annotations,
)

__all__ = ["start_block_annotation", "start_variant_annotation", "stream_annotations"]
