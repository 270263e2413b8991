"""Annotate newly arriving variant lists with Structured Streaming.

Progress is kept in a checkpoint under the shared checkpoint folder, which survives the loss of
any executor, and a batch replayed after a failure gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locusforge.plans.blocks import clean_rows, left_out_rows, place_variants
from locusforge.plans.common import Inputs
from locusforge.plans.records import annotate_blocks
from locusforge.plans.variants import variant_annotations
from locusforge.session import work_path
from locusforge.sources.sinks import path_exists, write_parquet


def start_block_annotation(spark: SparkSession, root: str, incoming: str, out: str,
                           checkpoint: str | None = None, available_now: bool = True,
                           edge_elements: bool = False, **options) -> StreamingQuery:
    """Start annotating the variant lists that arrive in ``incoming`` into ``out``.

    ``root`` holds the annotation resources (catalogue, tracks, elements, lookups).
    With ``available_now`` the query processes what is there and stops; otherwise
    it keeps watching the folder.  ``edge_elements`` and ``options`` shape the rows
    as in ``annotate_rows``.

    A block's rows may arrive in any number of files.  Whenever some do, the block is annotated
    from all its files and recorded, so ``records.read_outputs`` gives each block's latest
    state and a refresh does not repeat it.
    """
    inp = Inputs(spark, root)
    schema = inp.table("variant_lists").schema
    arriving = spark.readStream.schema(schema).parquet(incoming)

    def annotate_batch(batch: DataFrame, batch_id: int) -> None:
        catalogue = inp.catalogue().select("block", "chr")
        path = work_path(spark, "arrived_blocks")
        write_parquet(batch.select("block").distinct().join(catalogue, "block", "left_semi"), path)
        blocks = spark.read.schema("block string").parquet(path)
        listed = spark.read.schema(schema).parquet(incoming).join(blocks, "block", "left_semi")
        annotate_blocks(inp, blocks, out, listed=listed.join(catalogue, "block"),
                        edge_elements=edge_elements, **options)

    return _start(arriving.writeStream.foreachBatch(annotate_batch),
                  checkpoint or work_path(spark, "stream-checkpoint"), available_now)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_variant_annotation(spark: SparkSession, root: str, lists: str, out: str, quarantine: str,
                             checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start keeping ``out`` up to date: one annotated row for each variant of ``lists``.

    Variants are cleaned and placed as in ``rebuild_variant_lists``.  A variant is annotated
    when it is first seen; the stream's state remembers it, so repeats, the order of arrival and
    the borders of batches make no difference.  Each batch adds one folder to ``out``, which a
    replay writes anew.  A second query appends the rows left out to ``quarantine``, with their
    ``reasons``.
    """
    inp = Inputs(spark, root)
    arriving = spark.readStream.schema(inp.table("variant_lists").schema).parquet(lists)
    placed = place_variants(arriving, inp.catalogue())

    def annotate_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once: the state is read for a single pass, whatever the joins below need.
        path = work_path(spark, "new_variants")
        write_parquet(batch, path)
        new = spark.read.schema(batch.schema).parquet(path)
        write_parquet(variant_annotations(inp, new), f"{out}/batch={batch_id}")

    return [_start(clean_rows(placed).dropDuplicates(["block", "variant_id"])
                   .writeStream.foreachBatch(annotate_batch), f"{checkpoint}/variants", available_now),
            _start(left_out_rows(placed).writeStream.format("parquet").option("path", quarantine),
                   f"{checkpoint}/quarantine", available_now)]


def stream_annotations(spark: SparkSession, root: str, out: str | None = None,
                       quarantine: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """One annotated row per variant of the variant lists, read as a stream up to their end.

    Columns: those of ``rebuild_variant_lists`` and of ``variant_annotations``.  Started again
    with the same folders, it adds what has arrived since.
    """
    out = out or work_path(spark, "streamed_variants")
    # Streams read folders or patterns; this pattern also fits a table that is a single file.
    queries = start_variant_annotation(
        spark, root, f"{root.rstrip('/')}/variant_lists.parque[t]", out,
        quarantine or work_path(spark, "streamed_quarantine"),
        checkpoint or work_path(spark, "stream-checkpoint"))
    for query in queries:
        query.awaitTermination()
    inp = Inputs(spark, root)
    lists = clean_rows(place_variants(inp.table("variant_lists").limit(0), inp.catalogue()))
    schema = variant_annotations(inp, lists).schema
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*[F.col(c) for c in schema.names])
