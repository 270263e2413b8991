"""Finished work: annotated blocks with their record, and a log of the tables a run wrote.

Nothing is written over.  Each write gets a new folder and is entered in a record or log once
it is complete; readers take the folders from there.  So a write that fails leaves earlier
output readable, and a run that was stopped goes on with what its record lacks.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusforge.plans.annotate import annotate_rows, write_block_outputs
from locusforge.plans.common import Inputs
from locusforge.session import work_path
from locusforge.sources.sinks import path_exists, write_parquet

RECORD = ("block string, path string, written_at timestamp, complete boolean, n_bytes bigint, "
          "n_variants bigint")
LOG = "step string, settings string, path string, finished_at timestamp"
#: Variant rows annotated between two entries of the record.  A stopped run repeats at most
#: the work for about so many rows.
ROWS_PER_BATCH = 200_000_000


class RunLog:
    """Tables that runs with the same settings finished under ``out``."""

    def __init__(self, spark: SparkSession, out: str, **settings):
        self.spark, self.out = spark, out.rstrip("/")
        self.path, self.settings = f"{self.out}/run_log", json.dumps(settings, sort_keys=True)
        self.finished = {}
        if path_exists(spark, self.path):
            # One short row per finished step of a run.
            rows = spark.read.schema(LOG).parquet(self.path).filter(F.col("settings") == self.settings)
            self.finished = {r.step: r.path for r in rows.orderBy("finished_at").collect()}

    def table(self, step: str, write: Callable[[str], object]) -> str:
        """Path of the table of ``step``; unless it is finished, ``write(path)`` makes it."""
        if step not in self.finished:
            path = f"{self.out}/{step}-{uuid.uuid4().hex[:12]}"
            write(path)
            (self.spark.createDataFrame([(step, self.settings, path)], "step string, settings string, path string")
             .withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(self.path))
            self.finished[step] = path
        return self.finished[step]

    def folder(self, name: str) -> str:
        """A folder of its own for these settings."""
        return f"{self.out}/{name}-{hashlib.sha256(self.settings.encode()).hexdigest()[:12]}"


def read_record(spark: SparkSession, out: str) -> DataFrame:
    """Record of the blocks written under ``out``: a row for each write, empty before the first."""
    path = f"{out.rstrip('/')}_manifest"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(path)


def latest_writes(record: DataFrame) -> DataFrame:
    """The latest complete write of each block."""
    newest = Window.partitionBy("block").orderBy(F.desc("written_at"), F.desc("path"))
    return (record.filter("complete").withColumn("_n", F.row_number().over(newest))
            .filter("_n = 1").drop("_n"))


def read_outputs(spark: SparkSession, out: str) -> DataFrame:
    """Annotated rows of every block recorded under ``out``, from its latest complete write."""
    out = out.rstrip("/")
    latest = latest_writes(read_record(spark, out)).select(
        "block", F.regexp_extract("path", r"/batch=([^/]+)/[^/]+$", 1).alias("batch"))
    batch = latest.select("batch").first()
    if batch is None:
        raise ValueError(f"no finished block is recorded for {out}")
    # The folders say which block a row belongs to; the rest of the schema lies in the files.
    stored = spark.read.parquet(f"{out}/batch={batch.batch}").drop("block").schema
    table = spark.read.schema(stored.add("block", "string").add("batch", "string")).parquet(out)
    return table.join(latest, ["block", "batch"], "left_semi").drop("batch").select(
        "block", *[F.col(f"`{c}`") for c in stored.names if c not in ("block", "batch")])


def _write_batch(inp: Inputs, listed: DataFrame, blocks: DataFrame, out: str, **options) -> None:
    """Annotate ``blocks`` into a new folder, then record them."""
    spark, path = inp.spark, f"{out.rstrip('/')}/batch=b{uuid.uuid4().hex[:12]}"
    # At most the names of all chromosomes; frequencies of the others are not read.
    chromosomes = [r.chr for r in inp.catalogue().join(blocks, "block", "left_semi")
                   .select("chr").distinct().collect()]
    annotated = annotate_rows(inp, listed.join(blocks, "block", "left_semi"),
                              chromosomes=chromosomes, **options)
    write_block_outputs(annotated, path)
    # Blocks without variants share one empty table.
    spark.createDataFrame([], annotated.drop("block").schema).write.parquet(f"{path}/block=none")
    written = spark.read.schema(annotated.schema).parquet(path)
    sizes = (written.select("block", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.file_size").alias("_bytes"))
             .distinct().groupBy("block").agg(F.sum("_bytes").alias("n_bytes")))
    variants = (written.select("block", "variant_id").filter("variant_id is not null").distinct()
                .groupBy("block").agg(F.count(F.lit(1)).alias("n_variants")))
    folder = F.when(F.col("n_bytes").isNull(), "none").otherwise(F.col("block"))
    record = (blocks.join(sizes, "block", "left").join(variants, "block", "left")
              .select("block", F.concat(F.lit(f"{path}/block="), folder).alias("path"),
                      F.current_timestamp().alias("written_at"), F.lit(True).alias("complete"),
                      F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
                      F.coalesce("n_variants", F.lit(0)).alias("n_variants")))
    record.write.mode("append").parquet(f"{out.rstrip('/')}_manifest")


def annotate_blocks(inp: Inputs, blocks: DataFrame, out: str, listed: DataFrame | None = None,
                    rows_per_batch: int = ROWS_PER_BATCH, **options) -> DataFrame:
    """Annotate ``blocks`` under ``out`` in batches, each recorded when it is complete.

    ``listed`` holds the blocks' variant rows, by default those of the input tables, and
    ``options`` shape the rows as in ``annotate_rows``.  Returns the blocks as written down
    at the start.
    """
    listed = inp.listed() if listed is None else listed
    sizes = listed.groupBy("block").agg(F.count(F.lit(1)).alias("_rows"))
    # One short row per block; its window runs over the whole catalogue.
    before = Window.partitionBy(F.lit(1)).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("_rows").over(before), F.lit(0)) / rows_per_batch)
    path = work_path(inp.spark, "blocks_to_annotate")
    write_parquet(blocks.select("block").distinct().join(sizes, "block", "left")
                  .select("block", part.alias("part")), path)
    todo = inp.spark.read.schema("block string, part bigint").parquet(path)
    for row in todo.select("part").distinct().orderBy("part").collect():
        _write_batch(inp, listed, todo.filter(F.col("part") == row.part).select("block"), out, **options)
    return todo.select("block")


def record_block_outputs(spark: SparkSession, root: str, out: str | None = None,
                         **options) -> DataFrame:
    """Annotate every catalogued block and return the record of the finished outputs.

    One row per block: ``block``; the ``path`` of its rows; ``written_at``; ``complete``;
    ``n_bytes`` at that path; and ``n_variants``, its distinct variant ids.  A block without
    variants is finished too.  Blocks already recorded under ``out`` are not annotated again,
    so a stopped run resumes when it is started with the same ``out``.
    """
    inp = Inputs(spark, root)
    path = out or work_path(spark, "annotated_blocks")
    blocks = inp.catalogue().select("block").distinct()
    done = read_record(spark, path).filter("complete").select("block")
    annotate_blocks(inp, blocks.join(done, "block", "left_anti"), path, **options)
    return latest_writes(read_record(spark, path)).join(blocks, "block", "left_semi")


def refresh_blocks(spark: SparkSession, root: str, out: str | None = None, **options) -> DataFrame:
    """Annotate only the catalogued blocks without a finished output and return their rows.

    A block is finished when a complete write of it is recorded, in the ``block_outputs``
    table or for ``out``.  The new blocks are written under ``out``, beside those of earlier
    runs, and recorded there.  With nothing to do the result is empty.
    """
    inp = Inputs(spark, root)
    path = out or work_path(spark, "block_outputs")
    recorded = inp.table("block_outputs").select("block", "complete").union(
        read_record(spark, path).select("block", "complete"))
    pending = inp.catalogue().select("block").distinct().join(
        recorded.filter("complete").select("block"), "block", "left_anti")
    todo = annotate_blocks(inp, pending, path, **options)
    if todo.isEmpty():
        columns = annotate_rows(inp, inp.listed(), **options).schema
        return spark.createDataFrame([], T.StructType([
            T.StructField(column.name, column.dataType) for column in columns]))
    return read_outputs(spark, path).join(todo, "block", "left_semi")
