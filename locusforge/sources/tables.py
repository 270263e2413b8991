"""Named input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Input tables of the annotation workload.
TABLE_NAMES = (
    "ld_blocks",
    "variant_lists",
    "track_catalog",
    "track_intervals",
    "ccre_elements",
    "allele_freqs",
    "regulome_evidence",
    "rsid_map",
    "missense_scores",
    "block_outputs",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table lazily; Spark prunes columns and pushes filters to it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a table that ``write_bucketed`` wrote, with its buckets known to the planner.

    The buckets belong to a table of the session's catalogue, which is entered under a name of
    its own and reads the files where they are.
    """
    buckets = int(spark.read.text(f"{path}/_buckets").first().value)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    name = f"lookup_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) "
              f"SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
