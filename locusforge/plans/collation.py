"""Append annotated files to one table, without a catalogue or a full run."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from locusforge.operators.reshape import union_by_name
from locusforge.sources.sinks import write_collated

#: Footers asked for at the same time.
READERS = 16


def _by_schema(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """Paths by the names and types of their columns, in order; only footers are read."""
    with ThreadPoolExecutor(READERS) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema.simpleString(), paths))
    groups: dict[str, list[str]] = {}
    for path, schema in zip(paths, schemas):
        groups.setdefault(schema, []).append(path)
    return groups


def append_files(spark: SparkSession, paths: Sequence[str], out: str) -> DataFrame:
    """Append Parquet files that share one schema into a new table ``out``.

    Every row is kept as often as it occurs.  Files whose columns differ in name, type or
    order are refused before anything is written, and so is an ``out`` that exists.
    """
    groups = _by_schema(spark, paths)
    if len(groups) != 1:
        examples = "; ".join(f"{files[0]} has {schema}" for schema, files in groups.items())
        raise ValueError(f"the files must share one schema: {examples or 'none given'}")
    table = spark.read.parquet(*paths)
    table.write.mode("error").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def collate_files(spark: SparkSession, paths: Sequence[str], out: str) -> DataFrame:
    """Append per-block Parquet outputs into one table, aligning columns by name.

    A column that some files lack becomes null there, and an int column meeting a long one is
    widened.  Nothing is imputed, deduplicated or sorted.

    Spark merges the schemas of all footers in one distributed pass.  Only where types differ
    are the files grouped by schema first, each group read as one scan.
    """
    try:
        table = spark.read.option("mergeSchema", "true").parquet(*paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        table = union_by_name([spark.read.parquet(*group) for group in _by_schema(spark, paths).values()])
    write_collated(table, out)
    return spark.read.parquet(out)
