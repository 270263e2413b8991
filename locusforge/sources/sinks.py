"""Writers for the annotation outputs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.config import COLLATED_ROW_GROUP_ROWS, VARIANT_COLUMNS


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  row_group_rows: int | None = None, keep_others: bool = False) -> None:
    """Write a table as Parquet, replacing what ``path`` holds.

    With ``keep_others``, only the partitions present in ``df`` are replaced.  The mode is
    set here, so the session's own overwrite setting makes no difference.
    """
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static")
    if row_group_rows:
        writer = writer.option("parquet.block.row.count.limit", str(row_group_rows))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Write a new lookup table whose rows lie in buckets of ``key``, sorted by it.

    There are as many buckets as the session has shuffle partitions.  ``read_bucketed`` reads
    them back so that a join on ``key`` needs no shuffle of the lookup.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"written_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # only the catalogue entry; the files stay
    spark.range(1).selectExpr(f"'{buckets}' AS value").write.text(f"{path}/_buckets")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_collated(df: DataFrame, path: str) -> None:
    """Write the genome-wide table with fixed-size row groups."""
    write_parquet(df, path, row_group_rows=COLLATED_ROW_GROUP_ROWS)


def write_bed_gz(df: DataFrame, path: str, columns: Sequence[str],
                 partition_by: Sequence[str] = ()) -> None:
    """Write tab-separated, headerless, gzip-compressed BED text.

    With ``partition_by``, rows are first gathered by those columns so that each
    value gets exactly one file.
    """
    out = df.select(*[F.col(f"`{c}`") for c in (*partition_by, *columns)])
    if partition_by:
        out = out.repartition(*partition_by)
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("sep", "\t").option("header", "false")
              .option("compression", "gzip").option("quote", "").option("escape", ""))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_annotated_bed(counts: DataFrame, path: str, track_names: Sequence[str]) -> None:
    """Write per-block track counts as text, one folder per block under a ``#`` header.

    The header names only the count columns, after six empty fields for the variant
    columns; the text writer is used because the CSV writer would quote it.  Rows
    are range-partitioned on the block and start, so a large block is written by
    several tasks; its parts in name order form the block's file, header first.
    """
    header_text = "#" + "\t" * len(VARIANT_COLUMNS) + "\t".join(track_names)
    fields = [F.col(c).cast("string") for c in VARIANT_COLUMNS] + [
        F.col(f"`{t}`").cast("string") for t in track_names]
    body = counts.select(
        "block", F.lit(1).alias("_order"), F.col("start").alias("_start"),
        F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))
    headers = (counts.select("block").distinct()
               .select("block", F.lit(0).alias("_order"), F.lit(None).cast("long").alias("_start"),
                       F.lit(header_text).alias("value")))
    (body.unionByName(headers)
     .repartitionByRange("block", "_order", "_start")
     .sortWithinPartitions("block", "_order", "_start")
     .select("block", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("block").text(path))
