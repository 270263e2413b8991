"""Clean, deduplicate and pack a table of documents for training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows the one before kept.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from locusforge.llm import decontamination, lines, packing, quality_rules, simhash
from locusforge.llm.jobs import vocabulary_file
from locusforge.llm.scratch import Scratch
from locusforge.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without an id stay.

    The ids are written first, so that their real size decides how the join runs.
    """
    gone = Scratch(docs.sparkSession, "dropped").save(ids.select("doc_id").distinct(), "ids")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return without(docs, quality_rules.judge(docs).where(~F.col("kept")))


def boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from the texts, and count the characters anew."""
    cleaned = lines.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(
            F.col("dropped_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    kept = without(docs, groups.where("doc_id <> component_id"))
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]) \
        .union(kept.where("doc_id is null"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without(docs, decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into training sequences."""
    return packing.pack(docs, vocabulary_file())


STAGES = [("quality rules", quality), ("line dedup", boilerplate),
          ("near duplicates", near_duplicates), ("decontamination", decontaminate),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, each written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
