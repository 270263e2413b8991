"""The operators applied to whole tables, with the parameters they run with in production.

Each job takes a session and a folder of tables, ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from locusforge.llm import (decontamination, html_text, language_model, lexical_search, lines,
                            packing, quality_classifier, quality_rules, simhash, token_counts, warc)
from locusforge.session import work_path
from locusforge.sources.tables import read_table


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by SimHash: shingles of four words, links of at most four bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, max_bits=4)


def line_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return lines.drop_boilerplate(read_table(spark, sf_dir, "documents"), host="source")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    return html_text.extract_text(read_table(spark, sf_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all web pages, index the archives, and list the captures from the index."""
    pages = warc.archive_pages(read_table(spark, sf_dir, "pages"), work_path(spark, "web-archive"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "archive", "offset", "length")


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents; one fold in seven is held out of training."""
    documents = read_table(spark, sf_dir, "documents").withColumn("trained", _fold(7) != 2)
    return language_model.score(documents).withColumn("held_out", ~F.col("trained")).drop("trained")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside one fold in five."""
    good = read_table(spark, sf_dir, "labels").where((F.col("quality") == 1) & (_fold(5) != 0))
    scores = quality_classifier.score(read_table(spark, sf_dir, "documents"), good)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1024 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), vocabulary_file(), capacity=1024)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items found."""
    return decontamination.find_passages(read_table(spark, sf_dir, "documents"),
                                         read_table(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096 tokens."""
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"),
                                       vocabulary_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"),
                                 read_table(spark, sf_dir, "benchmark"), k=10)
