"""Readers for the text formats the annotation inputs arrive in.

BED coordinates are 0-based and half-open.  All readers declare their schemas, so no
file is scanned twice for inference, and coordinates are validated by the callers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusforge.config import EVIDENCE_FLAGS, VARIANT_COLUMNS

BED3_SCHEMA = T.StructType([
    T.StructField("chrom", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
])

ELEMENT_SCHEMA = T.StructType([
    T.StructField("chrom", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("accession1", T.StringType()),
    T.StructField("accession2", T.StringType()),
    T.StructField("cCRE_label", T.StringType()),
])

VARIANT_LIST_SCHEMA = T.StructType([
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("filter", T.StringType()),
])

# Columns of the evidence table that are not text, with their types.
EVIDENCE_TYPES = {
    "start": T.LongType(),
    "end": T.LongType(),
    **{flag: T.BooleanType() for flag in EVIDENCE_FLAGS},
    "Footprint": T.BooleanType(),
    "probability_score": T.DoubleType(),
}

# Columns of the pathogenicity score file that are not text, with their types.
SCORE_TYPES = {"POS": T.LongType(), "am_pathogenicity": T.DoubleType()}


def _tsv(spark: SparkSession, schema: T.StructType, header: bool = False):
    return (spark.read.schema(schema)
            .option("sep", "\t")
            .option("header", str(header).lower())
            .option("comment", "#")
            .option("mode", "PERMISSIVE"))


def read_block_catalogue_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated block catalogue by its header names ``chr, start, end``."""
    df = spark.read.option("sep", "\t").option("header", "true").csv(path)
    return df.select(F.col("chr").cast("string"), F.col("start").cast("long"),
                     F.col("end").cast("long"))


def read_bed(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read BED files as ``chrom, start, end``; extra columns are ignored.

    Compression is chosen by suffix, so gzip files must end in ``.gz``.  Broken lines
    keep null coordinates and are left to the validity checks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _tsv(spark, BED3_SCHEMA).csv(paths)


def track_name(file_name: str) -> str:
    """Track name of a BED file: its base name without the ``.bed`` suffix."""
    base = file_name.rstrip("/").rsplit("/", 1)[-1]
    return base[: -len(".bed")] if base.endswith(".bed") else base


def track_files(spark: SparkSession, adult_dir: str, fetal_dir: str,
                extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Name-to-path mapping of the cell-type tracks found in ``adult_dir``.

    Every ``*.bed`` file of ``adult_dir`` is a track named after the file.  A name
    containing ``Fetal`` is read from the same file name in ``fetal_dir`` instead.
    ``extra`` (such as the conservation tracks) is added as given.  The listing goes
    through Spark's file source, selecting only the paths, so no file is read; just
    the file names reach the driver.
    """
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bed")
              .load(adult_dir).select("path").collect())
    names = sorted({track_name(r.path) for r in listed})
    mapping = {name: f"{(fetal_dir if 'Fetal' in name else adult_dir).rstrip('/')}/{name}.bed"
               for name in names}
    mapping.update(extra or {})
    return mapping


def read_tracks(spark: SparkSession, track_paths: Mapping[str, str]) -> DataFrame:
    """Read one BED file, or folder of parts, per track into one ``track, chrom, start, end`` table.

    All files are read in one scan, and each row's track is looked up by its file's path.  Track
    names come from the mapping, never from file names, so names holding commas, spaces, dots or
    plus signs survive unchanged.
    """
    if not track_paths:
        return spark.createDataFrame([], "track string, chrom string, start bigint, end bigint")
    names: dict[str, list[str]] = {}
    for name, path in track_paths.items():
        names.setdefault(spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getRawPath(), []).append(name)
    tracks = F.create_map(*[part for path, found in names.items()
                            for part in (F.lit(path), F.array(*map(F.lit, found)))])
    path = F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    folder = F.regexp_replace(path, "/[^/]*$", "")
    return (_tsv(spark, BED3_SCHEMA).csv(sorted(set(track_paths.values())))
            .select(F.explode(F.coalesce(F.try_element_at(tracks, path), F.try_element_at(tracks, folder)))
                    .alias("track"), "chrom", "start", "end"))


def read_elements_bed(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless six-column regulatory element file."""
    return _tsv(spark, ELEMENT_SCHEMA).csv(path)


def read_variant_list_tsv(spark: SparkSession, root: str,
                          blocks: Iterable[str] | None = None) -> DataFrame:
    """Read ``<root>/<block>/variant_list.tsv`` of the given or all blocks into one table.

    The header line is skipped.  Fields are separated by any white space and taken by
    position; a sixth one is the variant's ``filter``.  The block comes from the folder the
    file lies in.
    """
    paths = [f"{root.rstrip('/')}/{block}/variant_list.tsv"
             for block in (["*"] if blocks is None else blocks)]
    # A separator that no line holds keeps each line whole, without its file's header.
    lines = (spark.read.schema("line string").option("sep", "\u0001").option("quote", "")
             .option("header", "true").csv(paths))
    block = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)
    fields = F.split(F.trim("line"), r"\s+")
    return lines.select(block.alias("block"), fields.alias("f")).select(
        "block", *[F.get("f", F.lit(k)).try_cast(field.dataType).alias(field.name)
                   for k, field in enumerate(VARIANT_LIST_SCHEMA)])


def _cast_by_name(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    return df.select(*[
        F.col(f"`{name}`").cast(types[name]).alias(name) if name in types else F.col(f"`{name}`")
        for name in df.columns
    ])


def read_evidence_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the regulatory evidence TSV by its header names.

    Every field is read as text and then cast: the CSV boolean parser would turn a
    stored ``1`` into null, while a cast reads ``1``, ``0``, ``true`` and ``false``.
    """
    df = (spark.read.option("sep", "\t").option("header", "true")
          .option("inferSchema", "false").csv(path))
    return _cast_by_name(df, EVIDENCE_TYPES)


def header_names(line: str) -> list[str]:
    """Names of the count columns: the fields after the six variant columns, as written."""
    fields = line.rstrip("\r\n").removeprefix("#").split("\t")
    return fields[len(VARIANT_COLUMNS):]


def _first_header(spark: SparkSession, path: str, marker: str) -> str:
    # One header line is brought to the driver to name the columns.  The scan stops
    # at the first match, which may sit in any part of a folder of parts.
    found = (spark.read.text(path).filter(F.col("value").startswith(marker))
             .limit(1).collect())
    if not found:
        raise ValueError(f"no header line starting with {marker!r} in {path}")
    return found[0].value


def read_score_tsv(spark: SparkSession, path: str,
                   columns: Iterable[str] = ("#CHROM", "POS", "REF", "ALT", "am_pathogenicity")
                   ) -> DataFrame:
    """Read the pathogenicity score TSV, skipping its preamble, keeping columns by name.

    The header starts with ``#CHROM``; it and the preamble are comment lines, so the
    schema is taken from the header and every data row is kept.
    """
    names = _first_header(spark, path, "#CHROM").lstrip("#").split("\t")
    names[0] = "#" + names[0]
    schema = T.StructType([
        T.StructField(name, SCORE_TYPES.get(name, T.StringType())) for name in names])
    df = _tsv(spark, schema).csv(path)
    return df.select(*[F.col(f"`{name}`") for name in columns])


def read_annotated_bed(spark: SparkSession, path: str) -> DataFrame:
    """Read a track-count BED whose first line names the count columns.

    The six variant columns come first; each name in the header becomes a count
    column.
    """
    names = header_names(_first_header(spark, path, "#"))
    schema = T.StructType(
        [T.StructField(c, T.LongType() if c in ("start", "end") else T.StringType())
         for c in VARIANT_COLUMNS]
        + [T.StructField(n, T.LongType()) for n in names])
    df = _tsv(spark, schema).csv(path)
    counts: list[Column] = [F.col(f"`{n}`").cast("int").alias(n) for n in names]
    return df.select(*VARIANT_COLUMNS, *counts)
