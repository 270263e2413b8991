"""Incremental annotation equals the batch annotation of the same blocks."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from locusforge.plans.annotate import annotate_variants, write_block_outputs
from locusforge.plans.collation import append_files, collate_files
from locusforge.plans.outputs import write_all_outputs
from locusforge.plans.records import read_outputs, refresh_blocks
from locusforge.streaming import start_block_annotation, start_variant_annotation
from tests.conftest import scale_root
from tests.support import diff


def test_streamed_blocks_equal_batch(spark, tmp_path):
    root = scale_root("sf0.001")
    rows = spark.read.parquet(f"{root}/variant_lists.parquet")
    blocks = sorted(r.block for r in rows.select("block").distinct().collect())
    incoming = tmp_path / "incoming"
    for i, chunk in enumerate((blocks[:5], blocks[5:])):
        rows.filter(F.col("block").isin(*chunk)).write.parquet(str(incoming / f"part{i}"))
    out = str(tmp_path / "out")
    query = start_block_annotation(spark, root, str(incoming / "*"), out,
                                   checkpoint=str(tmp_path / "ckpt"))
    query.awaitTermination(600)
    streamed = read_outputs(spark, out)
    batch = annotate_variants(spark, root)
    cols = batch.columns
    assert diff([tuple(r) for r in streamed.select(*[F.col(f"`{c}`") for c in cols]).collect()],
                [tuple(r) for r in batch.collect()]) == ""


def test_a_block_that_arrives_in_pieces_keeps_all_rows(spark, make_tables, tmp_path):
    rows = [("chr1_0_1000", "chr1", p, f"chr1_{p}_A_G", "A", "G", None) for p in (10, 20, 30)]
    root = make_tables(ld_blocks=[("chr1", 0, 1000)], variant_lists=rows,
                       track_catalog=[("Lung", "adult", "Lung.bed")])
    lists, incoming, out = spark.read.parquet(f"{root}/variant_lists.parquet"), tmp_path / "in", str(tmp_path / "out")
    for k in (1, 2):
        lists.filter(F.col("pos") < 15 if k == 1 else F.col("pos") > 15).write.parquet(str(incoming / str(k)))
        start_block_annotation(spark, root, str(incoming / "*"), out,
                               checkpoint=str(tmp_path / "ckpt")).awaitTermination(600)
        assert read_outputs(spark, out).count() == (1, 3)[k - 1]
    assert refresh_blocks(spark, root, out).count() == 0


def test_streamed_variants_do_not_depend_on_batches(spark, make_tables, tmp_path):
    """Made-up lists with repeats, a lowercase allele and a row outside all blocks."""
    rows = [("b", "chr1", 10, None, "a", "G", None), ("b", "chr1", 10, "x", "A", "G", None),
            ("b", "chr1", 20, None, "A", "T", None), ("b", "chr1", 5000, None, "A", "T", None)]
    root = make_tables(ld_blocks=[("chr1", 0, 1000)], variant_lists=rows,
                       track_intervals=[("Lung", "chr1", 0, 15, None)],
                       ccre_elements=[("chr1", 0, 15, "a", "b", "PLS")],
                       allele_freqs=[("chr1_10_A_G", "chr1", 0.1, 0.5, float("nan"), None, 0.25, 0.0)])
    lists = spark.read.parquet(f"{root}/variant_lists.parquet").repartition(1).sortWithinPartitions("pos")
    folders = [str(tmp_path / name) for name in ("out", "quarantine", "ckpt")]
    for k, part in enumerate((lists, lists.limit(2), lists)):
        part.write.parquet(str(tmp_path / "in" / str(k)))
        for query in start_variant_annotation(spark, root, str(tmp_path / "in" / "*"), *folders):
            query.awaitTermination(600)
    found = {r.variant_id: r for r in spark.read.parquet(folders[0]).collect()}
    assert spark.read.parquet(folders[0]).count() == 2 and sorted(found) == ["chr1_10_A_G", "chr1_20_A_T"]
    row = found["chr1_10_A_G"]
    assert (row.block, row.tracks, row.labels) == ("chr1_0_1000", ["Lung"], ["PLS"])
    assert [round(row[c], 7) for c in ("AF_AFR", "AF_AMR", "AF_EAS", "AF_EUR", "AF_SAS")] == [
        0.5, 1e-7, 1e-7, 0.25, 0.0]
    left_out = spark.read.parquet(folders[1])
    assert {(r.pos, *r.reasons) for r in left_out.collect()} == {(5000, "outside_blocks")}


def test_files_of_different_schemas_are_refused(spark, tmp_path):
    frames = {"a": "1 AS x, 'u' AS y", "b": "2 AS x, 'v' AS y", "c": "3L AS x, 'v' AS y", "d": "4 AS x"}
    for name, columns in frames.items():
        spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / name))
    paths = {name: str(tmp_path / name) for name in frames}
    found = append_files(spark, [paths["a"], paths["b"], paths["a"]], str(tmp_path / "all"))
    assert sorted(map(tuple, found.collect())) == [(1, "u"), (1, "u"), (2, "v")]
    for other in "cd":
        with pytest.raises(ValueError):
            append_files(spark, [paths["a"], paths[other]], str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_collation_aligns_columns_by_name(spark, tmp_path):
    a = spark.createDataFrame([("chr1", 1, 0.5)], "chrom string, start bigint, AF_AFR float")
    b = spark.createDataFrame([("chr2", 2)], "chrom string, start bigint")
    c = spark.createDataFrame([(3, "chr3", 0.25)], "start int, chrom string, AF_AFR float")
    a2 = spark.createDataFrame([("chr4", 4, 0.75)], "chrom string, start bigint, AF_AFR float")
    for name, df in (("a", a), ("b", b), ("c", c), ("a2", a2)):
        df.write.parquet(str(tmp_path / name))
    paths = [str(tmp_path / n) for n in ("a", "b", "c", "a2")]
    out = collate_files(spark, paths, str(tmp_path / "all"))
    assert dict(out.dtypes)["start"] == "bigint"
    assert sorted(tuple(r) for r in out.select("chrom", "start", "AF_AFR").collect()) == [
        ("chr1", 1, 0.5), ("chr2", 2, None), ("chr3", 3, 0.25), ("chr4", 4, 0.75)]


def test_all_outputs_are_written(spark, tmp_path):
    paths = write_all_outputs(spark, scale_root("sf0.001"), str(tmp_path / "run"))
    collated = spark.read.parquet(paths["all_variants_annotated_complete"])
    assert "block" not in collated.columns
    # The run reuses its written site counts and keyed lookups; the rows must equal
    # those derived directly from the input tables, repeats included.
    direct = annotate_variants(spark, scale_root("sf0.001")).drop("block")
    direct = direct.select(*[f"`{c}`" for c in collated.columns])
    assert collated.count() == direct.count()
    assert collated.exceptAll(direct).count() == 0
    assert direct.exceptAll(collated).count() == 0
    # Started again, the finished run repeats nothing, and neither does a refresh.
    again = write_all_outputs(spark, scale_root("sf0.001"), str(tmp_path / "run"))
    assert again == paths
    assert read_outputs(spark, paths["blocks"]).select("block").distinct().count() > 0
    assert refresh_blocks(spark, scale_root("sf0.001"), paths["blocks"]).count() == 0


def test_large_block_is_written_as_ordered_parts(spark, tmp_path):
    rows = [("big", "chr1", p - 1, p, f"chr1_{p}_A_G") for p in range(4000, 0, -1)]
    rows += [("small", "chr2", 9, 10, "chr2_10_C_T")]
    df = spark.createDataFrame(
        rows, "block string, chrom string, start bigint, end bigint, variant_id string"
    ).repartition(4)
    out = str(tmp_path / "blocks")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_block_outputs(df, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(os.path.join(out, "block=big", "*.parquet")))
    assert len(parts) > 1
    starts = [s for part in parts for s in pq.read_table(part, columns=["start"]).column(0).to_pylist()]
    assert starts == list(range(4000))
    assert spark.read.parquet(out).filter(F.col("block") == "small").count() == 1
