"""Written block outputs: reruns, refreshes, large counts and very long elements."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from locusforge.plans.annotate import (
    annotate_rows,
    annotate_variants,
    collate_annotations,
    write_block_outputs,
)
from locusforge.plans.blocks import validate_variants
from locusforge.__main__ import _parser, run_command
from locusforge.plans import records
from locusforge.plans.common import Inputs
from locusforge.plans.records import (annotate_blocks, latest_writes, read_outputs, read_record,
                                      record_block_outputs, refresh_blocks)
from locusforge.plans.tracks import export_bed
from locusforge.sources.sinks import write_bucketed
from locusforge.sources.tables import read_bucketed
from tests.support import diff

BLOCKS = [("chr1", 0, 1000), ("chr1", 1000, 2000), ("chr2", 0, 1000)]
IDS = ["chr1_0_1000", "chr1_1000_2000", "chr2_0_1000"]


def variant(block, chrom, pos, ref="A", alt="G"):
    return (block, chrom, pos, f"{chrom}_{pos}_{ref}_{alt}", ref, alt, None)


VARIANTS = [variant(IDS[0], "chr1", p) for p in (10, 20, 30)] + [variant(IDS[1], "chr1", 1500)]
CATALOG = [("Lung", "adult", "Lung.bed"), ("Islet.2", "adult", "Islet.2.bed")]


def blocks_of(df):
    return sorted({r.block for r in df.select("block").collect()})


def test_counts_above_127_are_kept(spark, make_tables):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG,
                       track_intervals=[("Lung", "chr1", 15, 25, None)] * 130)
    counts = {r.end: r.Lung for r in annotate_variants(spark, root).collect()}
    assert counts == {10: 0, 20: 130, 30: 0, 1500: 0}
    collated = collate_annotations(spark, root)
    assert "block" not in collated.columns
    assert sorted(r.Lung for r in collated.collect()) == [0, 0, 0, 130]
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(PySparkException):
                annotate_variants(spark, root, count_type="tinyint").collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_block_write_replaces_all_or_only_its_blocks(spark, tmp_path, mode):
    def table(*blocks):
        return spark.createDataFrame([(b, 1) for b in blocks], "block string, start long")

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        out = str(tmp_path / "blocks")
        write_block_outputs(table("b1", "b2"), out)
        write_block_outputs(table("b3"), out, keep_others=True)
        assert blocks_of(spark.read.parquet(out)) == ["b1", "b2", "b3"]
        write_block_outputs(table("b1"), out)
        assert blocks_of(spark.read.parquet(out)) == ["b1"]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_a_block_write_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 100, 1, 4).selectExpr("concat('b', id % 3) AS block", "id AS start")
    out = str(tmp_path / "blocks")
    write_block_outputs(rows.mapInArrow(counted, rows.schema), out)
    assert spark.read.parquet(out).count() == computed.value == 100


def test_refresh_annotates_pending_blocks_once(spark, make_tables, tmp_path):
    import datetime as dt

    written = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG,
                       block_outputs=[(IDS[0], "old", written, True, 1),
                                      (IDS[1], "old", written, False, 1)])
    out = str(tmp_path / "out")
    first = refresh_blocks(spark, root, out)
    assert [(r.block, r.end) for r in first.collect()] == [(IDS[1], 1500)]
    again = refresh_blocks(spark, root, out)
    assert again.schema == first.schema and again.count() == 0
    assert blocks_of(spark.read.parquet(out)) == [IDS[1]]
    manifest = {r.block: r for r in spark.read.parquet(f"{out}_manifest").collect()}
    assert sorted(manifest) == IDS[1:]  # the block without variants is finished too
    assert manifest[IDS[1]].n_bytes > 0 and manifest[IDS[2]].n_bytes == 0


def test_an_element_as_long_as_a_chromosome_labels_each_site(spark, make_tables):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG,
                       ccre_elements=[("chr1", 0, 250_000_000, "a", "b", "PLS"),
                                      ("chr1", 18, 22, "c", "d", "dELS")])
    rows = {r.end: r for r in annotate_variants(spark, root, edge_elements=True).where("dELS or PLS")
            .groupBy("end").agg({"PLS": "max", "dELS": "max"}).collect()}
    assert {e: (r["max(PLS)"], r["max(dELS)"]) for e, r in rows.items()} == {
        10: (True, False), 20: (True, True), 30: (True, False), 1500: (True, False)}


def test_an_allele_that_ends_in_a_line_feed_is_quarantined(spark, make_tables):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=[variant(IDS[0], "chr1", 10, ref="A\n")])
    assert [r.reasons for r in validate_variants(spark, root).collect()] == [["bad_alleles"]]


def test_a_stopped_run_resumes_and_leaves_nothing_to_refresh(spark, make_tables, tmp_path, monkeypatch):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG)
    out = str(tmp_path / "blocks")
    write, done = records._write_batch, []

    def stopped(inp, listed, blocks, *args, **options):
        if done:
            raise KeyboardInterrupt
        done.extend(blocks_of(blocks))
        write(inp, listed, blocks, *args, **options)

    monkeypatch.setattr(records, "_write_batch", stopped)
    with pytest.raises(KeyboardInterrupt):
        record_block_outputs(spark, root, out, rows_per_batch=2)
    assert 0 < len(done) < 3 and blocks_of(read_record(spark, out)) == done
    monkeypatch.setattr(records, "_write_batch", write)
    record = {r.block: r for r in record_block_outputs(spark, root, out).collect()}
    assert {b: r.n_variants for b, r in record.items()} == dict(zip(IDS, (3, 1, 0)))
    assert read_record(spark, out).count() == 3  # no block was annotated twice
    for row in record.values():
        assert row.complete and row.written_at and row.path
        assert spark.read.parquet(row.path).select("variant_id").distinct().count() == row.n_variants
    assert refresh_blocks(spark, root, out).count() == 0
    outputs, expected = read_outputs(spark, out), annotate_variants(spark, root)
    assert outputs.columns == expected.columns
    assert diff(outputs.collect(), expected.collect()) == ""


def test_a_rewrite_that_fails_leaves_the_old_output_readable(spark, make_tables, tmp_path, monkeypatch):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG)
    out, inp = str(tmp_path / "blocks"), Inputs(spark, root)
    before = record_block_outputs(spark, root, out)
    rows = sorted(map(tuple, read_outputs(spark, out).collect()))

    def half_written(annotated, path):
        write_block_outputs(annotated.limit(1), path)
        raise OSError("disk full")

    monkeypatch.setattr(records, "write_block_outputs", half_written)
    with pytest.raises(OSError):
        annotate_blocks(inp, inp.catalogue().select("block"), out)
    assert sorted(map(tuple, read_outputs(spark, out).collect())) == rows
    monkeypatch.undo()
    annotate_blocks(inp, inp.catalogue().select("block"), out)
    assert sorted(map(tuple, read_outputs(spark, out).collect())) == rows
    assert latest_writes(read_record(spark, out)).join(before, "path", "left_semi").count() == 0


def test_bucketed_lookups_join_without_a_shuffle(spark, tmp_path):
    path = str(tmp_path / "scores")
    rows = [(f"chr1_{k}_A_G", k / 1000) for k in range(1000)] + [(None, 0.5)]
    write_bucketed(spark.createDataFrame(rows, "variant_id string, score double"), path, "variant_id")
    lookup = read_bucketed(spark, path, "variant_id")
    assert sorted(lookup.collect(), key=str) == sorted(rows, key=str)
    variants = spark.range(2000).selectExpr("concat('chr1_', id, '_A_G') AS variant_id")
    joined = variants.join(lookup.distinct().hint("merge"), "variant_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange" not in plan[plan.index("FileScan") - 400:]
    assert joined.filter("score IS NOT NULL").count() == 1000


def test_a_refresh_reads_the_frequencies_of_its_chromosomes_only(spark, make_tables, tmp_path):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG)
    inp = Inputs(spark, root)
    table = spark.sql("SELECT 'chr1_10_A_G' AS variant_id, 0.5D AS AF_AFR, explode(array('chr1', 'chr2')) AS chrom")
    table.write.partitionBy("chrom").parquet(str(tmp_path / "frequencies"))
    read = inp.table
    inp.table = lambda name: spark.read.parquet(str(tmp_path / "frequencies")) if name == "allele_freqs" else read(name)
    rows = annotate_rows(inp, inp.listed(), chromosomes=["chr1"])
    scans = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan" in line and "AF_AFR" in line]
    assert scans and all("chrom" in line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in scans)
    assert {r.end: round(r.AF_AFR, 7) for r in rows.collect()} == {10: 0.5, 20: 1e-7, 30: 1e-7, 1500: 1e-7}


def test_commands_refresh_collate_and_preview(spark, make_tables, tmp_path, capsys):
    root = make_tables(ld_blocks=BLOCKS, variant_lists=VARIANTS, track_catalog=CATALOG)

    def run(*arguments):
        run_command(spark, _parser().parse_args([*map(str, arguments)]))
        return capsys.readouterr().out

    assert run("refresh", root, tmp_path / "blocks").startswith("2 blocks annotated")
    assert run("refresh", root, tmp_path / "blocks").startswith("0 blocks annotated")
    files = [r.path for r in read_record(spark, str(tmp_path / "blocks")).orderBy("block").collect()]
    assert run("collate", *files, tmp_path / "all").startswith("4 rows")
    shown = run("preview", tmp_path / "all", "-n", 2)
    assert "chr1_10_A_G" in shown and "chr1_20_A_G" in shown and "chr1_30_A_G" not in shown


def test_exported_bed_is_sorted_by_chromosome_text_and_start(spark, make_tables, tmp_path):
    blocks = [(c, 0, 1000) for c in ("chr2", "chr10", "chr1")]
    rows = [variant(f"{c}_0_1000", c, p) for c, _, _ in blocks for p in (900, 20, 100)] * 2
    root = make_tables(ld_blocks=blocks, variant_lists=rows, track_catalog=CATALOG,
                       track_intervals=[("Lung", "chr10", 0, 50, None)] * 2)
    export_bed(spark, root, out=str(tmp_path / "bed"))
    parts = sorted((tmp_path / "bed").glob("part-*.gz"))
    lines = [line.split("\t") for part in parts for line in gzip.open(part, "rt").read().splitlines()]
    assert lines == [[c, str(p - 1), str(p), f"{c}_{p}_A_G", "A", "G", "0", "2" if (c, p) == ("chr10", 20) else "0"]
                     for c in ("chr1", "chr10", "chr2") for p in (20, 100, 900) for _ in range(2)]
