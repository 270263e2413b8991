"""Source files become input tables that the annotation runs on.

Every file and row here is invented for the test.
"""

from __future__ import annotations

import gzip

import pyarrow as pa
import pyarrow.parquet as pq

from locusforge.plans.annotate import annotate_variants
from locusforge.plans.records import refresh_blocks
from locusforge.plans.blocks import rebuild_variant_lists, validate_variants
from locusforge.plans.elements import nearest_elements
from locusforge.sources.importing import SourceFiles, import_tables


def write_sources(folder) -> SourceFiles:
    def put(name: str, text: str) -> str:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
        return str(path)

    for name, table in {
        "ids/part": {"RSID": ["rs1"], "ID": ["chr1_100_A_G"]},
        "af_chr1": {"variant_id": ["chr1_100_A_G"], "AF": [0.5], "AF_AFR": [0.25]},
    }.items():
        (folder / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(table), str(folder / f"{name}.parquet"))
    put("lists/chr1_0_1000/variant_list.tsv",
        "CHROM POS ID REF ALT FILTER\nchr1 100  chr1_100_A_G A G PASS\n"
        "chr1\t200\tchr1_200_C_T\tC\tT\nchr1\t50\tchr1_50_C_T\tC\tT\n")
    put("adult/Islet_Beta.2.bed", "chr1\t90\t110\nchr1\t95\t100\n")
    put("adult/Fetal_A, B.bed", "chr1\t0\t1000\n")
    put("fetal/Fetal_A, B.bed", "chr1\t199\t200\n")
    return SourceFiles(
        blocks=put("blocks.bed", "chr\tstart\tend\nchr1\t0\t1000\n"),
        variant_lists=str(folder / "lists"),
        adult_tracks=str(folder / "adult"), fetal_tracks=str(folder / "fetal"),
        conserved_regions=put("rocc.bed.gz", "chr1\t99\t100\tx\n"),
        conserved_elements=put("uce.bed.gz", "chr1\t500\t600\n"),
        elements=put("elements.bed", "chr1\t90\t120\tE1\tF1\tdELS\n"),
        evidence=put("evidence.tsv", "chrom\tstart\tend\trsid\tChIP\tChromatin_accessibility\tQTL\t"
                     "PWM\tFootprint\tranking\tprobability_score\n"
                     "chr1\t99\t100\trs1\t1\t0\ttrue\tfalse\t0\t1a\t0.5\n"),
        identifiers=str(folder / "ids"),
        scores=put("scores.tsv.gz", "# one\n# two\n# three\n#CHROM\tPOS\tREF\tALT\t"
                   "am_pathogenicity\nchr1\t200\tC\tT\t0.75\n"),
        frequencies=str(folder / "af_"))


def test_annotation_from_source_files(spark, tmp_path):
    tables = str(tmp_path / "tables")
    import_tables(spark, write_sources(tmp_path), tables)
    rows = {r.start: r.asDict() for r in annotate_variants(spark, tables).collect()}
    assert sorted(rows) == [49, 99, 199]
    first, second = rows[99], rows[199]
    assert [first[c] for c in ("Islet_Beta.2", "Fetal_A, B", "RoCC", "UCE")] == [2, 0, 1, 0]
    assert [second[c] for c in ("Islet_Beta.2", "Fetal_A, B", "RoCC", "UCE")] == [0, 1, 0, 0]
    assert first["AF_AFR"] == 0.25 and first["ChIP"] and first["QTL"] and not first["PWM"]
    assert first["dELS"] and not second["dELS"]
    assert (first["am_pathogenicity"], second["am_pathogenicity"]) == (0, 0.75)
    assert refresh_blocks(spark, tables, str(tmp_path / "out")).count() == 3


def test_rebuilt_lists_are_clean_and_stay_so(spark, make_tables, tmp_path):
    rows = [("old", "chr1", 5, None, "a", "G", None), ("old", "chr1", 5, "x", "A", "g", "PASS"),
            ("b", "chr1", 100, "chr1:100:C:T", "C", "T", None),
            ("b", "chr1", 101, "chr1_101_C_T", "C", "T", None),
            ("b", "chr1", 300, "chr1_300_C_T", "C", "T", None),
            ("b", "chr1", 7, "chr1_7_N_T", "N", "T", None), ("b", None, None, None, None, None, None)]
    tables = make_tables(ld_blocks=[("chr1", 0, 100), ("chr1", 100, 200)], variant_lists=rows)
    bad = str(tmp_path / "bad")
    lists = rebuild_variant_lists(spark, tables, quarantine=bad)
    expected = [("chr1_0_100", "chr1", 5, "chr1_5_A_G", "A", "G"),
                ("chr1_0_100", "chr1", 100, "chr1_100_C_T", "C", "T"),
                ("chr1_100_200", "chr1", 101, "chr1_101_C_T", "C", "T")]
    assert sorted(map(tuple, lists.collect())) == expected
    assert sorted((r.pos or 0, r.reasons) for r in spark.read.parquet(bad).collect()) == [
        (0, ["bad_alleles", "outside_blocks"]), (7, ["bad_alleles"]), (300, ["outside_blocks"])]

    again = str(tmp_path / "again")
    for name in ("ld_blocks", "variant_lists"):
        table = lists.selectExpr("*", "'' as filter") if name == "variant_lists" else \
            spark.read.parquet(f"{tables}/{name}.parquet")
        table.write.parquet(f"{again}/{name}.parquet")
    assert validate_variants(spark, again).isEmpty()
    assert sorted(map(tuple, rebuild_variant_lists(spark, again).collect())) == expected


def test_nearest_elements_ties_and_far_chunks(spark, make_tables):
    elements = [("chr1", 10, 20, "E", "F", "PLS"), ("chr1", 29, 40, "E", "F", None),
                ("chr1", 29, 40, "other", "F", None), ("chr1", 15, 15, "E", "F", "CA"),
                ("chr1", 12_000_000, 12_000_001, "E", "F", "TF")]
    sites = [(20, "chr1"), (25, "chr1"), (5_000_000, "chr1"), (11_000_000, "chr1"), (1, "chr2")]
    tables = make_tables(ccre_elements=elements, variant_lists=[
        ("b", chrom, pos, None, "A", "C", None) for pos, chrom in sites])
    found = sorted((r.pos, r.start, r.cCRE_label, r.distance)
                   for r in nearest_elements(spark, tables).collect())
    assert found == [(20, 10, "PLS", 0), (25, 10, "PLS", 5), (25, 29, None, 5),
                     (5_000_000, 29, None, 4_999_960), (11_000_000, 12_000_000, "TF", 1_000_001)]
