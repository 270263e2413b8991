"""Round trips through the text readers and writers.

Every file here is invented for the test.
"""

from __future__ import annotations

import glob
import gzip
import os


from locusforge.sources.files import (
    header_names,
    read_annotated_bed,
    read_bed,
    read_elements_bed,
    read_score_tsv,
    read_tracks,
    track_files,
    track_name,
    read_variant_list_tsv,
)
from locusforge.sources.sinks import write_annotated_bed, write_bed_gz
from locusforge.plans.lookups import convert_evidence_file


def test_score_file_keeps_first_data_row(spark, tmp_path):
    path = tmp_path / "scores.tsv"
    path.write_text(
        "# preamble one\n# preamble two\n# preamble three\n"
        "#CHROM\tPOS\tREF\tALT\tgenome\tuniprot_id\tam_pathogenicity\tam_class\n"
        "chr1\t10\tA\tG\thg38\tP1\t0.5\tambiguous\n"
        "chr1\t11\tC\t\thg38\tP1\t0.25\tlikely_benign\n")
    df = read_score_tsv(spark, str(path))
    rows = df.collect()
    assert df.columns == ["#CHROM", "POS", "REF", "ALT", "am_pathogenicity"]
    assert [(r["#CHROM"], r.POS, r.am_pathogenicity) for r in rows] == [
        ("chr1", 10, 0.5), ("chr1", 11, 0.25)]
    assert rows[1].ALT is None


def test_evidence_flags_read_from_digits_and_words(spark, tmp_path):
    path = tmp_path / "evidence.tsv"
    path.write_text(
        "chrom\tstart\tend\trsid\tChIP\tChromatin_accessibility\tQTL\tPWM\tFootprint\tranking\t"
        "probability_score\n"
        "chr1\t5\t6\trs1\t1\t0\ttrue\tFalse\t\t1a\t0.5\n")
    out = convert_evidence_file(spark, str(path), str(tmp_path / "evidence.parquet"))
    row = out.collect()[0]
    assert (row.ChIP, row.Chromatin_accessibility, row.QTL, row.PWM, row.Footprint) == (
        True, False, True, False, None)
    assert dict(out.dtypes)["start"] == "bigint" and row.probability_score == 0.5


def test_bed_reader_takes_three_columns_of_wide_gzip_files(spark, tmp_path):
    path = tmp_path / "track.bed.gz"
    with open(path, "wb") as f:
        f.write(gzip.compress(b"chr1\t1\t5\tname\t0\t+\n"))
        f.write(gzip.compress(b"chr2\t7\t9\tother\t0\t-\n"))
    rows = read_bed(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("chr1", 1, 5), ("chr2", 7, 9)]


def test_track_names_with_odd_characters_survive(spark, tmp_path):
    (tmp_path / "a.bed").write_text("chr1\t1\t5\n")
    (tmp_path / "b.bed").write_text("")
    df = read_tracks(spark, {"Plasma_Cell, IgA": str(tmp_path / "a.bed"),
                             "T_Lymphocyte_CD4+": str(tmp_path / "b.bed")})
    assert [r.track for r in df.collect()] == ["Plasma_Cell, IgA"]


def test_element_reader(spark, tmp_path):
    path = tmp_path / "elements.bed"
    path.write_text("chr1\t10\t20\tE1\tF1\tdELS\n")
    row = read_elements_bed(spark, str(path)).collect()[0]
    assert tuple(row) == ("chr1", 10, 20, "E1", "F1", "dELS")


def test_variant_list_reader_takes_block_from_folder(spark, tmp_path):
    block = "chr1_0_1000"
    (tmp_path / block).mkdir()
    (tmp_path / block / "variant_list.tsv").write_text(
        "CHROM\tPOS\tID\tREF\tALT\tFILTER\nchr1\t5\tchr1_5_A_G\tA\tG\tPASS\n")
    row = read_variant_list_tsv(spark, str(tmp_path), [block]).collect()[0]
    assert tuple(row) == (block, "chr1", 5, "chr1_5_A_G", "A", "G", "PASS")


def test_header_names():
    assert header_names("#\t\t\t\t\t\tA#1\tB\n") == ["A#1", "B"]
    assert header_names("#\t\t\t\t\t\tAdipocyte\tRoCC\n") == ["Adipocyte", "RoCC"]


def test_annotated_bed_round_trip(spark, tmp_path):
    names = ["Islet_Beta.2", "Plasma_Cell, IgA", "RoCC"]
    counts = spark.createDataFrame(
        [("b1", "chr1", 4, 5, "chr1_5_A_G", "A", "G", 1, 0, 2),
         ("b1", "chr1", 1, 2, "chr1_2_C_T", "C", "T", 0, 0, 0)],
        "block string, chrom string, start bigint, end bigint, variant_id string, ref string, "
        "alt string, `Islet_Beta.2` bigint, `Plasma_Cell, IgA` bigint, RoCC bigint")
    out = str(tmp_path / "counts")
    write_annotated_bed(counts, out, names)
    files = sorted(glob.glob(os.path.join(out, "block=b1", "*.txt")))
    lines = [line for f in files for line in open(f).read().splitlines()]
    assert lines[0].startswith("#") and lines[1].split("\t")[1] == "1"
    back = read_annotated_bed(spark, os.path.join(out, "block=b1"))
    assert back.columns[6:] == names
    assert sorted(tuple(r)[1:] for r in back.collect()) == [
        (1, 2, "chr1_2_C_T", "C", "T", 0, 0, 0), (4, 5, "chr1_5_A_G", "A", "G", 1, 0, 2)]


def test_large_block_is_split_into_ordered_parts(spark, tmp_path):
    rows = [("big", "chr1", p - 1, p, f"chr1_{p}_A_G", "A", "G", p % 3)
            for p in range(3000, 0, -1)] + [("small", "chr2", 9, 10, "chr2_10_C_T", "C", "T", 1)]
    counts = spark.createDataFrame(
        rows, "block string, chrom string, start bigint, end bigint, variant_id string, "
              "ref string, alt string, RoCC bigint").repartition(4)
    out = str(tmp_path / "counts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_annotated_bed(counts, out, ["RoCC"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(os.path.join(out, "block=big", "*.txt")))
    assert len(parts) > 1
    lines = [line for f in parts for line in open(f).read().splitlines()]
    assert lines[0] == "#\t\t\t\t\t\tRoCC"
    assert [int(line.split("\t")[1]) for line in lines[1:]] == list(range(3000))


def test_bed_gz_gets_one_file_per_block(spark, tmp_path):
    df = spark.createDataFrame([("b1", "chr1", 1, 2), ("b2", "chr2", 3, 4), ("b1", "chr1", 5, 6)],
                               "block string, chrom string, start bigint, end bigint")
    out = str(tmp_path / "beds")
    write_bed_gz(df.repartition(3), out, ["chrom", "start", "end"], partition_by=["block"])
    for block, n in (("b1", 2), ("b2", 1)):
        parts = glob.glob(os.path.join(out, f"block={block}", "*.gz"))
        assert len(parts) == 1
        assert len(gzip.open(parts[0], "rt").read().splitlines()) == n


def test_genome_sort_is_textual_by_chromosome(spark, tmp_path):
    df = spark.createDataFrame([("chr2", 1), ("chr10", 5), ("chr1", 9), ("chr1", 3)],
                               "chrom string, start bigint")
    out = str(tmp_path / "sorted")
    write_bed_gz(df.orderBy("chrom", "start"), out, ["chrom", "start"])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.gz"))):
        lines += gzip.open(part, "rt").read().splitlines()
    assert lines == ["chr1\t3", "chr1\t9", "chr10\t5", "chr2\t1"]


def test_tracks_are_found_in_the_adult_folder(spark, tmp_path):
    adult, fetal = tmp_path / "adult", tmp_path / "fetal"
    adult.mkdir()
    fetal.mkdir()
    (adult / "Adipocyte.bed").write_text("chr1\t1\t5\textra\n")
    (adult / "Plasma_Cell, IgA.bed").write_text("chr1\t2\t6\nchr2\t3\t9\n")
    (adult / "Fetal_Neuron.bed").write_text("chr9\t0\t1\n")
    (adult / "notes.txt").write_text("not a track\n")
    (fetal / "Fetal_Neuron.bed").write_text("chr3\t10\t20\n")
    conservation = {"RoCC": str(tmp_path / "rocc.bed")}
    (tmp_path / "rocc.bed").write_text("chr1\t0\t100\n")
    mapping = track_files(spark, str(adult), str(fetal), conservation)
    assert sorted(mapping) == ["Adipocyte", "Fetal_Neuron", "Plasma_Cell, IgA", "RoCC"]
    assert mapping["Fetal_Neuron"] == f"{fetal}/Fetal_Neuron.bed"
    rows = sorted(tuple(r) for r in read_tracks(spark, mapping).collect())
    assert rows == [("Adipocyte", "chr1", 1, 5), ("Fetal_Neuron", "chr3", 10, 20),
                    ("Plasma_Cell, IgA", "chr1", 2, 6), ("Plasma_Cell, IgA", "chr2", 3, 9),
                    ("RoCC", "chr1", 0, 100)]


def test_track_name_drops_folder_and_bed_suffix():
    assert track_name("/data/adult/Plasma_Cell, IgA.bed") == "Plasma_Cell, IgA"
    assert track_name("file:/data/adult/Islet_Beta.2.bed") == "Islet_Beta.2"
    assert track_name("Fetal_Neuron") == "Fetal_Neuron"
