"""A hand-built case covering interval boundaries, defaults and row fan-out.

All rows are invented for the test.
"""

from __future__ import annotations

import pytest

from locusforge.config import LABELS
from locusforge.plans.annotate import annotate_variants


def _variant(block, vid):
    chrom, pos, ref, alt = vid.split("_")
    return (block, chrom, int(pos), vid, ref, alt, None)


def _golden_rows() -> dict:
    b1, b2 = "chr1_0_1000", "chr2_0_1000"
    ids1 = ["chr1_100_A_G", "chr1_120_C_T", "chr1_200_G_A", "chr1_201_T_C", "chr1_260_A_C",
            "chr1_300_AT_A", "chr1_300_AT_A", "chr1_900_C_G"]
    return dict(
        ld_blocks=[("chr1", 0, 1000), ("chr2", 0, 1000)],
        variant_lists=[_variant(b1, v) for v in ids1] + [_variant(b2, "chr2_201_T_C")],
        track_catalog=[("Adipocyte", "adult", "Adipocyte.bed"),
                       ("RoCC", "conservation", "RoCCs.bed.gz"),
                       ("UCE", "conservation", "zooUCEs.bed.gz")],
        track_intervals=[("Adipocyte", "chr1", 99, 100, None), ("Adipocyte", "chr1", 200, 300, None),
                         ("Adipocyte", "chr1", 250, 261, None), ("RoCC", "chr1", 100, 200, None),
                         ("UCE", "chr2", 200, 201, None)],
        ccre_elements=[("chr1", 90, 150, "E1", "F1", "PLS"), ("chr1", 200, 300, "E2", "F2", "dELS"),
                       ("chr1", 250, 280, "E3", "F3", "CA"), ("chr1", 880, 950, "E4", "F4", "TF")],
        allele_freqs=[("chr1_100_A_G", "chr1", 0.2, 0.25, None, None, None, None),
                      ("chr1_201_T_C", "chr1", 0.1, None, None, None, None, None),
                      ("chr1_260_A_C", "chr1", 0.0, 0.0, None, None, None, None)],
        regulome_evidence=[("chr1", 200, 201, "rs1", True, False, True, False, False, "1a", 0.9),
                           ("chr1", 500, 501, "rs9", True, True, True, True, True, "1a", 0.9)],
        rsid_map=[("rs1", "chr1_201_T_C"), ("rs1", "chr1_201_T_G")],
        missense_scores=[("chr1", 120, "C", "T", "hg38", "P1", "T1", "A1B", 0.5, "ambiguous"),
                         ("chr1", 120, "C", "T", "hg38", "P1", "T2", "A1C", 0.75, "likely_pathogenic")],
    )


@pytest.fixture
def golden(make_tables):
    return make_tables(**_golden_rows())


def _summary(rows):
    out = []
    for r in rows:
        labels = tuple(l for l in LABELS if r[l])
        flags = tuple(f for f in ("ChIP", "Chromatin_accessibility", "QTL", "PWM") if r[f])
        out.append((r.variant_id, r.Adipocyte, r.RoCC, r.UCE, round(r.AF_AFR, 9), flags,
                    r.am_pathogenicity, labels))
    return sorted(out)


EXPECTED = sorted([
    ("chr1_100_A_G", 1, 0, 0, 0.25, (), 0.0, ()),
    ("chr1_120_C_T", 0, 1, 0, 1e-7, (), 0.5, ()),
    ("chr1_120_C_T", 0, 1, 0, 1e-7, (), 0.75, ()),
    ("chr1_200_G_A", 0, 1, 0, 1e-7, (), 0.0, ()),
    ("chr1_201_T_C", 1, 0, 0, 1e-7, ("ChIP", "QTL"), 0.0, ("dELS",)),
    ("chr1_260_A_C", 2, 0, 0, 0.0, (), 0.0, ("dELS",)),
    ("chr1_260_A_C", 2, 0, 0, 0.0, (), 0.0, ("CA",)),
    ("chr1_300_AT_A", 1, 0, 0, 1e-7, (), 0.0, ("dELS",)),
    ("chr1_900_C_G", 0, 0, 0, 1e-7, (), 0.0, ()),
    ("chr2_201_T_C", 0, 0, 1, 1e-7, (), 0.0, ()),
])


def test_golden_annotation(spark, golden):
    rows = annotate_variants(spark, golden).collect()
    assert _summary(rows) == EXPECTED


def test_golden_annotation_with_edge_elements(spark, golden):
    rows = _summary(annotate_variants(spark, golden, edge_elements=True).collect())
    expected = []
    for row in EXPECTED:
        labels = row[7]
        if row[0] in ("chr1_100_A_G", "chr1_120_C_T"):
            labels = ("PLS",)
        if row[0] == "chr1_900_C_G":
            labels = ("TF",)
        expected.append(row[:7] + (labels,))
    assert rows == sorted(expected)


def test_output_schema(spark, golden):
    df = annotate_variants(spark, golden)
    assert df.columns == ["block", "chrom", "start", "end", "variant_id", "ref", "alt",
                          "Adipocyte", "RoCC", "UCE", "AF_AFR", "AF_AMR", "AF_EAS", "AF_EUR",
                          "AF_SAS", "ChIP", "Chromatin_accessibility", "QTL", "PWM",
                          "am_pathogenicity", *LABELS]
    types = dict(df.dtypes)
    assert types["Adipocyte"] == "int" and types["AF_AFR"] == "float"
    assert types["am_pathogenicity"] == "double" and types["PLS"] == "boolean"


def test_empty_block_gives_no_rows(spark, make_tables):
    root = make_tables(ld_blocks=[("chr1", 0, 1000)],
                       track_catalog=[("RoCC", "conservation", "r.bed.gz")])
    df = annotate_variants(spark, root)
    assert df.count() == 0 and "RoCC" in df.columns


def test_heavy_copies_do_not_change_the_annotation(spark, make_tables):
    # One variant row, one evidence row, one score row, one frequency row and one
    # element are each stored hundreds of times; fully equal output rows are kept
    # once, so the annotation is the same as without the copies.
    rows = _golden_rows()
    rows["variant_lists"] += [rows["variant_lists"][3]] * 400
    rows["regulome_evidence"] += [rows["regulome_evidence"][0]] * 300
    rows["missense_scores"] += [rows["missense_scores"][0]] * 200
    rows["allele_freqs"] += [rows["allele_freqs"][2]] * 100
    rows["ccre_elements"] += [rows["ccre_elements"][1]] * 50
    rows["rsid_map"] += [rows["rsid_map"][0]] * 20
    root = make_tables(**rows)
    assert _summary(annotate_variants(spark, root).collect()) == EXPECTED


def test_collapse_gives_one_row_per_listed_variant(spark, golden):
    rows = _summary(annotate_variants(spark, golden, collapse=True).collect())
    expected = [r for r in EXPECTED if not (r[0] == "chr1_120_C_T" and r[6] == 0.5)
                and not (r[0] == "chr1_260_A_C")]
    expected.append(("chr1_260_A_C", 2, 0, 0, 0.0, (), 0.0, ("CA", "dELS")))
    assert rows == sorted(expected)


def test_defaults_can_leave_misses_null(spark, golden):
    df = annotate_variants(spark, golden, af_default=None, score_default=None)
    got = {(r.variant_id, r.AF_AFR, r.am_pathogenicity) for r in df.collect()}
    assert ("chr1_900_C_G", None, None) in got
    assert ("chr1_100_A_G", 0.25, None) in got
    assert ("chr1_120_C_T", None, 0.75) in got


def test_count_type_is_an_option(spark, golden):
    df = annotate_variants(spark, golden, count_type="int")
    assert dict(df.dtypes)["Adipocyte"] == "int"
    assert sorted(r.Adipocyte for r in df.collect()) == sorted(r[1] for r in EXPECTED)
