"""Approximate reports within their stated errors, written outputs and plan shapes."""

from __future__ import annotations

import glob
import os
import re

import pytest

from locusforge.plans.annotate import annotate_variants, top_pathogenic_per_block
from locusforge.plans.blocks import approx_distinct_variants, validate_variants, variant_intervals
from locusforge.plans.lookups import approx_frequency_quantiles
from locusforge.plans.tracks import overlap_counts, validate_tracks
from tests.conftest import scale_root
from tests.support import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, scale):
    root = scale_root(scale)
    exact = dict(duck(root).execute(
        "SELECT block, count(DISTINCT variant_id) FROM variant_lists GROUP BY block").fetchall())
    rows = approx_distinct_variants(spark, root).collect()
    assert {r.block for r in rows} == set(exact)
    for r in rows:
        assert abs(r.approx_variants - exact[r.block]) <= 0.05 * exact[r.block]


def test_quantiles_within_rank_error(spark):
    root = scale_root("sf0.01")
    con = duck(root)
    for r in approx_frequency_quantiles(spark, root).collect():
        col = f"AF_{r.population}"
        n, below, upto = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {col} < ?), count(*) FILTER (WHERE {col} <= ?)"
            f" FROM allele_freqs WHERE {col} IS NOT NULL AND NOT isnan({col})",
            [r.value, r.value]).fetchone()
        assert below <= (r.q + 0.01) * n and upto >= (r.q - 0.01) * n


def test_top_k_is_exact_with_many_buckets_and_one(spark):
    root = scale_root("sf0.001")
    a = sorted(tuple(r) for r in top_pathogenic_per_block(spark, root, salt_buckets=1).collect())
    b = sorted(tuple(r) for r in top_pathogenic_per_block(spark, root, salt_buckets=64).collect())
    assert a == b


def test_quarantines_are_written(spark, tmp_path):
    root = scale_root("odd")
    variants = validate_variants(spark, root, quarantine=str(tmp_path / "vq"))
    tracks = validate_tracks(spark, root, quarantine=str(tmp_path / "tq"))
    assert variants.count() > 0 and tracks.count() > 0
    assert glob.glob(str(tmp_path / "vq" / "*.parquet"))
    assert glob.glob(str(tmp_path / "tq" / "*.parquet"))


def test_variant_intervals_write_one_bed_per_block(spark, tmp_path):
    root = scale_root("sf0.001")
    out = str(tmp_path / "beds")
    intervals = variant_intervals(spark, root, out=out)
    blocks = {r.block for r in intervals.select("block").distinct().collect()}
    for block in blocks:
        assert len(glob.glob(os.path.join(out, f"block={block}", "*.csv.gz"))) == 1


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("build", [overlap_counts, annotate_variants])
def test_plans_use_binned_equi_joins(spark, build, capsys):
    build(spark, scale_root("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert not any(word in plan for word in FORBIDDEN)
    assert re.search(r"keys \[\d\]: \[.*_tb#\d+\._b", plan)  # the bins are join keys
