"""The full annotation against reference SQL, including the track count columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from locusforge.config import EVIDENCE_FLAGS, LABELS, POPULATIONS
from locusforge.operators.reshape import distinct_by
from locusforge.oracle import oracle_queries
from locusforge.plans.annotate import annotate_variants
from locusforge.plans.tracks import annotate_tracks
from tests.conftest import scale_root
from tests.support import diff, duck

AF_COLUMNS = [f"AF_{p}" for p in POPULATIONS]


def annotated_rows_sql() -> str:
    """The annotated rows of the reference SQL, without the track counts."""
    text = oracle_queries()["evidence_flag_combinations"]
    cte = text[: text.rindex("\nSELECT ChIP")]
    labels = ", ".join(f'"{l}"' for l in LABELS)
    return (cte + "\nSELECT block, chrom, start, \"end\", variant_id, ref, alt, "
            + ", ".join(AF_COLUMNS) + ", " + ", ".join(EVIDENCE_FLAGS)
            + f", am_pathogenicity, {labels} FROM annotated")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_track_counts_match_sql(spark, scale):
    root = scale_root(scale)
    df = annotate_tracks(spark, root)
    tracks = df.columns[7:]
    long = df.select("block", "chrom", "start", "variant_id", "ref", "alt", F.explode(F.array(
        *[F.struct(F.lit(t).alias("track"), F.col(f"`{t}`").alias("n")) for t in tracks])).alias("c"))
    got = [tuple(r) for r in long.filter(F.col("c.n") > 0).select(
        "block", "chrom", "start", "variant_id", "ref", "alt", "c.track", "c.n").collect()]
    sql = """
    WITH cat AS (SELECT chr || '_' || CAST(start AS VARCHAR) || '_' || CAST("end" AS VARCHAR) AS block
                 FROM ld_blocks),
    r AS (SELECT v.*, row_number() OVER () AS rid FROM variant_lists v JOIN cat c ON c.block = v.block),
    t AS (SELECT * FROM track_intervals WHERE "end" > start
          AND track IN (SELECT track FROM track_catalog))
    SELECT r.block, r.chrom, r.pos - 1, r.variant_id, r.ref, r.alt, t.track, count(*)
    FROM r JOIN t ON t.chrom = r.chrom AND t.start < r.pos AND t."end" > r.pos - 1
    GROUP BY r.rid, r.block, r.chrom, r.pos, r.variant_id, r.ref, r.alt, t.track
    """
    assert diff(got, duck(root).execute(sql).fetchall()) == ""
    n_rows = duck(root).execute(
        "SELECT count(*) FROM variant_lists WHERE block IN (SELECT chr || '_' || CAST(start AS VARCHAR)"
        " || '_' || CAST(\"end\" AS VARCHAR) FROM ld_blocks)").fetchone()[0]
    assert df.count() == n_rows


def test_imputed_columns_have_no_nulls(spark):
    df = annotate_variants(spark, scale_root("odd"))
    tracks = df.columns[7:-(len(AF_COLUMNS) + len(EVIDENCE_FLAGS) + 1 + len(LABELS))]
    assert "RoCC" in tracks and "UCE" in tracks and "AF_AFR" not in tracks
    cols = [*AF_COLUMNS, *EVIDENCE_FLAGS, "am_pathogenicity", *LABELS, *tracks]
    nulls = df.select(*[F.sum(F.col(f"`{c}`").isNull().cast("int")).alias(f"c{i}")
                        for i, c in enumerate(cols)]).first()
    assert all(v == 0 for v in nulls)


def shuffle_keys(spark, root) -> list[str]:
    """What each shuffle of the annotation hashes, where no table is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = annotate_variants(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)]


def test_lookups_share_one_shuffle_of_the_rows(spark, make_tables):
    keys = shuffle_keys(spark, make_tables())
    assert "variant_id" in keys
    assert "variant_id, chr" not in keys and "variant_id, _af_chrom" not in keys


def test_result_does_not_depend_on_partitioning(spark):
    root = scale_root("sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = [tuple(r) for r in annotate_variants(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = [tuple(r) for r in annotate_variants(spark, root).collect()]
    assert diff(a, b) == ""


def test_annotated_rows_are_not_shuffled_to_drop_copies(spark, make_tables):
    keys = shuffle_keys(spark, make_tables())
    assert not [k for k in keys if "AF_AFR" in k and "am_pathogenicity" in k]


def test_rows_and_frequencies_are_shuffled_by_join_keys_only(spark, make_tables):
    keys = [k.split(", ") for k in shuffle_keys(spark, make_tables())]
    assert ["variant_id"] in keys and ["chrom", "pos"] in keys
    assert not [k for k in keys if "AF_AFR" in k or "alt" in k]


def test_distinct_by_keeps_each_row_once(spark):
    rows = [("a", None, 0.5), ("a", None, 0.5), ("a", 1, float("nan")), ("a", 1, float("nan")),
            (None, 1, 0.0), (None, 1, -0.0), ("b", 1, None), ("b", 2, None)]
    df = spark.createDataFrame(rows * 50, "k string, n int, x double").repartition(3)
    got = [tuple(r) for r in distinct_by(df, "k").collect()]
    assert len(got) == 5 and diff(got, [tuple(r) for r in df.distinct().collect()]) == ""
    nested = df.select("k", F.array("n").alias("ns"))
    assert distinct_by(nested, "k").count() == nested.distinct().count() == 5


def test_copies_are_dropped_before_the_shuffle(spark):
    df = spark.range(0, 5000, numPartitions=1).select(F.lit("a").alias("k"), (F.col("id") % 2).alias("n"))
    placed = distinct_by(df, "k")
    assert placed.count() == 2
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("MapInArrow")
