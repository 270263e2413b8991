"""Shared fixtures: one local Spark session and a writer for small input tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from locusforge.session import build_session
from locusforge.sources.tables import TABLE_NAMES

# Spark types of every input table, used to write the small tables the tests build.
SCHEMAS = {
    "ld_blocks": "chr string, start bigint, end bigint",
    "variant_lists": "block string, chrom string, pos bigint, variant_id string, ref string, "
                     "alt string, filter string",
    "track_catalog": "track string, directory string, file_name string",
    "track_intervals": "track string, chrom string, start bigint, end bigint, name string",
    "ccre_elements": "chrom string, start bigint, end bigint, accession1 string, "
                     "accession2 string, cCRE_label string",
    "allele_freqs": "variant_id string, chrom string, AF double, AF_AFR double, AF_AMR double, "
                    "AF_EAS double, AF_EUR double, AF_SAS double",
    "regulome_evidence": "chrom string, start bigint, end bigint, rsid string, ChIP boolean, "
                         "Chromatin_accessibility boolean, QTL boolean, PWM boolean, "
                         "Footprint boolean, ranking string, probability_score double",
    "rsid_map": "RSID string, ID string",
    "missense_scores": "chrom string, pos bigint, ref string, alt string, genome string, "
                       "uniprot_id string, transcript_id string, protein_variant string, "
                       "am_pathogenicity double, am_class string",
    "block_outputs": "block string, path string, written_at timestamp, complete boolean, "
                     "n_bytes bigint",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="locusforge-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="locusforge-tests-"))
    yield session
    session.stop()


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(),
               "boolean": pa.bool_(), "timestamp": pa.timestamp("us", tz="UTC")}


def arrow_schema(ddl: str) -> pa.Schema:
    fields = [part.strip().split(" ") for part in ddl.split(",")]
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields])


@pytest.fixture
def make_tables(tmp_path):
    """Write the given rows as the input tables of a fresh folder; others stay empty."""

    def build(**rows) -> str:
        root = tmp_path / "tables"
        root.mkdir()
        for name in TABLE_NAMES:
            schema = arrow_schema(SCHEMAS[name])
            columns = list(zip(*rows.get(name, []))) or [[] for _ in schema]
            table = pa.Table.from_arrays([pa.array(list(c), type=f.type)
                                          for c, f in zip(columns, schema)], schema=schema)
            pq.write_table(table, str(root / f"{name}.parquet"))
        return str(root)

    return build


def scale_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
