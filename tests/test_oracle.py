"""Every query with reference SQL equals that SQL on the shipped test tables."""

from __future__ import annotations

import pytest

from locusforge.oracle import oracle_queries
from locusforge import streaming
from locusforge.plans import annotate, audit, blocks, elements, lookups, tracks, variants
from tests.conftest import scale_root
from tests.support import diff, duck

MODULES = (annotate, audit, blocks, elements, lookups, streaming, tracks, variants)


def query_function(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, scale, name):
    root = scale_root(scale)
    df = query_function(name)(spark, root)
    rel = duck(root).execute(oracle_queries()[name])
    sql_columns = [d[0] for d in rel.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in sql_columns]
    assert diff([tuple(r) for r in df.collect()], rel.fetchall()) == ""
