"""Reference SQL for the queries whose result plain SQL can state.

Each statement lies beside the query's code as ``plans/<query>.sql`` and runs in
DuckDB over the input tables registered as views under their own names.  The
statements use plain range predicates rather than binned joins, so they check the
binning as well as the rest of each query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
