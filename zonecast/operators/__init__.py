"""Lazy DataFrame transforms of the demand workload.

Each function takes and returns DataFrames and triggers no Spark action, so
callers can chain them with ``DataFrame.transform`` and let Catalyst fuse
filters, prune columns and push predicates into the scan.

``sql/`` holds, per query, a plain SQL statement of what the query returns,
written for DuckDB over the input tables registered as views under their
names (``trip_records``, ``taxi_zones``, ``demand_store``).  The tests run
each against the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL statement for query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
