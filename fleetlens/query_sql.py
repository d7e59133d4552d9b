"""SQL that states what a query returns, for the queries plain SQL can state.

Each ``<query>.sql`` beside an operator module is DuckDB SQL over the exported tables,
registered as views under their table names.  Times come out as UTC wall-clock
``TIMESTAMP`` values and the report time follows the jobs' default rule (the
UTC midnight after the newest observation).  The test suite compares every
query with its SQL.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = ("fleetlens.operators", "fleetlens.sources", "fleetlens.plans", "fleetlens.streaming")


def query_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query that has such SQL."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for p in sorted(resources.files(pkg).iterdir(), key=lambda p: p.name):
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p.read_text(encoding="utf-8")
    return out
