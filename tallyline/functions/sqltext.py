"""Compose DuckDB reference statements from named common table expressions.

The reference statements restate what a query returns in plain SQL over the input tables,
so tests can check the Spark plans against an engine that shares none of their code.
"""

from __future__ import annotations


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH cte1, cte2, ... body``; each cte is ``name AS (...)`` text."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
