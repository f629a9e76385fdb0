"""Composition of reference SQL statements from named stages.

Reference statements state, in plain SQL over the raw tables, what a builder
returns.  Tests run them in an embedded SQL engine and compare with the Spark
result.  A statement is built from named stages that become ``WITH`` clauses.
"""

from __future__ import annotations


def with_stages(stages: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final`` for the given (name, body) stages in order."""
    if not stages:
        return final
    clauses = ",\n".join(f"{name} AS (\n{body.strip()}\n)" for name, body in stages)
    return f"WITH {clauses}\n{final.strip()}"
