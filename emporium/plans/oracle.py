"""Independent DuckDB statements that state what some queries return.

Each ``duckdb_checks/<query>.sql`` file recomputes one query from the raw
tables (registered as views under their own names) with plain SQL, written
separately from the Spark plans. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Query name to DuckDB SQL text, one entry per file in ``duckdb_checks``."""
    folder = resources.files("emporium.plans") / "duckdb_checks"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
