"""Reference SQL (DuckDB dialect) stating what some queries return, over
views named after the input tables. Tests run each against the same Parquet
files and compare with the Spark result."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one per ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
