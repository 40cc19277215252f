"""DuckDB statements that state what a query returns, used to test the Spark plans.

Each statement reads the landed tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Query name -> SQL text, one ``<name>.sql`` file per query in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
