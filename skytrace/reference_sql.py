"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file in the package states, in plain SQL over the stored tables
(registered as views under their table names), what the job of the same name returns.
The test suite runs them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    root = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.rglob("*.sql"))}
