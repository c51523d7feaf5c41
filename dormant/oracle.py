"""Reference SQL, one ``.sql`` file per query beside the code that computes it.

Each file states in plain SQL (DuckDB dialect, tables as views under their
names, default parameters written in) what its query returns. Tests run the
file on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
