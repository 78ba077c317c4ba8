"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/NAME.sql`` is DuckDB SQL over the corpus tables registered as
views under their table names, with the job's default parameters.  The
tests run both and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
