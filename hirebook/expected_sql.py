"""Expected-result SQL kept beside the queries it describes.

Some jobs have a plain SQL statement of what they return, written for
DuckDB over the input tables registered as views under their own names.
They live as ``<job>.sql`` files next to the module that builds the job and
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """Map each job name with an expected-result statement to its SQL text."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
