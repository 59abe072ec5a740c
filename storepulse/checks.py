"""Reference SQL kept beside the operators, used to test the Spark jobs.

Some jobs have a plain SQL statement of the same result over the raw tables
(registered as views named after the tables).  They are stored as ``.sql``
files next to the operator modules and run in DuckDB by the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = ("operators", "sources", "streaming")


def reference_sql(name: str) -> str | None:
    """The reference SQL for job ``name``, or None when it has none."""
    for folder in _FOLDERS:
        path = _HERE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_HERE / folder).glob("*.sql"))
