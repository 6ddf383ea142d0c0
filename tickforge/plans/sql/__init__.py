"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads views named like the
stored tables.  The test suite runs them in DuckDB and compares the rows with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
