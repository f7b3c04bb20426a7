"""DuckDB statements that state what the named queries return.

Each ``sql/<query>.sql`` file is one statement over the tables registered as
views under their own names; the test suite runs it next to the Spark job
and compares the results.  Queries whose result cannot be stated exactly
(estimates, models, jobs that write tables) have no statement.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    folder = resources.files("runlens.plans") / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
