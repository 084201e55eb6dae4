"""DuckDB statements that state what a job returns, for testing the Spark jobs.

Each statement lives in a `<what it computes>.sql` file beside the code that
computes it and reads the source tables as views of the same names. The shared
definitions of the staged tables and the star schema (`staged_tables.sql`)
are prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("playmart.sources", "playmart.operators", "playmart.plans", "playmart.streaming")


def _prelude() -> str:
    text = (resources.files("playmart.sources") / "staged_tables.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for `name`, or None when there is none."""
    for package in _PACKAGES:
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return "WITH " + _prelude() + "\n" + candidate.read_text()
    return None
