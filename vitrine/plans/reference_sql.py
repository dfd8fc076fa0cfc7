"""Reference SQL of the jobs whose results can be stated exactly.

Each ``sql/<job>.sql`` file computes, in plain SQL over the raw tables (as views
named ``departments``, ``listing_pages``, ``fetch_runs``, ``api_responses`` and
``objects``), the same rows as the job of that name.  They are written in the
DuckDB dialect and serve as independent oracles in the test suite.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    folder = resources.files("vitrine.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
