"""Expected-result SQL (DuckDB dialect) stating what some report jobs return.

Each ``.sql`` file beside this module is named for the job it states; the
tests run it over the same Parquet tables and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
