"""Reference SQL of queries whose result can be stated as plain SQL over the stored tables.

Each ``sql/<name>.sql`` file states, in portable SQL over views named after
the tables, what the query of the same name returns.  The tests run these
statements in an embedded SQL engine and compare the results with the Spark
jobs; they document the jobs' meaning independently of how Spark runs them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return resources.files("lendscope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of every query with a reference statement."""
    folder = resources.files("lendscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
