"""SQL statements of the queries, for checking results with another engine.

Each ``<name>.sql`` file sits in the ``sql`` folder of the package whose code
computes the query of that name. It states in plain SQL (DuckDB dialect) what
the query returns with its default parameters, over views named after the
tables. Queries whose result SQL cannot state exactly have no statement.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("millrace.plans.sql", "millrace.sources.sql", "millrace.operators.sql", "millrace.functions.sql")


def _files() -> dict[str, object]:
    out = {}
    for pkg in PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p
    return out


def names() -> list[str]:
    return sorted(_files())


def load(name: str) -> str:
    return _files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {n: p.read_text() for n, p in sorted(_files().items())}
