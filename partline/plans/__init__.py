"""Whole jobs: each takes ``(spark, root)``, reads the tables stored under
``root`` and returns a DataFrame.  Where a job's answer can also be stated
as plain SQL over the same tables, that SQL sits beside it as
``<job>.sql`` and the tests compare the two."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """SQL text of ``<name>.sql`` in this package."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL beside them."""
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
