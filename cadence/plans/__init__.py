"""The queries of the library, each a function of ``(spark, folder)``.

Beside the modules, ``<query>.sql`` files state in plain SQL (DuckDB
dialect, over the raw tables registered as views under their own names)
what a deterministic query returns. They are written from the
definitions, independently of the Spark plans, and the tests compare the
two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def definition_sql(name: str) -> str:
    """The SQL definition of query ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return f.read()


def definition_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
