"""Reference SQL for queries whose result plain SQL can state.

Each ``NAME.sql`` file computes what the query of the same name returns, over
the tables registered as views under their own names. The tests run them on
DuckDB and compare the results with the Spark plans.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def text(name: str) -> str:
    with open(os.path.join(_DIR, name + ".sql"), encoding="utf-8") as f:
        return f.read()
