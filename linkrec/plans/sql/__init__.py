"""DuckDB statements that state what some jobs return, over the same tables.

Each ``NAME.sql`` file computes the result of the job of that name from the
input tables registered as views under their own names.  They serve as
independent checks of the Spark plans, never as the implementation.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
