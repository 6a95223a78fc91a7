"""DuckDB SQL that states what some queries return, for testing them.

Each statement lives in ``pacekit/plans/sql/<query>.sql`` beside the job that
computes it, and reads the tables as views named after them. A statement may use
the flat activities or athletes statement as a subquery by writing its name in
braces.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


# Statements that others use as subqueries, written {name} in their text.
SHARED = ("flatten_activities", "flatten_athletes", "response_status_filter")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def oracle_queries() -> dict[str, str]:
    shared = {n: "(" + _read(n) + ")" for n in SHARED}
    out = {}
    for file in sorted(os.listdir(SQL_DIR)):
        if file.endswith(".sql"):
            text = _read(file[:-4])
            for n, sql in shared.items():
                text = text.replace("{" + n + "}", sql)
            out[file[:-4]] = text
    return out
