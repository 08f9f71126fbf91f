"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the job of that name from
the raw tables.  Shared steps live in ``sql/_<step>.sql`` files holding one
common-table-expression body each; a file lists the steps it needs on its
first line as ``-- uses: step, step``.  The steps are prepended as a ``WITH``
clause in the order listed.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [s.strip() for s in first[len("-- uses:"):].split(",") if s.strip()]
    return []


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for the job ``name``."""
    body = _read(name)
    steps: list[str] = []

    def add(step: str) -> None:
        if step in steps:
            return
        for dep in _uses(_read("_" + step)):
            add(dep)
        steps.append(step)

    for s in _uses(body):
        add(s)
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read('_' + s).strip()}\n)" for s in steps)
    return f"WITH {ctes}\n{body.strip()}"


def all_reference_sql() -> dict[str, str]:
    """Every job that has a reference statement, by name."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {n: reference_sql(n) for n in names}
