"""SQL statements (DuckDB dialect) of what the jobs return, where plain SQL can state it.

Each ``kalaplan/jobs/sql/<name>.sql`` computes what the job ``<name>`` returns
for its default parameters, over the source tables registered as views under
their table names. The tests compare the Spark jobs with these statements.
A ``{name}`` in a statement stands for the table expressions in ``shared/<name>.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "jobs", "sql")


def _text(*path: str) -> str:
    with open(os.path.join(SQL_DIR, *path), encoding="utf-8") as f:
        return f.read()


def statement(name: str) -> str:
    return re.sub(r"\{([a-z]\w+)\}", lambda m: _text("shared", f"{m[1]}.sql").rstrip(), _text(f"{name}.sql"))


def all_queries() -> dict[str, str]:
    return {n[:-4]: statement(n[:-4]) for n in sorted(os.listdir(SQL_DIR)) if n.endswith(".sql")}
