"""DuckDB SQL reference implementations of the built-in queries, over views of the input tables.

The tests compare each query with its reference SQL. A ``{{name}}`` placeholder includes another
SQL file from this folder or from ``parts``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)

SQL_QUERY_NAMES = sorted(
    file.name[:-4] for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
)


def load_sql(name: str) -> str:
    """Load a query's SQL and recursively expand its placeholders."""
    folder = _SQL_DIR if name in SQL_QUERY_NAMES else _SQL_DIR / "parts"
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql(match[1])}", template)
