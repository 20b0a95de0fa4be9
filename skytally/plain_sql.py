"""Reference implementations of the queries in plain SQL.

The statements target DuckDB, read the input tables as views and assume the default configuration. They use the most
direct approach, including all-pairs joins and recursion, so they serve as both a specification and a test oracle.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# A {{name}} placeholder in a statement expands to the contents of name.sql, resolved relative to this directory.
_COMMON_SQL_DIR = Path(__file__).parent / "plans" / "common"


def load_query_sql(query: Callable) -> str | None:
    """Load the SQL file named after ``query`` from its module's directory, or return ``None`` if it does not exist."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None


def _expand_includes(sql_path: Path) -> str:
    sql = sql_path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{([\w./]+)}}",
        lambda match: _expand_includes(_COMMON_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
