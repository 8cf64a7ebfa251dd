"""Load the DuckDB SQL statements stored alongside the query modules."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def duckdb_sql(query: Callable) -> str | None:
    """Return the DuckDB equivalent of a query, or None if it has no SQL file.

    The statement reads from views named after the tables and omits columns with unspecified values, such as generated
    names. A ``-- include NAME`` line expands to the common table expressions in this folder's ``NAME.sql``.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path, set()) if path.exists() else None


def _expand_includes(path: Path, included: set[str]) -> str:
    def resolve_include(match: re.Match) -> str:
        if match[1] in included:
            return ""
        included.add(match[1])
        return _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql", included)

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text(encoding="utf-8"))
