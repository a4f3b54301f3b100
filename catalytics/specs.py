"""Independent DuckDB reference SQL that tests use to verify the results of exact queries.

A query's reference SQL is stored in ``sql/<query name>.sql`` next to its module and refers to the
tables of a data folder by name. ``{{package/name}}`` includes another SQL file as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def spec_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no single correct result (e.g. a model)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return (
            "(\n"
            + _expand_includes(_LIBRARY / match[1] / "sql" / f"{match[2]}.sql")
            + ")"
        )

    return _INCLUDE.sub(resolve_include, path.read_text(encoding="utf-8"))
