"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each query lives in ``sql/<name>.sql`` in its package and reads views named after the datasets.
A ``{{name}}`` placeholder expands to the shared subquery in ``daybook/sql/<name>.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_sql_queries() -> dict[str, str]:
    """Return the fully expanded SQL of every query that has a SQL file, keyed by query name."""
    return {
        path.stem: _read_sql_file(path)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the matching shared subquery."""
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: f"({_read_sql_file(_PACKAGE_DIR / 'sql' / f'{match[1]}.sql')})",
        sql,
    )


def _read_sql_file(path: Path) -> str:
    return expand_subqueries(path.read_text(encoding="utf-8"))
