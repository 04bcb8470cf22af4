"""Read the reference ``.sql`` files that define the expected query results.

They are plain DuckDB SQL over the input tables, written for clarity rather than scale, and the tests compare
query output against them. ``${name}`` is a placeholder for the shared definition in ``terms/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_TERMS_DIR = Path(__file__).parent / "terms"


def expand_terms(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its shared definition, in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({expand_terms((_TERMS_DIR / f'{match[1]}.sql').read_text())})",
        sql,
    )


def read_query_sql(query: Callable) -> str | None:
    """Read and expand ``<query name>.sql`` from the query module's directory, or return None if it is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_terms(path.read_text()) if path.exists() else None
