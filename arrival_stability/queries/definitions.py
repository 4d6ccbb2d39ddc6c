"""Reference implementations of the queries in DuckDB SQL. The tests compare each query against its reference.

The SQL favors clarity over scalability, using whole-series windows, cross joins and exact percentiles.
A `${name}` placeholder in a SQL file expands to the statement in `name.sql`.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the SQL with placeholders expanded recursively. It references the exported tables by name."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
