"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour clarity over scalability, and the tests compare each query with its definition.
``${name}`` in a file expands to the definition of that name, as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def get_sql_definition(name: str) -> str:
    """Load and expand the named SQL definition, which reads views named after the data tables."""
    template = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
