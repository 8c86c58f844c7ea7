"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They specify a query's expected output without
optimizing for scale, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

# A `{{name}}` placeholder expands to the named definition as a subquery.
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions() -> dict[str, str]:
    """Load all definitions by name, expanded into standalone statements over the input tables."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(
            lambda match: f"({expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
