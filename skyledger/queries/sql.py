"""Reference DuckDB SQL that the tests use to verify the Spark query results.

Each statement is stored next to its query as ``<name>.sql``. A ``{{other}}`` placeholder expands to the contents of
``other.sql`` in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for ``name`` with all placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
