"""Reference SQL statements that define each query's result, independently of its Spark code.

Each is stored in the ``sql`` folder next to its query. They target DuckDB in the UTC time zone,
using views named after the tables. The tests compare every query with its reference statement.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement, expanding each ``{{other}}`` include into a subquery."""
    sql = find_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
