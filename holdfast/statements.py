"""Reference SQL queries defining each job's expected output, stored in ``.sql`` files next to the jobs.

The queries target DuckDB and favor clarity over performance. Tests compare each job's output
with its reference query. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its subquery placeholders."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
