"""Reference SQL for cross-checking the library's results against a second engine.

Each result expressible in SQL has a DuckDB query next to its module, written for clarity rather
than speed. Queries reference source tables by name and other queries as `{{name}}`.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the named SQL statement with all subqueries expanded."""
    for path in Path(__file__).parent.glob(f"*/{name}.sql"):
        return expand_subqueries(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_subqueries(template: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
