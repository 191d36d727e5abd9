"""Reference SQL statements, in DuckDB's dialect, that define each job's expected output.

They are stored next to the jobs as ``<name>.sql``, read the landed tables as views, and share no
code with Spark, so they can validate a job on any dataset that fits on one machine. A ``${name}``
placeholder expands to the job parameter of that name, or else to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_statement(name: str, **params: str) -> str:
    """Render a statement as executable SQL, substituting parameters and referenced statements."""

    def resolve_placeholder(match: re.Match) -> str:
        if match[1] in params:
            return "'" + params[match[1]].replace("'", "''") + "'"
        return f"(\n{render_statement(match[1], **params)})"

    return re.sub(
        r"\$\{(\w+)\}",
        resolve_placeholder,
        statement_files()[name].read_text(encoding="utf-8"),
    )
