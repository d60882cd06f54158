"""Reference queries for the jobs, written in DuckDB SQL over views named after the tables.

The tests compare the result of NAME.sql with the output of the job of that name. A first line such
as ``-- uses: pairs, champion AS model`` declares dependencies in ``shared/``, which become common
table expressions (CTEs) named after the file or its AS alias.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def _resolve_dependencies(path: Path, ctes: dict[str, str]) -> str:
    """Add a file's dependencies to ``ctes`` in topological order and return its own SQL."""
    text = path.read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(text):
        for dependency in uses_match[1].split(", "):
            name, _, alias = dependency.partition(" AS ")
            sql = _resolve_dependencies(_SQL_DIR / "shared" / f"{name}.sql", ctes)
            ctes.setdefault(alias or name, sql)
    return _USES_PATTERN.sub("", text)


def load_statement(name: str) -> str:
    """Load a job's SQL statement with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(_SQL_DIR / f"{name}.sql", ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def load_statements() -> dict[str, str]:
    """Load all available SQL statements, keyed by job name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
