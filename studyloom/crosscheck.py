"""DuckDB reference queries for testing job output, written independently of the Spark code.

Each ``sql/<name>.sql`` file next to the jobs contains one query over the landed tables. Header comments list its
dependencies on other files (``-- uses:``) and the job's columns that cannot be expressed in SQL (``-- omits:``).
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Macros for the SQL files: ``@name(argument)`` expands to the template below, with ``#`` replaced by the argument.
_SQL_MACROS = {
    "json": "(CASE WHEN json_valid(#) THEN CAST(# AS JSON) END)",
    "payload": "(CASE WHEN json_exists(#, '$.data') THEN (# -> '$.data') ELSE # END)",
    "elements": "coalesce(json_extract(#, '$[*]'), [])",
    "string": "(CASE WHEN json_type(#) = 'VARCHAR' THEN json_extract_string(#, '$') END)",
    "blank": "(CASE WHEN json_type(#) IS NULL THEN '' ELSE json_extract_string(#, '$') END)",
    "digits": "regexp_replace(#, '[^0-9]', '', 'g')",
    "us_date": r"CAST(try_strptime(regexp_extract(#, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y') AS DATE)",
    "iso_date": (
        r"CAST(try_strptime(regexp_extract(#, '^\d{4}(-\d\d?){0,2}$'), ['%Y-%m-%d', '%Y-%m', '%Y']) AS DATE)"
    ),
    "latest": (
        "(SELECT * FROM # QUALIFY row_number() OVER "
        "(PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1)"
    ),
}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def omitted_columns(name: str) -> list[str]:
    """Return the job's output columns that its reference query omits."""
    return _parse_header(_SQL_FILES[name].read_text(), "omits")


def covers_all_columns(name: str) -> bool:
    """Return whether the job has a reference query that covers all its output columns."""
    return name in _SQL_FILES and not omitted_columns(name)


def render_sql(name: str) -> str:
    """Render the named reference query as a self-contained SQL statement."""
    return complete(_SQL_FILES[name].read_text())


def complete(query: str) -> str:
    """Prepend the query's transitive ``-- uses:`` dependencies as CTEs and expand all macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _parse_header(sql, "uses"):
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text()
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": query}.items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM result"
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]].replace("#", match[2]),
        statement,
    )


def _parse_header(sql: str, label: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.*)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
