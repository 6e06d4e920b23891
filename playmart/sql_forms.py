"""Reference DuckDB SQL for the queries, stored in each package's ``sql`` folder.

The SQL favours clarity over speed, and the tests compare the Spark jobs' results against it.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    (file,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return file.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    refs = [
        ref
        for line in _USES_PATTERN.findall(_read_sql(name))
        for ref in line.split(", ")
    ]
    return list(
        dict.fromkeys(dep for ref in refs for dep in [*_resolve_dependencies(ref), ref])
    )


def build_sql_query(name: str) -> str:
    """Return the query in ``<name>.sql``, with its ``-- uses:`` dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
