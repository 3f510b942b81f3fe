"""Reference SQL definitions of the jobs.

Each definition expresses a job's result in DuckDB SQL, favoring clarity over scalability (row-by-row recursion,
all-pairs joins). Definitions serve as documentation and as independent test oracles; jobs never run them.
The files live in the `sql` folder next to the jobs, with shared CTEs in `sql/parts`. A first line such as
`-- uses: a, b as c` declares a file's dependencies and their optional aliases.
"""

from importlib.resources import files

SQL_FOLDERS = [
    files(package) / folder
    for package in ("barsignals.plans", "barsignals.streaming")
    for folder in ("sql", "sql/parts")
]
USES_PREFIX = "-- uses: "


def build_sql_definition(name: str) -> str | None:
    """Build a job's self-contained reference query over the input tables, or None if it has no fixed result."""
    if _read_sql_file(name) is None:
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _resolve_query_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_query_dependencies(name: str) -> dict[str, str]:
    """Return a query and its transitive dependencies, keyed by CTE name, in dependency order."""
    query, ctes = _read_sql_file(name), {}
    first_line = query.partition("\n")[0]
    for dependency in (
        first_line.removeprefix(USES_PREFIX).split(", ")
        if first_line.startswith(USES_PREFIX)
        else []
    ):
        source, _, alias = dependency.partition(" as ")
        ctes |= _resolve_query_dependencies(source)
        if alias:
            ctes[alias] = f"SELECT * FROM {source}\n"
    return ctes | {name: query}


def _read_sql_file(name: str) -> str | None:
    paths = [
        folder / f"{name}.sql"
        for folder in SQL_FOLDERS
        if (folder / f"{name}.sql").is_file()
    ]
    return paths[0].read_text(encoding="utf-8") if paths else None
