"""Plain SQL definitions of the queries, run in DuckDB over views named after the input tables."""

from importlib import resources

_USES_PREFIX = "-- uses:"


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    sql_dir = resources.files(__package__) / "sql"
    return sorted(file.name.removesuffix(".sql") for file in sql_dir.iterdir())


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs.

    A SQL file declares its dependencies on a line that starts with ``-- uses:``.
    """
    sql_by_name = {}
    _collect_ctes(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_ctes(name: str, sql_by_name: dict[str, str]) -> None:
    if name in sql_by_name:
        return
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _collect_ctes(dependency.strip(), sql_by_name)
    sql_by_name[name] = sql
