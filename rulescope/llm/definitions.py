"""Brute-force DuckDB SQL over the input tables, for the corpus queries expressible in SQL."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the SQL statement for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
