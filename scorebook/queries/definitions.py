"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements in ``sql`` are written for clarity, not speed, and the tests compare the Spark
results against them. A ``$name`` placeholder expands to the contents of ``name.sql`` in ``sql`` or
``sql/shared``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL and recursively expand its placeholders."""
    query_file = _SQL_DIR / f"{name}.sql"
    sql_file = (
        query_file if query_file.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    )
    template = Template(sql_file.read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            placeholder: load_query_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
