"""Reference DuckDB SQL that defines each query's expected result over the delivered tables.

The statements favour clarity over scalability and share no logic with the Spark jobs.
Queries with random or approximate results have no reference SQL.
"""

from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in names if name.endswith(".sql") and name[0] != "_"
    )


def get_query_sql(query_name: str) -> str:
    """Return a query's runnable SQL, including the shared CTEs."""
    return prepend_shared_ctes(_text(query_name))


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as ``facts`` and ``valid_notices``, to a SELECT statement."""
    return f"{_text('_shared')}SELECT * FROM (\n{select_sql}\n)"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
