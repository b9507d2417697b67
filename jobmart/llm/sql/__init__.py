"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the query function with the given name."""
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
