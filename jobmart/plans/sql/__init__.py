"""Reference implementations of the exact (non-approximate) queries in plain DuckDB SQL.

The statements favor readability over speed, and the tests validate the Spark queries against them.
They read the input tables by name and may use the CTEs in ``_shared.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference statement."""
    names = (
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if not name.startswith("_"))


def _text(name: str) -> str:
    return _SQL_DIR.joinpath(f"{name}.sql").read_text("utf-8")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` to form a self-contained statement."""
    return f"{_text('_shared')}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load a query's reference statement, including the shared CTEs."""
    return with_shared_ctes(_text(name))
