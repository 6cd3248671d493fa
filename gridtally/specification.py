"""Reference implementations of the named queries, in DuckDB SQL over the warehouse tables.

Each is stored next to its query as `<query>.sql`. They favour clarity over scalability, share no
code with the Spark jobs, and provide the expected results for the tests.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_VIEWS = _PACKAGE / "shared_views.sql"


def specified_queries() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return sorted(
        path.stem for path in _PACKAGE.rglob("*.sql") if path != _SHARED_VIEWS
    )


def specification_sql(name: str) -> str:
    """Return the reference SQL for the named query as one self-contained statement."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return with_shared_views(path.read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return (
        f"{_SHARED_VIEWS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"
    )
