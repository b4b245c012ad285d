"""Reference DuckDB SQL for the queries. The tests compare each query's result with that of its reference SQL.

The SQL for `package.queries.name` is in `package/sql/name.sql`. It may use `$fragment` to include
`operators/sql/fragments/fragment.sql`.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


class _FragmentLoader(dict):
    def __missing__(self, name: str) -> str:
        path = files("searchperf.operators") / "sql" / "fragments" / f"{name}.sql"
        return Template(path.read_text(encoding="utf-8").strip()).substitute(self)


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    path = files(package) / "sql" / f"{query.__name__}.sql"
    if not path.is_file():
        return None
    return Template(path.read_text(encoding="utf-8")).substitute(_FragmentLoader())
