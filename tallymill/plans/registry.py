"""Discovery of named queries and their SQL statements."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

AREAS = [
    "ingest",
    "metering",
    "pricing",
    "invoicing",
    "revenue",
    "usage",
    "live",
    "estimates",
]

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every `.sql` file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in AREAS
        for file in files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }


def build_sql_statement(name: str) -> str:
    """Build a self-contained DuckDB statement with a SQL file and its `Uses` dependencies as CTEs.

    `x AS y` on the `Uses` line includes file x under the alias y. The statement expects a UTC
    session with the data folder's tables registered as views of the same names.
    """
    ctes: dict[str, str] = {}

    def add_cte(entry: str) -> None:
        file_name, _, alias = entry.partition(" AS ")
        sql = sql_files()[file_name]
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or file_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
