"""Registry of named queries and their Spark-independent DuckDB reference SQL."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "sources operators plans reports audits masterdata models streaming".split()


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module, keyed by ``package.function``."""
    modules = {
        name: importlib.import_module(f"shelfscope.{name}.queries")
        for name in _PACKAGES
    }
    return {
        f"{package}.{name}": query
        for package, module in modules.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Read ``sql/<function name>.sql`` from the query's package, or return None if missing."""
    return read_sql_file(query.__module__.split(".")[1], query.__name__)


def read_sql_file(package: str, name: str) -> str | None:
    """Read ``sql/<name>.sql`` from the given package, or return None if missing."""
    sql_file = files(f"shelfscope.{package}") / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
