"""Discovery of named queries and their independent DuckDB SQL reference implementations."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from starcast import plans

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Check whether a ``.sql`` file exists for ``name``."""
    return name in _load_sql_files()


def build_equivalent_sql(name: str) -> str:
    """Build one SQL statement over the input tables, inlining referenced SQL files as CTEs."""
    sql_by_name = _load_sql_files()
    ordered_names: dict[str, None] = {}

    def visit(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ordered_names:
                visit(dependency)
        ordered_names[cte_name] = None

    visit(name)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in resources.files(plans).iterdir()
        if package.is_dir()
        for file in package.iterdir()
        if file.name.endswith(".sql")
    }
