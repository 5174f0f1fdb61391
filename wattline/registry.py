"""Registry of queries by name and the reference SQL that defines their expected results.

A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. The
SQL uses the DuckDB dialect and lives in the package's ``sql`` folder. It is written for clarity
rather than scale, and the tests validate the Spark results against it.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "market_files",
    "warehouse",
    "plans",
    "quality",
    "analysis",
    "streaming",
    "forecasting",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name, in definition order."""
    module = import_module(f"wattline.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (resources.files(f"wattline.{package}") / "sql" for package in PACKAGES)
    files = (file for folder in folders if folder.is_dir() for file in folder.iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_sql_dependencies(name: str) -> list[str]:
    """Return the transitive ``-- uses:`` dependencies in topological order, then ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_sql_dependencies(dep)
                ),
                name,
            ]
        )
    )


def get_plain_sql(name: str) -> str | None:
    """Return the query's reference SQL as one statement over the delivered tables, if defined."""
    if name not in _load_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_sql_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
