"""Discover the library's queries and the reference SQL that defines their expected results.

A query is a public function of ``(spark, data_dir)`` in a package's ``queries`` module. If it can be expressed in
SQL, its reference implementation is the DuckDB query ``sql/<name>.sql`` in the same package. Reference SQL is
written for readability rather than performance, and the tests validate each query against its reference.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "jobs", "quality", "analytics", "models", "streaming")

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"playframe.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_files() -> dict[str, str]:
    """Return the contents of all SQL files, keyed by name. Some are CTEs shared by several reference queries."""
    sql_dirs = (resources.files(f"playframe.{package}") / "sql" for package in PACKAGES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def build_standalone_sql(sql: str) -> str:
    """Build a single statement over the input tables by recursively inlining ``-- uses:`` dependencies as CTEs."""
    sql_files, ctes = load_sql_files(), {}

    def add_dependencies(query_sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_DIRECTIVE.findall(query_sql))):
            if name not in ctes:
                add_dependencies(sql_files[name])
                ctes[name] = f"{name} AS (\n{sql_files[name]})"

    add_dependencies(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql
