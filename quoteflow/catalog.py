"""Discover the named queries and load the reference SQL available for most of them.

The SQL is stored next to each package's code and uses the DuckDB dialect. It serves as a readable specification
and test oracle; unlike the Spark code, it is not optimized for scale.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "layers",
    "plans",
    "dashboard",
    "quality",
    "prices",
    "alerts",
    "market",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"quoteflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL."""
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables.

    Files listed in a ``-- uses:`` line become common table expressions. An ``{other}`` placeholder expands to that
    file's full statement, which reads from the ``bronze`` relation in scope at that point.
    """
    return _expand_sql(name, skip=None)


def _expand_sql(name: str, skip: str | None) -> str:
    ctes = [
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in dict.fromkeys(_steps(name))
        if step != skip
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\{(\w+)\}", lambda match: _expand_sql(match[1], skip="bronze"), statement
    )


def _steps(name: str) -> list[str]:
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _load_sql_files()[name], flags=re.MULTILINE
    )
    return [
        *(
            step
            for line in uses_lines
            for dependency in line.split(", ")
            for step in _steps(dependency)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
