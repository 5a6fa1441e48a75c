"""Discover named queries and load the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import orbitrail
from orbitrail import models, plans, streaming

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all telemetry functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return dict(sorted(queries.items()))


def load_sql_statement(name: str) -> str | None:
    """Load the DuckDB statement ``<name>.sql``, recursively expanding ``${other}`` includes.

    Each SQL file lives next to the code it describes. The statements are simple reference implementations,
    not tuned for scale, over views named after a capture's tables. Tests compare job output against them.
    """
    path = next(Path(orbitrail.__file__).parent.rglob(f"{name}.sql"), None)
    return path and _INCLUDE_PATTERN.sub(
        lambda match: load_sql_statement(match[1]), path.read_text("utf-8")
    )
