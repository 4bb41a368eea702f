"""Query discovery. A query is a function that takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "surveillance",
    "care",
    "reports",
    "streaming",
    "quality",
    "ml",
    "analytics",
    "serving",
    "plans",
)


def _is_query(func: Callable[..., object]) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries() -> dict[str, Query]:
    """Every query under its name, such as `analytics.region_forecast`."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"vigilake.{package}.queries")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if (
                func.__module__ == module.__name__
                and not name.startswith("_")
                and _is_query(func)
            ):
                queries[f"{package}.{name}"] = func
    return queries


def query_named(name: str) -> Query:
    """Look up a query by its qualified name."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query named {name!r}")
    return queries[name]
