"""Projection, union and join helpers for building query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a plain column's expression into every downstream filter on it, repeating work
    such as JSON parsing. A single-element generator acts as an optimization barrier to prevent this.
    """
    return rows.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join to a lookup table with one row per join key, using null-safe equality.

    Spark broadcasts the lookup if its runtime size is small enough, and otherwise splits skewed partitions.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        F.expr(f"{name} <=> {alias}") for name, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
