"""Helpers for computing multiple table metrics in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def measure(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute one output row per spec in a single aggregation. Spec values are aggregates or literal labels."""
    row_specs = list(row_specs)
    structs = (F.struct(*map(F.lit, spec.values())) for spec in row_specs)
    return (
        df.agg(F.array(*structs).alias("results"))
        .select(F.inline("results"))
        .toDF(*row_specs[0])
    )


def observe_counts(df: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation of row counts per SQL condition, available after it is written."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        ),
        observation,
    )


def null_count(*columns: str) -> Column:
    """Count the null values across the given columns."""
    return F.expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in columns))


def duplicate_count(key: Sequence[str]) -> Column:
    """Count duplicate rows beyond the first for each key, treating nulls as equal."""
    return F.count("*") - F.count_distinct(F.struct(*key))
