"""Deduplication by key with an explicit ordering.

`dropDuplicates` keeps an arbitrary row, and a window shuffles all duplicates of a key to one task. These
operators use partial aggregation instead, so each task emits one candidate per key however many it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in ascending `order_by` order."""
    return _deduplicate(df, key, order_by, F.min_by)


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key in ascending `order_by` order."""
    return _deduplicate(df, key, order_by, F.max_by)


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key))
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
