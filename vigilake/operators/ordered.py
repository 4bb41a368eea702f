"""Running totals, row numbers and ranks over groups that are too large for one task.

A plain window sorts each group in one task. These operators range-partition each group into blocks, apply
the window within each block, and use one summary row per block to carry aggregates into later blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null
from vigilake.operators.shaping import join_lookup, union_all
from vigilake.sources.workspace import materialize

RANK_SALT_BUCKETS = 256


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums and maxima over the rows that precede each row in its group; `order_by` must have no ties.

    `sums` and `maxima` map output columns to source columns. With no preceding rows, a sum is 0 and a
    maximum is null. Blocks are range partitions of roughly equal size, regardless of skew. They are
    materialized to shared storage because their sampled bounds would change on recomputation.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    source_columns = {
        name: F.col(source) for name, source in {**sums, **maxima}.items()
    }
    blocks_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    blocks_df = blocks_df.withColumns({**source_columns, "_is_row": F.lit(True)})

    block_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = blocks_df.groupBy(*by, "_block").agg(
        *(
            agg_func(agg_func(name)).over(block_window).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    # The carryover row sorts first in its block, so the window includes it without a join.
    row_window = Window.partitionBy(*by, "_block").orderBy("_is_row", *order_by)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        name: agg_func(name).over(row_window) for name, agg_func in agg_funcs.items()
    }
    cumulative_df = (
        union_all([blocks_df, carryover_df])
        .withColumns(running_aggs)
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
    return cumulative_df.withColumns({name: zero_if_null(name) for name in sums})


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global, consecutive row number starting at 1."""
    numbered_df = with_preceding_aggregates(
        df.withColumn("_one", F.lit(1)), [], order_by, sums={output_column: "_one"}
    )
    return numbered_df.withColumn(output_column, F.col(output_column) + 1).drop("_one")


def with_ranks(
    df: DataFrame, by: Sequence[str], rank_columns: Mapping[str, str]
) -> DataFrame:
    """Add descending ranks: 1 plus the number of rows in the group with a greater value, or null for nulls.

    `rank_columns` maps output columns to the columns to rank. Ties are aggregated first, so a frequent value
    is ranked only once. Its rank is replicated for each salt among its rows, which spreads hot keys and
    nulls across many join tasks.
    """
    ranked_df = salted_df = materialize(
        df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(RANK_SALT_BUCKETS))
        )
    )
    for output_column, value_column in rank_columns.items():
        per_value = salted_df.filter(F.col(value_column).isNotNull()).groupBy(
            *by, value_column
        )
        ties_df = per_value.agg(
            F.count("*").alias("_ties"), F.collect_set("_salt").alias("_salts")
        )
        cumulative_df = with_preceding_aggregates(
            ties_df, by, [F.desc(value_column)], sums={"_above": "_ties"}
        )
        lookup_df = cumulative_df.select(
            *by,
            value_column,
            F.explode("_salts").alias("_salt"),
            (F.col("_above") + 1).alias(output_column),
        )
        ranked_df = join_lookup(ranked_df, lookup_df, [*by, value_column, "_salt"])
    return ranked_df.drop("_salt")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    numbered_df = df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return numbered_df.filter(F.col(output_column) <= limit)
