"""Salted joins for skewed keys, and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import deterministic_uniform
from vigilake.sources.workspace import materialize

NUM_SALT_BUCKETS = 256
BROADCAST_VALUES = 1_000_000
# Distinct from the seeds callers use, so their random values are independent of the sample.
SAMPLE_SEED = -1


def _add_salt(rows: DataFrame, spread_by: Column | str) -> DataFrame:
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting on `spread_by` to spread hot keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no extra copies.
    `rows` is read twice.
    """
    salted_df = _add_salt(rows, spread_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def fits_broadcast(df: DataFrame, values_per_row: Column | int = 1) -> bool:
    """Return whether a materialized table is small enough to broadcast, assuming its values are short."""
    return (df.agg(F.sum(F.lit(values_per_row))).first()[0] or 0) <= BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, values_per_row) else df


def broadcast_or_salted_lookup(
    rows: DataFrame, model: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a materialized table with one row per key, broadcasting it if small and salting otherwise."""
    if fits_broadcast(model):
        return rows.join(F.broadcast(model), key, "left")
    return salted_lookup(rows, model, key, spread_by)


def replicated_join(
    rows: DataFrame,
    small_df: DataFrame,
    key: str,
    spread_by: Column | str,
    values_per_row: Column | int = 1,
) -> DataFrame:
    """Inner join to a much smaller materialized table, broadcasting it if it fits or else replicating it per salt.

    Unlike `salted_lookup`, this reads `rows` once, and `small_df` may have several rows per key.
    """
    if fits_broadcast(small_df, values_per_row):
        return rows.join(F.broadcast(small_df), key)
    replicated_df = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return _add_salt(rows, spread_by).join(replicated_df, [key, "_salt"]).drop("_salt")


def hash_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the `limit` rows with the lowest key hashes, independent of partitioning and task retries.

    Intended for narrow rows. A prefilter keeps about twice `limit` rows. Without it, every partition would send its
    own lowest `limit` rows to the single task that selects the final sample.
    """
    sample_score = deterministic_uniform(key, SAMPLE_SEED)
    candidates_df = rows.filter(sample_score * rows.count() < 2 * limit + 100)
    return materialize(candidates_df.orderBy(sample_score, *rows.columns).limit(limit))
