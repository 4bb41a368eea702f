"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def encode_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for each element of an array."""
    return F.transform(F.array(value), func)[0]


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53


def packed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` alongside all input columns, which are nested in a `row` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct and add the result columns, replacing any columns of the same name."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_columns
            | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )
