"""Exact, deterministic and stratified train/test split."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vigilake.ml.features import TARGET
from vigilake.schemas import REPORT_ID

SEED = 42
TEST_ONE_IN = 5


def draw(seed: int = SEED) -> Column:
    """Hash the report ID into a pseudorandom split key that is stable across runs and partitionings."""
    return F.sha2(F.concat(F.lit(f"{seed}|"), REPORT_ID), 256)


@dataclass(frozen=True)
class Holdout:
    """Feature rows with a `split_name` of `train` or `test`, plus total and serious row counts per split."""

    rows: DataFrame
    sizes: dict[str, int]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'").drop("split_name")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_name = 'test'").drop("split_name")


def _bucket(key_column: str) -> Column:
    """Assign a split key to one of fewer than 6,000 range buckets, which narrow near the expected test cutoff.

    The actual cutoff converges on the expected one as the row count grows, so the bucket containing it stays
    small: about a thousand rows out of a hundred billion.
    """
    distance = f"(double(conv(left({key_column}, 12), 16, 10)) / pow(16, 12) - 1 / {TEST_ONE_IN}) * 1e12"
    return F.expr(f"floor(100 * sign({distance}) * log1p(abs({distance})))")


def _nth_split_key(keys_df: DataFrame, buckets: Sequence[Row], place: int) -> str:
    """Return the split key at 1-based rank `place`, or an empty string if there are none. Sorts at most one bucket."""
    for bucket in buckets:
        if place == bucket.size:
            return bucket.last_lot
        if place < bucket.size:
            bucket_df = keys_df.filter(
                F.col("lot").between(bucket.first_lot, bucket.last_lot)
            )
            return bucket_df.orderBy("lot").offset(place - 1).first().lot
        place -= bucket.size
    return ""


def split_holdout(features: DataFrame, seed: int = SEED) -> Holdout:
    """Hold out the 20% of each class (rounded up) with the lowest split keys, without shuffling feature rows."""
    keys_df = features.select(TARGET, draw(seed).alias("lot"))
    per_bucket = keys_df.groupBy(TARGET, _bucket("lot").alias("bucket"))
    bounds = F.min("lot").alias("first_lot"), F.max("lot").alias("last_lot")
    histogram = sorted(per_bucket.agg(F.count("*").alias("size"), *bounds).collect())

    class_counts = []
    test_counts = []
    test_cutoffs = []
    for label in (0, 1):
        buckets = [bucket for bucket in histogram if bucket[TARGET] == label]
        class_counts.append(sum(bucket.size for bucket in buckets))
        test_counts.append(math.ceil(class_counts[label] / TEST_ONE_IN))
        test_cutoffs.append(
            _nth_split_key(
                keys_df.filter(F.col(TARGET) == label), buckets, test_counts[label]
            )
        )
    sizes = {
        "train_rows": sum(class_counts) - sum(test_counts),
        "train_serious": class_counts[1] - test_counts[1],
        "test_rows": sum(test_counts),
        "test_serious": test_counts[1],
    }
    in_test = draw(seed) <= F.get(F.lit(test_cutoffs), TARGET)
    return Holdout(
        features.withColumn("split_name", F.when(in_test, "test").otherwise("train")),
        sizes,
    )
