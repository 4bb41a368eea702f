"""Size-balanced sharding, where each shard is a leaf of a k-d tree over document metadata.

Each node is split on its widest dimension at the byte-weighted median, so a shard covers a compact range of
metadata values. The tree is built level by level. Exact medians for a level are computed together by refining
distributed histograms. Only one row per node is collected to the driver; texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType, StructField, StructType

from vigilake.llm.columns import packed, unpack_with_results, encode_utf8
from vigilake.llm.joins import salted_lookup
from vigilake.operators.ordered import with_preceding_aggregates
from vigilake.sources.workspace import create_literal_df, materialize

ROW_OVERHEAD_BYTES = 8
COORDINATE_BITS = 20
TIEBREAKER_BITS = 42
HISTOGRAM_BINS = 4096
PIECES_PER_SHARD = 50


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    """Cast numeric values to double (null if not finite), and hash other types so equal values stay together."""
    if not isinstance(data_type, NumericType):
        return F.xxhash64(value).cast("double")
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _scale_to_grid(axis: str, low: float | None, high: float | None) -> Column:
    """Min-max scale a coordinate to the integer grid so widths are comparable across axes. Nulls sort first."""
    if low == high:
        return F.lit(0).cast("long")
    normalized = (F.col(axis) / 2 - low / 2) / (high / 2 - low / 2)
    return F.coalesce(F.floor(normalized * (2**COORDINATE_BITS - 2)) + 1, F.lit(0))


def _join_node_values(
    points: DataFrame, nodes: Sequence[Sequence[int]], *columns: str
) -> DataFrame:
    """Broadcast join per-node values to the points. There are never more nodes than shards."""
    schema = StructType([StructField(name, LongType()) for name in ("shard", *columns)])
    return points.join(
        F.broadcast(create_literal_df(points.sparkSession, nodes, schema)),
        "shard",
        "left",
    )


def _split_key() -> Column:
    return F.get("keys", F.col("axis").cast("int"))


def _compute_initial_ranges(
    points: DataFrame, leaf_counts: Mapping[int, int], num_axes: int
) -> list[tuple[int, ...]]:
    """Return each non-leaf node's widest axis, its key range on that axis, and the target bytes for its left child."""
    keys = [F.col("keys")[axis] for axis in range(num_axes)]
    bounding_boxes = points.groupBy("shard").agg(
        F.sum("size"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    ranges = []
    for shard, size, lows, highs in bounding_boxes.collect():
        if leaf_counts[shard] > 1:
            axis = max(range(num_axes), key=lambda axis: highs[axis] - lows[axis])
            ranges.append(
                (
                    shard,
                    axis,
                    lows[axis],
                    highs[axis],
                    size * (leaf_counts[shard] // 2) // leaf_counts[shard],
                )
            )
    return ranges


def _narrow_ranges(points: DataFrame, ranges: Sequence[Sequence[int]]) -> list[Row]:
    """Narrow each node's range to the histogram bin where the cumulative bytes reach the target."""
    keyed_points = _join_node_values(
        points, ranges, "axis", "low", "high", "wanted"
    ).withColumn("key", _split_key())
    bins = (
        keyed_points.filter("key BETWEEN low AND high")
        .groupBy(
            "shard",
            "axis",
            "wanted",
            F.expr(f"(key - low) div ((high - low) div {HISTOGRAM_BINS} + 1)"),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("size")
    candidate_bins = bins.select(
        "shard",
        "axis",
        "low",
        "high",
        (F.col("wanted") - preceding_bytes).alias("wanted"),
        "size",
    )
    return candidate_bins.filter("wanted > 0 AND wanted <= size").collect()


def _compute_weighted_medians(
    points: DataFrame, ranges: Sequence[Sequence[int]]
) -> list[tuple[int, int, int]]:
    """Return each node's split axis and the inclusive upper bound on its left child's keys.

    The median point is assigned to whichever side gives the better balance.
    """
    splits = []
    while ranges:
        bins = _narrow_ranges(points, ranges)
        splits += [
            (row.shard, row.axis, row.low - (2 * row.wanted < row.size))
            for row in bins
            if row.low == row.high
        ]
        ranges = [
            (row.shard, row.axis, row.low, row.high, row.wanted)
            for row in bins
            if row.low < row.high
        ]
    return splits


def _split_into_leaves(points: DataFrame, shards: int, num_axes: int) -> DataFrame:
    """Build the k-d tree and add each point's `shard`. A node is identified by the index of its first leaf."""
    points = points.withColumn("shard", F.lit(0).cast("long"))
    leaf_counts = {0: shards}
    for _ in range((shards - 1).bit_length()):
        medians = _compute_weighted_medians(
            points, _compute_initial_ranges(points, leaf_counts, num_axes)
        )
        splits = [
            (shard, axis, threshold, shard + leaf_counts[shard] // 2)
            for shard, axis, threshold in medians
        ]
        for shard, _, _, right in splits:
            leaf_counts[shard], leaf_counts[right] = (
                right - shard,
                shard + leaf_counts[shard] - right,
            )
        child_node = F.when(_split_key() > F.col("cut"), F.col("right")).otherwise(
            F.col("shard")
        )
        points = (
            _join_node_values(points, splits, "axis", "cut", "right")
            .withColumn("shard", child_node)
            .drop("axis", "cut", "right")
        )
    return points


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Drop `text` and add `size`, `shard` and `slot` (consecutive from 0 within each shard, ordered by `doc_id`).

    Specify either `target_bytes` per shard or the number of `shards`. A node with an odd number of leaves is split
    at the corresponding quantile. `size` is the text's UTF-8 byte length (0 if null) plus 8.

    Duplicate texts form a single point at their minimum coordinates and share a shard. A group larger than both the
    largest document and 1/50 of a shard is salted by id into adjacent points so it can be split across shards.
    Ties in a dimension are broken by a hash of the text, and null or infinite numbers sort first. Duplicate rows
    and null ids each get a slot. Documents are never split, so an oversized document or a table with few rows can
    leave shards empty. Output columns overwrite input columns of the same name.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target_bytes or a number of shards"
        )
    data_types = [field.dataType for field in docs.select(*dimensions).schema]
    dimension_cols = [
        F.col(value) if isinstance(value, str) else value for value in dimensions
    ]
    axes = {
        f"axis_{i}": _to_coordinate(value, data_type)
        for i, (value, data_type) in enumerate(zip(dimension_cols, data_types))
    }
    metadata_df = packed(
        docs,
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.xxhash64("text").alias("group"),
        *(value.alias(axis) for axis, value in axes.items()),
    )
    metadata_df = materialize(
        metadata_df.withColumn("row", F.col("row").dropFields("text"))
    )
    extents = [F.array(F.min(axis), F.max(axis)) for axis in axes]
    total_bytes, max_doc_bytes, *ranges = metadata_df.agg(
        F.sum("size"), F.max("size"), *extents
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)
    piece_bytes = max(
        max_doc_bytes or 1, (total_bytes or 0) // (shards * PIECES_PER_SHARD)
    )

    groups = metadata_df.groupBy("group").agg(
        F.ceil(F.sum("size") / piece_bytes).alias("pieces"),
        *(
            F.min(_scale_to_grid(axis, *extent)).alias(axis)
            for axis, extent in zip(axes, ranges)
        ),
    )
    coordinates_df = salted_lookup(
        metadata_df.drop(*axes), groups, "group", spread_by="doc_id"
    )
    tiebreaker = F.shiftrightunsigned("group", 64 - TIEBREAKER_BITS) + F.pmod(
        F.xxhash64("doc_id"), "pieces"
    )
    keys = F.array(*(F.shiftleft(axis, TIEBREAKER_BITS) + tiebreaker for axis in axes))
    points = materialize(
        coordinates_df.select("row", "doc_id", "size", keys.alias("keys"))
    )

    sharded_df = _split_into_leaves(points, shards, len(axes)).withColumn(
        "one", F.lit(1)
    )
    numbered_df = with_preceding_aggregates(
        sharded_df, ["shard"], ["doc_id", "keys"], sums={"slot": "one"}
    )
    return unpack_with_results(
        numbered_df,
        {
            "size": F.col("size"),
            "shard": F.col("shard").cast("int"),
            "slot": F.col("slot"),
        },
    )


def write_shards(docs: DataFrame, assignments: DataFrame, location: str) -> None:
    """Write the documents as Parquet to a new location, partitioned by `shard` and sorted by `doc_id`.

    Rows with the same id are all written to the lowest shard assigned to that id.
    """
    shard_lookup = assignments.groupBy(F.col("doc_id").alias("home_id")).agg(
        F.min("shard").alias("shard")
    )
    joined_df = packed(docs, "doc_id").join(
        shard_lookup, F.col("doc_id").eqNullSafe(F.col("home_id"))
    )
    sharded_df = unpack_with_results(joined_df, {"shard": F.col("shard")})
    sorted_df = sharded_df.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
