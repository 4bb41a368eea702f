"""Near-duplicate clustering with SimHash, using an exact tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Tiles are compared by Hamming distance (XOR and bit
count). Tile pairs whose popcounts differ by more than the radius cannot contain a match and are pruned.

Popcount pruning alone leaves a constant fraction of all pairs, so tiles are built within buckets called cells.
Each fingerprint is split into radius + 1 bands, and any two within the radius must match on at least one band. A
cell holds the fingerprints that share a subset of one band's bits. More bits are used as the corpus grows, which
keeps the cell size stable without missing any matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigilake.llm.columns import encode_utf8
from vigilake.llm.components import connected_components, find_local_components
from vigilake.llm.joins import salted_lookup
from vigilake.sources.workspace import materialize

SHINGLE_SIZE = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
CELL_SIZE = 2**14
TILE_SIZE = 2**11
ROWS_PER_COMPARISON = 64
HASHES_PER_BATCH = 2**16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Compute the SimHash (the bitwise majority of the shingle hashes) as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _build_tiles(
    fingerprints: DataFrame, radius: int, cell_size: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles numbered in (cell, popcount) order. Range partitioning splits skewed cells."""
    band_bits = 63 // (radius + 1)
    cell_bits = min(
        band_bits, math.ceil(math.log2(max(fingerprints.count() / cell_size, 1)))
    )
    cells = [
        F.shiftrightunsigned("fingerprint", band * band_bits).bitwiseAND(
            2**cell_bits - 1
        )
        * (radius + 1)
        + band
        for band in range(radius + 1)
    ]
    bucketed = fingerprints.select(
        F.explode(F.array(*cells)).alias("cell"),
        F.bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    indexed = ordered.withColumn("place", F.monotonically_increasing_id())
    tiles = indexed.groupBy("cell", "ones", F.expr(f"place div {tile_size}")).agg(
        F.min("place").alias("tile"), F.collect_list("fingerprint").alias("members")
    )
    return materialize(tiles.select("tile", "cell", "ones", "members"))


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the fingerprints of each pair of tiles in the same cell whose popcounts differ by at most `radius`."""
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius))
    pairs = tiles.select(
        F.col("tile").alias("left_tile"), "cell", candidate_popcount.alias("ones")
    )
    pairs = pairs.join(
        tiles.select(F.col("tile").alias("right_tile"), "cell", "ones"),
        ["cell", "ones"],
    )
    pairs = pairs.filter("left_tile <= right_tile")
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.select("tile", "members").toDF(f"{side}_tile", side), f"{side}_tile"
        )
    return pairs.select("left", "right")


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left, right = left_tile.values.to_numpy(), right_tile.values.to_numpy()
            chunks = np.split(
                left, range(ROWS_PER_COMPARISON, len(left), ROWS_PER_COMPARISON)
            )
            distances = np.concatenate(
                [
                    np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
                    for chunk in chunks
                ]
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            is_edge = left[left_idx] != right[right_idx]
            if is_edge.any():
                nodes, roots = find_local_components(
                    left[left_idx[is_edge]], right[right_idx[is_edge]]
                )
                yield pa.record_batch({"left": nodes, "right": roots}).filter(
                    nodes != roots
                )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connectivity as all distinct fingerprint pairs within `radius`.

    Each tile pair emits only a spanning forest, which avoids listing every pair in a dense cluster.
    """
    if not 0 <= radius < 63:
        raise ValueError("The radius must be from 0 to 62 bits")
    pairs = _build_tile_pairs(
        _build_tiles(fingerprints, radius, cell_size, tile_size), radius
    )
    return materialize(
        pairs.mapInArrow(partial(_compare_tiles, radius), "left long, right long")
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (long) and `component_id`, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    Null or blank text has fingerprint 0 and is matched like any other. Long texts are not truncated. Duplicate
    rows are preserved. Null ids are ignored when taking the minimum, so `component_id` is null only if every id in
    the cluster is null. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    labels = connected_components(build_fingerprint_edges(distinct, radius)).toDF(
        "fingerprint", "label"
    )
    labelled = materialize(distinct.join(labels, "fingerprint"))
    min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    resolved = salted_lookup(
        labelled, min_ids, "label", spread_by="fingerprint"
    ).select("fingerprint", "smallest_id")
    clusters = distinct.join(resolved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    clustered_docs = salted_lookup(
        fingerprints, clusters, "fingerprint", spread_by="doc_id"
    )
    return clustered_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping one copy of the lowest-id document in each cluster with all its columns.

    Documents are matched by id, so different texts that share an id are all kept if it is the minimum of any
    cluster. Rows with a null id cannot be identified and are always kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, radius)
    canonical_ids = materialize(
        clusters.filter("doc_id = component_id").select("doc_id")
    )
    deduplicated = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))
