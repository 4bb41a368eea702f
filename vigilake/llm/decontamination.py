"""Detect benchmark contamination with MinHash containment search, using only DataFrame expressions.

Containment is the fraction of an item's word shingles that appear in a document. Unlike Jaccard similarity, it does
not decrease as the document grows, so fixed-length signatures are unsuitable:

1. Items are bucketed by size. Each bucket has its own bottom-k MinHash sketch length, one more than the number of
   missing shingles allowed for its largest item.
2. A document's sketch holds its hashes up to the maximum hash in any item's sketch, so it grows with the text.
3. A document is a candidate for an item if the number of sketch hashes it lacks is within the item's total
   allowance of missing shingles. Every true match passes this filter, so there are no false negatives.
4. Candidates are verified by computing exact containment over all shingles.

A benchmark too large to broadcast uses a salted join, so a widely quoted passage does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import WORD_SEPARATOR_PATTERN, evaluate_once
from vigilake.llm.joins import broadcast_if_small, replicated_join
from vigilake.operators.shaping import join_lookup, with_columns_evaluated_once
from vigilake.sources.workspace import materialize

SHINGLE_SIZE = 5
MIN_CONTAINMENT = 0.8
PARTITION_GROWTH = 1.5


def shingle_hashes(text: Column | str, shingle_size: int) -> Column:
    """Return the 64-bit hash of each word shingle, ignoring case and punctuation, or null if there are no shingles."""

    def hash_shingles(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= shingle_size,
            F.sequence(F.lit(0), F.size(words) - shingle_size),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(words[start + offset] for offset in range(shingle_size))
            ),
        )

    return evaluate_once(
        F.array_remove(F.split(F.lower(text), WORD_SEPARATOR_PATTERN), ""),
        hash_shingles,
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each distinct item with its sorted `shingles`, allowed miss count (`may_miss`) and bottom-k `sketch`."""

    def count_allowed_misses(size: Column) -> Column:
        return (size - F.ceil(size * threshold - 1e-9)).cast("int")

    shingles = F.sort_array(F.array_distinct(shingle_hashes("text", shingle_size)))
    items = (
        benchmark.select("item_id", shingles.alias("shingles"))
        .dropna(subset="shingles")
        .distinct()
    )
    size = F.size("shingles")
    size_bucket = F.floor(F.log(PARTITION_GROWTH, size))
    bucket_upper_bound = F.floor(F.pow(PARTITION_GROWTH, size_bucket + 1))
    sketch_columns = {
        "item": F.xxhash64("item_id", "shingles"),
        "may_miss": count_allowed_misses(size),
        "sketch": F.slice("shingles", 1, count_allowed_misses(bucket_upper_bound) + 1),
    }
    return materialize(items.withColumns(sketch_columns))


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the (`doc_id`, `item`) pairs whose sketches share enough hashes to be a possible match."""
    max_sketch_hash = items.agg(F.max(F.array_max("sketch"))).first()[0]
    inverted_index = items.select(
        "item",
        (F.size("sketch") - F.col("may_miss")).alias("needed"),
        F.explode("sketch").alias("hash"),
    )
    doc_hashes = docs.select(
        "doc_id", F.explode_outer(shingle_hashes("text", shingle_size)).alias("hash")
    )
    hits = replicated_join(
        doc_hashes.filter(F.col("hash") <= F.lit(max_sketch_hash)),
        inverted_index,
        "hash",
        spread_by="doc_id",
    )
    return (
        hits.groupBy("doc_id", "item", "needed")
        .count()
        .filter("count >= needed")
        .select("doc_id", "item")
    )


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair whose `containment` is at least `min_containment`.

    Whole texts are lower-cased and tokenized into runs of letters and digits. On either side, a text that is null or
    shorter than one shingle never matches. Rows that share an ID, including a null ID, are aggregated to their
    maximum containment. Other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = _sketch_benchmark_items(benchmark, shingle_size, min_containment)
    candidates = _find_candidate_pairs(docs, items, shingle_size)
    pairs = replicated_join(
        candidates, items, "item", spread_by="doc_id", values_per_row=F.size("shingles")
    )
    # Group candidates so each document is shingled once for all of them. The benchmark size bounds each list.
    candidates_by_doc = pairs.groupBy(F.col("doc_id").alias("suspect_id")).agg(
        F.collect_list(F.struct("item_id", "may_miss", "shingles")).alias("items"),
        F.sum(F.size("shingles")).alias("n_values"),
    )
    candidates_by_doc = broadcast_if_small(
        materialize(candidates_by_doc), F.col("n_values")
    )

    def compute_overlap(item: Column) -> Column:
        size = F.size(item.shingles)
        num_shared = F.size(F.array_intersect("own", item.shingles))
        return F.struct(
            item.item_id, item.may_miss, size.alias("size"), num_shared.alias("shared")
        )

    candidate_docs = docs.select("doc_id", "text").join(
        candidates_by_doc, F.col("doc_id").eqNullSafe(F.col("suspect_id"))
    )
    overlaps = with_columns_evaluated_once(
        candidate_docs, own=shingle_hashes("text", shingle_size)
    ).select(
        "doc_id",
        F.inline(F.transform("items", compute_overlap)).alias(
            "item_id", "may_miss", "size", "shared"
        ),
    )
    matches = overlaps.filter("size - shared <= may_miss").groupBy("doc_id", "item_id")
    return materialize(
        matches.agg(F.max(F.col("shared") / F.col("size")).alias("containment"))
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched `item_ids` and maximum `containment` (0 if no match) per input row."""
    matches = find_contained_items(docs, benchmark, shingle_size, min_containment)
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_lookup(docs.select("doc_id"), matches_by_doc, ["doc_id"]).select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop every row whose `doc_id` has a benchmark match, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_contained_items(docs, benchmark, shingle_size, min_containment).select(
            "doc_id"
        )
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
