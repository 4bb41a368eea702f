"""Rank drugs, reactions and drug-reaction pairs by report count. All queries take `events_with_names` as input.

Spontaneous report counts measure reporting frequency and do not establish causality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.measures import percent
from vigilake.operators.ordered import top_n_per_group
from vigilake.sources.workspace import materialize

MAX_NAMES_PER_TILE = 128


def _normalize_names(column: str) -> Column:
    """Trim, uppercase and deduplicate the names in an array column, dropping null and empty values."""
    normalized = F.transform(column, lambda name: F.upper(F.trim(name)))
    return F.array_distinct(F.filter(normalized, lambda name: name != ""))


def get_top_drugs_and_reactions(reports_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` drugs and the top `limit` reactions by report count."""
    names_by_kind = F.create_map(
        F.lit("drug"),
        _normalize_names("drugs"),
        F.lit("reaction"),
        _normalize_names("reactions"),
    )
    name_arrays_df = reports_df.select(
        "serious", F.explode(names_by_kind).alias("item_kind", "names")
    )
    items_df = name_arrays_df.select(
        "serious", "item_kind", F.explode("names").alias("item_name")
    )
    counts_df = items_df.groupBy("item_kind", "item_name").agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("serious") == 1).alias("serious_reports"),
    )
    top_items_df = top_n_per_group(
        counts_df, ["item_kind"], [F.desc("reports"), "item_name"], limit, "item_rank"
    )
    return top_items_df.select(
        "item_kind", "item_name", "item_rank", "reports", "serious_reports"
    )


def _split_into_tiles(name_arrays_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each report into rows of at most `tile_size` drugs and `tile_size` reactions, covering every pair.

    Tiles from oversized reports are repartitioned to avoid skew from one task exploding an entire report.
    """
    is_oversized = F.greatest(F.size("drugs"), F.size("reactions")) > tile_size
    tiles_df = name_arrays_df.filter(is_oversized)
    for column in ("drugs", "reactions"):
        start_positions = F.sequence(
            F.lit(1), F.greatest(F.size(column), F.lit(1)), F.lit(tile_size)
        )
        tiles_df = tiles_df.withColumn("start", F.explode(start_positions)).withColumn(
            column, F.slice(column, "start", tile_size)
        )
    repartitioned_df = tiles_df.drop("start").repartition(
        name_arrays_df.sparkSession.sparkContext.defaultParallelism
    )
    return name_arrays_df.filter(~is_oversized).unionByName(repartitioned_df)


def get_top_reactions_per_drug(
    reports_df: DataFrame, limit: int = 5, tile_names: int = MAX_NAMES_PER_TILE
) -> DataFrame:
    """Return the top `limit` reactions for each drug by the number of reports in which they co-occur.

    Pairs are generated by exploding each report's arrays instead of joining. With map-side partial aggregation,
    the shuffle contains one count per task and pair rather than one row per report.
    """
    name_arrays_df = materialize(
        reports_df.select(
            *(
                _normalize_names(column).alias(column)
                for column in ("drugs", "reactions")
            )
        )
    )
    exploded_drug = F.explode("drugs").alias("drug_name")
    drug_counts_df = (
        name_arrays_df.select(exploded_drug)
        .groupBy("drug_name")
        .agg(F.count("*").alias("drug_reports"))
    )
    pair_counts_df = (
        _split_into_tiles(name_arrays_df, tile_names)
        .select(exploded_drug, "reactions")
        .select("drug_name", F.explode("reactions").alias("reaction_name"))
        .groupBy("drug_name", "reaction_name")
        .agg(F.count("*").alias("pair_reports"))
    )
    top_pairs_df = top_n_per_group(
        pair_counts_df,
        ["drug_name"],
        [F.desc("pair_reports"), "reaction_name"],
        limit,
        "reaction_rank",
    )
    return top_pairs_df.join(drug_counts_df, "drug_name").select(
        "drug_name",
        "reaction_name",
        "reaction_rank",
        "pair_reports",
        "drug_reports",
        percent(F.col("pair_reports"), F.col("drug_reports")).alias("pair_pct"),
    )
