from pyspark.sql import functions as F

from tests.llm.corpora import table
from tests.support import collect_sorted_rows
from vigilake.llm import joins
from vigilake.llm.joins import hash_sample, replicated_join, salted_lookup
from vigilake.session import using_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id < 8000, 0, nullif(id, 8999)) AS key"
    )
    lookup_df = table(spark, [(0, "hot"), (8000, "rare")], "key long, value string")
    with using_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_lookup(skewed_df, lookup_df, "key", spread_by="id")
        assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
            ("hot", 8000),
            ("rare", 1),
            (None, 999),
        ]
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 2000
        )


def test_replicated_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", 2)
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id < 8000, 0, nullif(id, 8999)) AS key"
    )
    lookup_df = table(
        spark,
        [(0, "hot"), (0, "too"), (8000, "rare"), (None, "never")],
        "key long, value string",
    )
    with using_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = replicated_join(skewed_df, lookup_df, "key", spread_by="id")
        assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
            ("hot", 8000),
            ("rare", 1),
            ("too", 8000),
        ]
        assert (
            max(
                count
                for _, count in collect_sorted_rows(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 4000
        )


def test_hash_sample_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(hash_sample(spark.range(0, 500, 1, n_partitions), "id", 20))
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 20
