import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.errors import (
    ReconciliationError,
    EmptyInputError,
    MissingColumnsError,
    RejectedRowsError,
)
from vigilake.operators.dedup import keep_first, keep_last
from vigilake.operators.guards import require_columns, require_unique, verify_written
from vigilake.operators.ordered import (
    top_n_per_group,
    with_preceding_aggregates,
    with_ranks,
    with_row_number,
)
from vigilake.operators.profiling import measure, null_count, duplicate_count
from vigilake.operators.quantiles import exact_quantile, exact_quantiles
from vigilake.session import using_settings

_rng = random.Random(11)
ROWS = [
    (
        _rng.choice(["hot", "hot", "hot", "a", "b", None]),
        position,
        _rng.choice([None, 0, _rng.randint(-99, 99)]),
    )
    for position in range(900)
]
GROUPS = {group: [row for row in ROWS if row[0] == group] for group, _, _ in ROWS}


@pytest.fixture
def rows(spark):
    """Yield a repartitioned DataFrame with AQE coalescing disabled so that groups span multiple partitions."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(
            ROWS, "grp string, place long, value long"
        ).repartition(5)


def non_null_values(group_rows):
    return [value for _, _, value in group_rows if value is not None]


def test_keep_first_and_keep_last_respect_sort_order(rows):
    assert_rows_equal(
        keep_first(rows, ["grp"], ["place"]),
        (group_rows[0] for group_rows in GROUPS.values()),
    )
    assert_rows_equal(
        keep_last(rows, ["grp"], ["place"]),
        (group_rows[-1] for group_rows in GROUPS.values()),
    )


def test_preceding_aggregates_match_python_reference(rows):
    expected = [
        (
            *row,
            sum(non_null_values(group_rows[:index])),
            max(non_null_values(group_rows[:index]), default=None),
        )
        for group_rows in GROUPS.values()
        for index, row in enumerate(group_rows)
    ]
    running_df = with_preceding_aggregates(
        rows, ["grp"], ["place"], sums={"sum": "value"}, maxima={"max": "value"}
    )
    assert_rows_equal(running_df, expected)


def test_row_numbers_have_no_gaps(rows):
    numbered_df = with_row_number(rows, [F.desc("place")], "number")
    assert_rows_equal(numbered_df, ((*row, len(ROWS) - row[1]) for row in ROWS))


def test_ties_share_rank_and_nulls_are_unranked(rows):
    def compute_rank(value, values):
        return None if value is None else 1 + sum(other > value for other in values)

    expected = [
        (
            *row,
            compute_rank(row[2], non_null_values(group_rows)),
            compute_rank(row[1], [position for _, position, _ in group_rows]),
        )
        for group_rows in GROUPS.values()
        for row in group_rows
    ]
    assert_rows_equal(
        with_ranks(rows, ["grp"], {"by_value": "value", "by_place": "place"}), expected
    )


def test_top_n_per_group(rows):
    expected = [
        (*group_rows[-rank], rank) for group_rows in GROUPS.values() for rank in (1, 2)
    ]
    assert_rows_equal(
        top_n_per_group(rows, ["grp"], [F.desc("place")], 2, "rank"), expected
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_are_exact_with_low_accuracy_sketch(rows, fraction):
    expected = [
        (group, float(np.quantile(non_null_values(group_rows), fraction)))
        for group, group_rows in GROUPS.items()
    ]
    assert_rows_equal(
        exact_quantiles(rows, ["grp"], "value", fraction, accuracy=20), expected
    )
    assert exact_quantile(rows, "place", fraction, accuracy=20) == pytest.approx(
        fraction * (len(ROWS) - 1)
    )


def test_quantile_of_all_null_column_is_none(rows):
    assert exact_quantile(rows.filter("value IS NULL"), "value", 0.5) is None


def test_counts_nulls_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [("CA", 1), ("CA", 1), ("TX", 1), (None, None), (None, None)], ["state", "week"]
    )
    checks = {
        "nulls": null_count("state", "week"),
        "repeats": duplicate_count(["state", "week"]),
    }
    audit_df = measure(
        df, ({"check": name, "found": value} for name, value in checks.items())
    )
    assert collect_sorted_rows(audit_df) == [("nulls", 4), ("repeats", 2)]


def test_guards_raise_descriptive_errors(spark):
    df = spark.createDataFrame([("1",), ("2",), ("1",), ("",), (None,)], "id string")
    with pytest.raises(MissingColumnsError, match="lacks the columns: a, b"):
        require_columns(df, ["a", "id", "b"], "Input")
    with pytest.raises(RejectedRowsError, match="2 missing and 1 repeated id"):
        require_unique(df, "id", "Input")
    with pytest.raises(EmptyInputError):
        require_unique(df.limit(0), "id", "Input")
    with pytest.raises(ReconciliationError, match="expected 4, found 5"):
        verify_written(df, ["id"], 4, "Output")


def test_ranking_mostly_null_or_tied_column_avoids_skew(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2 THEN id * 9 WHEN id < 1000 THEN 5 END AS value"
    )
    with using_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        ranked_df = with_ranks(df, [], {"rank": "value"})
        assert_rows_equal(
            ranked_df.groupBy("value", "rank").count(),
            [(9, 1, 1), (5, 2, 998), (0, 1000, 1), (None, None, 2000)],
        )
        assert (
            max(
                count
                for _, count in ranked_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 700
        )
