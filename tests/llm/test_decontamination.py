import random

import pytest

from tests.llm.corpora import prose, fetch_sql_rows, table
from tests.support import assert_rows_equal
from vigilake.llm import duckdb_sql, joins, queries
from vigilake.llm.decontamination import (
    find_contained_items,
    build_contamination_report,
    drop_contaminated,
)

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = " ".join(f"word{i}" for i in range(14))


def shingles(words):
    return set(zip(*(words[i:] for i in range(5))))


def test_query_matches_sql(spark, corpus_dir):
    expected = fetch_sql_rows(duckdb_sql.CONTAINED_ITEMS, corpus_dir)
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, str(corpus_dir)), expected)


@pytest.mark.parametrize("broadcast_values", [0, joins.BROADCAST_VALUES])
def test_containment_matches_brute_force_for_perturbed_items_of_varying_length(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast_values)
    rng = random.Random(0)
    items = [
        [f"w{rng.randrange(500)}" for _ in range(size)] for size in range(5, 200, 4)
    ]
    docs = []
    for item in items * 6:
        perturbed = [
            word if rng.random() > 0.02 else "changed"
            for word in item[rng.randint(0, len(item) // 5) :]
        ]
        docs.append(
            [f"w{rng.randrange(500)}" for _ in range(rng.randint(0, 300))]
            + perturbed
            + ["end"]
        )
    item_shingles = list(map(shingles, items))
    doc_shingles = list(map(shingles, docs))
    scores = [
        (i, j, len(doc & item) / len(item))
        for i, doc in enumerate(doc_shingles)
        for j, item in enumerate(item_shingles)
    ]
    assert any(0.75 < containment < 0.8 for *_, containment in scores)
    matches = find_contained_items(
        table(spark, enumerate(map(" ".join, docs))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert_rows_equal(matches, [pair for pair in scores if pair[2] >= 0.8])


def test_handles_long_reformatted_borderline_and_edge_case_rows(spark):
    words = ITEM_TEXT.split()
    benchmark = table(
        spark,
        [
            (7, ITEM_TEXT),
            (7, ITEM_TEXT),
            (8, None),
            (9, "too short"),
            (None, "an item without its id"),
        ],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (1, f"{prose(1, 200_000)} {ITEM_TEXT}"),
        (2, ",\n".join(words).upper()),
        (3, " ".join(words[:12])),
        (None, ITEM_TEXT),
    ]
    contaminated_rows.append((4, "An item without its id."))
    clean_rows = [
        (5, " ".join(words[:11] * 3)),
        (6, None),
        (7, ""),
        (8, "too short"),
        (8, "too short"),
    ]
    docs = table(
        spark,
        [(*row, "own") for row in contaminated_rows + clean_rows],
        "doc_id long, text string, item_id string",
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark), [(*row, "own") for row in clean_rows]
    )
    expected_matches = [
        (i, True, [] if i == 4 else [7], 0.8 if i == 3 else 1.0)
        for i, _ in contaminated_rows
    ]
    assert_rows_equal(
        build_contamination_report(docs, benchmark),
        expected_matches + [(i, False, [], 0.0) for i, _ in clean_rows],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, ITEM_TEXT)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        build_contamination_report(
            table(spark, []), table(spark, [(1, ITEM_TEXT)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
