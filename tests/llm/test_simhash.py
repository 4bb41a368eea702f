import random

import pytest
import xxhash

from tests.llm.corpora import prose, table
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.llm import queries
from vigilake.llm.components import connected_components
from vigilake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    cluster_near_duplicates,
)


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    cluster_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in cluster_ids else [root]
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                i
                for i in fingerprints
                if i not in cluster_ids
                and ((current ^ fingerprints[i]) % 2**64).bit_count() <= radius
            ]
            cluster_ids |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return cluster_ids


def groups(labels) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in labels:
        nodes_by_label.setdefault(label, []).append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in nodes_by_label.values())
    return {frozenset(nodes) for nodes in nodes_by_label.values() if len(nodes) > 1}


def test_query_matches_all_pairs_comparison(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    cluster_ids = reference_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.near_duplicates(spark, str(corpus_dir)), expected)


@pytest.mark.parametrize(
    ("radius", "cell_size", "tile_size"), [(2, 8, 3), (3, 1, 1000)]
)
def test_small_cell_and_tile_sizes_preserve_connected_components(
    spark, radius, cell_size, tile_size
):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63), 1, 3}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(20):
            for _ in range(rng.randint(1, radius + 1)):
                value ^= 1 << rng.randrange(64)
            fingerprints.add(value - 2**63)
    edges = build_fingerprint_edges(
        table(spark, zip(fingerprints), "fingerprint long"),
        radius,
        cell_size,
        tile_size,
    )
    expected = reference_clusters({value: value for value in fingerprints}, radius)
    assert groups(collect_sorted_rows(connected_components(edges))) == groups(
        expected.items()
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    chain_edges = [(i, i + 1) for i in range(3000) if i != 1500]
    star_edges = [(-1, -i) for i in range(2, 1000)] * 2
    labels = connected_components(
        table(spark, chain_edges + star_edges, "left long, right long").repartition(7)
    )
    assert groups(collect_sorted_rows(labels)) == set(
        map(frozenset, [range(1501), range(1501, 3001), range(-999, 0)])
    )


def test_fingerprints_long_text_without_truncation():
    text = prose(1, 70_000)
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_bit_is_zero_on_tie():
    first_hash, second_hash = (
        xxhash.xxh64(shingle, seed=42).intdigest() for shingle in (b"a b c", b"b c d")
    )
    assert fingerprint(b"A b\tc\nD") % 2**64 == first_hash & second_hash


def test_keeps_one_document_per_cluster_and_preserves_input_columns(spark):
    text = prose(1, 3000)
    rows = [
        (7, text),
        (5, text.upper()),
        (5, text.upper()),
        (9, text + " more"),
        (2, None),
        (3, ""),
        (None, "a b"),
    ]
    docs = table(
        spark,
        [(*row, "own", 0) for row in rows],
        "doc_id long, text string, fingerprint string, component_id int",
    )
    clusters = collect_sorted_rows(
        cluster_near_duplicates(docs), "doc_id", "component_id"
    )
    assert clusters == [(2, 2), (3, 2), (5, 5), (5, 5), (7, 5), (9, 5), (None, None)]
    assert_rows_equal(
        drop_near_duplicates(docs),
        [(2, None, "own", 0), (5, text.upper(), "own", 0), (None, "a b", "own", 0)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
