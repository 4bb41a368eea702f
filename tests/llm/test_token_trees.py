import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table
from tests.support import collect_records, collect_sorted_rows
from vigilake.llm.pieces import get_tokenizer_path
from vigilake.llm.token_trees import (
    EDITS_SCHEMA,
    SegmentTree,
    apply_edits,
    build_token_trees,
)
from vigilake.sources.workspace import materialize

WORD_TOKENIZER = "word_bpe_49k.json"


def build_edited_trees(spark, trees_df, edits_by_doc, tokenizer_name=WORD_TOKENIZER):
    edits_df = table(spark, edits_by_doc.items(), f"doc_id long, edits {EDITS_SCHEMA}")
    return materialize(
        apply_edits(
            trees_df.join(edits_df, "doc_id", "left"),
            F.col("edits"),
            get_tokenizer_path(tokenizer_name),
        )
    )


def generate_random_edits(rng, text):
    offsets = sorted(
        rng.choices(
            [0, len(text), *(rng.randint(0, len(text)) for _ in range(6))],
            k=2 * rng.randint(0, 3),
        )
    )
    replacements = [
        "",
        " ",
        "\n",
        "x",
        "'s",
        "  é ",
        "\u0301",
        "\u00a0",
        "🙂",
        prose(rng.randrange(99), 120),
    ]
    spans = zip(offsets[::2], offsets[1::2])
    return [
        (
            start,
            min(stop - start, rng.choice([0, 1, 3, 10**6])),
            rng.choice(replacements),
        )
        for start, stop in spans
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_stay_exact_after_repeated_edits(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS[:-1], *(prose(n, 1 + n) for n in range(200))])
    )
    trees_df = build_token_trees(
        table(spark, texts.items()).coalesce(2), get_tokenizer_path(name)
    )
    for _ in range(4):
        counts_before = {
            doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
            for doc_id, text in texts.items()
        }
        edits_by_doc = {
            doc_id: generate_random_edits(rng, text or "")
            for doc_id, text in texts.items()
        }
        for doc_id, edits in edits_by_doc.items():
            texts[doc_id] = texts[doc_id] or ""
            for start, length, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + replacement
                    + texts[doc_id][start + length :]
                )
        trees_df = build_edited_trees(spark, trees_df, edits_by_doc, name)
        for row in collect_records(trees_df):
            text, sums = texts[row["doc_id"]], SegmentTree.from_bytes(row["tree"]).sums
            assert (row["text"], row["tokens_before"]) == (
                text,
                counts_before[row["doc_id"]],
            )
            assert row["n_tokens"] == len(
                tokenizer.encode(text, add_special_tokens=False)
            )
            assert sums[0, 1] == len(text)
            assert np.array_equal(
                sums[:, 1 : sums.shape[1] // 2], sums[:, 2::2] + sums[:, 3::2]
            )


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    trees_df = build_token_trees(
        table(spark, [(1, prose(1, 100_000))]), get_tokenizer_path(WORD_TOKENIZER)
    )
    [(reencoded_chars,)] = collect_sorted_rows(
        build_edited_trees(spark, trees_df, {1: [(250_000, 4, "new words")]}),
        "reencoded_chars",
    )
    assert 0 < reencoded_chars < 300


def test_handles_edge_case_edits_and_rows(spark):
    cases = {
        0: (None, "abcdef"),
        1: ([None, (None, 2, "x"), (2, None, None)], "abcdef"),
        2: ([(4, 99, "Z"), (-2, 3, "A")], "AbcdZ"),
        3: ([(1, 3, "X"), (2, 3, "Y")], "aXYf"),
        4: ([(3, 0, "1"), (3, -5, "2"), (99, 1, "!")], "abc12def!"),
        5: ([(0, 6, "")], ""),
    }
    docs_df = table(
        spark,
        [(doc_id, "abcdef", "own") for doc_id in (*cases, 5, None)],
        "doc_id long, text string, tree string",
    )
    result_df = build_edited_trees(
        spark,
        build_token_trees(docs_df, get_tokenizer_path(WORD_TOKENIZER)),
        {doc_id: case[0] for doc_id, case in cases.items()},
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        *((doc_id, case[1]) for doc_id, case in cases.items()),
        (5, ""),
        (None, "abcdef"),
    ]


def test_empty_table(spark):
    assert (
        build_edited_trees(
            spark,
            build_token_trees(table(spark, []), get_tokenizer_path(WORD_TOKENIZER)),
            {},
        ).count()
        == 0
    )
