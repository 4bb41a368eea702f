import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import prose, table
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.llm import byte_network, quality_classifier, queries
from vigilake.llm.byte_network import ByteNetwork, chunk_texts
from vigilake.llm.quality_classifier import score_quality, train_quality_classifier

LABELS_SCHEMA = "doc_id long, quality int"


def make_random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    return network._replace(
        filters=network.filters.astype(float),
        output=rng.normal(size=network.output.shape),
    )


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).replace(" ", "### ")


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, corpus_dir, corpus_texts, tmp_path
):
    result = queries.quality_scores(spark, str(corpus_dir))
    scores = result.toPandas()
    labels = pd.read_parquet(corpus_dir / "labels.parquet").dropna()
    assert len(scores) == len(corpus_texts) and scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    assert (
        scores["held_out"]
        == [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores["doc_id"]]
    ).all()
    held_out = scores[scores["held_out"]].merge(labels)
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.85

    shutil.copy(corpus_dir / "documents.parquet", tmp_path)
    flipped_labels = labels["quality"].mask(
        labels["doc_id"].isin(held_out["doc_id"]), 1 - labels["quality"]
    )
    labels.assign(quality=flipped_labels.astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), collect_sorted_rows(result)
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    texts = [prose(1, 80).encode(), b"", b"ab" * 200]
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, network.gradients(texts, labels)):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            baseline_loss = compute_loss()
            weights.flat[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_window_without_crossing_text_boundaries(length):
    text = bytes(np.random.default_rng(length).integers(1, 256, length, np.uint8))
    width = byte_network.FILTER_WIDTH
    chunks, counts = chunk_texts([text, b"\0" * 300])
    text_chunks = [
        bytes(chunk[chunk != byte_network.PADDING_ID].tolist())
        for chunk in chunks[: counts[0]]
    ]
    assert all(
        any(text[start : start + width] in chunk for chunk in text_chunks)
        for start in range(length)
    )
    assert text_chunks and not any(b"\0" in chunk for chunk in text_chunks)


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark):
    docs = table(
        spark,
        [(i, (prose if i % 2 else junk)(i, 60)) for i in range(40)]
        + [(None, None), (1, prose(1, 60))],
    )
    labels = table(
        spark,
        [(i, i % 2) for i in range(50)] + [(0, 1), (None, 0), (3, None), (5, 7)],
        LABELS_SCHEMA,
    )
    network = train_quality_classifier(docs, labels, steps=100)
    clean_text = prose(99, 200_000)
    texts = [None, "", clean_text, clean_text, f"{clean_text} {junk(98, 200_000)}"]
    scored = score_quality(
        table(
            spark,
            [(*row, "own") for row in enumerate(texts)],
            "n long, text string, score string",
        ),
        network,
    )
    null, empty, clean, duplicate, corrupted = (
        row[1:] for row in collect_sorted_rows(scored, "n", "score", "predicted")
    )
    assert null == empty and clean == duplicate and (clean[1], corrupted[1]) == (1, 0)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_network", lambda texts, *_: texts)
    docs = table(spark, [(i, "x" * 100) for i in range(500)])
    labels = table(spark, [(i, 1) for i in range(500)], LABELS_SCHEMA)
    assert len(train_quality_classifier(docs, labels, max_documents=30)) == 30
    assert 30 < len(train_quality_classifier(docs, labels, max_bytes=5000)) < 70


def test_byte_limit_applies_when_all_texts_share_a_doc_id(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_network", lambda texts, *_: texts)
    docs = table(spark, [(1, f"{i:0100}") for i in range(500)])
    assert (
        30
        < len(
            train_quality_classifier(
                docs, table(spark, [(1, 1)], LABELS_SCHEMA), max_bytes=5000
            )
        )
        < 70
    )


def test_score_is_one_half_without_training_labels(spark):
    network = train_quality_classifier(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(table(spark, [(1, "any")]), network, threshold=0.5)
    ) == [(1, "any", 0.5, 1)]
    assert score_quality(table(spark, []), network).count() == 0
