import pytest

import corpus_pipeline
from tests.llm.corpora import prose, table
from tests.support import collect_sorted_rows
from vigilake.llm.queries import DOMAIN_WEIGHTS, read_corpus_table
from vigilake.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_output_of_previous_stage(spark, corpus_dir):
    benchmark_text = read_corpus_table(spark, str(corpus_dir), "benchmark").first().text
    clean_text = prose(1, 300)
    long_text = prose(2, 100_000)
    texts = [
        f"Home | News\n{clean_text}",
        clean_text,
        "a | b | c " * 30,
        f"{prose(3, 500)} {benchmark_text}",
        long_text,
        None,
        "",
        f"{long_text} So.",
    ]
    rows = [
        (doc_id, text, None, None, None, "own", "own")
        for doc_id, text in [*enumerate(texts), (4, long_text)]
    ]
    docs = table(spark, rows, f"{DOCUMENTS_SCHEMA}, row string, copies string")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(corpus_dir)))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text", "n_chars"))
    assert [[row[0] for row in rows] for rows in stage_outputs[:3]] == [
        [0, 1, 3, 4, 4, 7],
        [0, 3, 4],
        [0, 4],
    ]
    assert stage_outputs[2] == [
        (0, clean_text, len(clean_text)),
        (4, long_text, len(long_text)),
    ] and set(stage_outputs[3]) <= set(stage_outputs[2])


def test_pipeline_writes_contiguous_tokens_matching_target_mixture(spark, corpus_dir):
    docs = read_corpus_table(spark, str(corpus_dir), "documents")
    token_index = (
        corpus_pipeline.run(spark, str(corpus_dir))
        .join(docs, "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    assert len(token_index) > 400 and token_index["text"].is_unique
    assert (
        token_index["start"]
        == token_index["n_tokens"].cumsum() - token_index["n_tokens"]
    ).all()
    word_counts = token_index["text"].str.split().str.len()
    assert (
        word_counts.groupby(token_index["lang"]).sum() / word_counts.sum()
    ).to_dict() == pytest.approx(DOMAIN_WEIGHTS, abs=0.04)


def test_every_stage_accepts_an_empty_table(spark, corpus_dir):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(corpus_dir)))
    assert docs.count() == 0
