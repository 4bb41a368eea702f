from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS

EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.net/",
    "x://",
    "HTTP://WWW.Example.NET/en/É?q=/de/",
    "a://net",
    "a://ÄB.org#/fr/",
]


@pytest.fixture(scope="session")
def corpus_dir(sample_data, tmp_path_factory) -> Path:
    """Return a directory containing the sf0.01 corpus tables, each with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 10**6 + i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
        ],
        "benchmark": [{"item_id": 10**6}],
        "labels": [{"doc_id": 10**6}, {"doc_id": -1, "quality": 0}],
    }
    for name, rows in edge_case_rows.items():
        sample_table = pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
    return output_dir


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    """Map each document ID in `corpus_dir` to its text, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
