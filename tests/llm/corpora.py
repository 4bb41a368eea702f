"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake.sources.workspace import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "ÉCOLE ΟΔΟΣ İstanbul é ́ a\u00a0 b\u2003 \u3000 c\x85 d\x1c e\x00f 漢字 🙂 <|endoftext|> it's 'll 12.5",
    "  leading and trailing  \r\n\r\n",
    "x" * 5000,
]


def prose(seed: int, words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(random.Random(i).choices(letters, k=2 + i % 6)) for i in range(300)
    ]
    separators = [
        rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        for _ in range(words - 1)
    ]
    return "".join(
        rng.choice(vocabulary) + separator for separator in [*separators, "."]
    )


def table(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def fetch_sql_rows(query: str, corpus_dir: Path) -> list[tuple]:
    """Run a DuckDB query against the tables in `corpus_dir` and return all rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(query).fetchall()
