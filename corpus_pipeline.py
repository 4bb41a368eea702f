"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the source tables. Its output is
materialized as Parquet in the cluster's shared directory and read back as the input to the next stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.decontamination import drop_contaminated
from vigilake.llm.line_rules import clean_documents
from vigilake.llm.mixing import apply_mixture, plan_mixture
from vigilake.llm.queries import (
    DOMAIN_WEIGHTS,
    domain_examples,
    encode_and_read_back,
    read_corpus_table,
)
from vigilake.llm.simhash import drop_near_duplicates
from vigilake.session import build_session
from vigilake.sources.workspace import materialize

# Fraction of total tokens at which low-resource domains reach their target weights without repeating any document.
MIXTURE_BUDGET_FRACTION = 0.7
# Output path for the token files. If unset, they are stored in the shared directory until the application exits.
OUTPUT_CONFIG_KEY = "spark.vigilake.corpus.output"


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement so that per-domain token counts follow the target weights."""
    plan = plan_mixture(
        docs,
        domain_examples(spark, sf_dir),
        DOMAIN_WEIGHTS,
        MIXTURE_BUDGET_FRACTION,
        max_rate=1.0,
    )
    return apply_mixture(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's offset, length and checksum."""
    return encode_and_read_back(docs, spark.conf.get(OUTPUT_CONFIG_KEY, None))


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the final stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    token_index = run(
        build_session("corpus pipeline", {OUTPUT_CONFIG_KEY: args.output}),
        args.data_dir,
    )
    token_index.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
