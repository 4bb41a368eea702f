"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.columns import encode_utf8
from vigilake.llm.decontamination import build_contamination_report
from vigilake.llm.joins import hash_sample
from vigilake.llm.line_rules import evaluate_documents
from vigilake.llm.main_text import extract_main_text, fit_content_probabilities
from vigilake.llm.mixing import plan_mixture
from vigilake.llm.pieces import get_tokenizer_path
from vigilake.llm.quality_classifier import score_quality, train_quality_classifier
from vigilake.llm.sharding import assign_shards
from vigilake.llm.simhash import cluster_near_duplicates
from vigilake.llm.token_files import read_token_files, write_token_files
from vigilake.llm.url_filter import classify_urls
from vigilake.sources.extracts import get_extract_location
from vigilake.sources.workspace import new_scratch_location

NUM_SHARDS = 24
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
MAX_DOMAIN_EXAMPLES = 20_000
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(get_extract_location(data_dir, name))


def domain_examples(
    spark: SparkSession, data_dir: str, max_documents: int = MAX_DOMAIN_EXAMPLES
) -> DataFrame:
    """Return the `text` of up to `max_documents` documents labelled high quality, with their language as `domain`."""
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    sampled_ids = F.broadcast(hash_sample(high_quality_ids, "doc_id", max_documents))
    examples = read_corpus_table(spark, data_dir, "documents").join(
        sampled_ids, "doc_id", "left_semi"
    )
    return examples.select("text", F.col("lang").alias("domain"))


def encode_and_read_back(docs: DataFrame, location: str | None = None) -> DataFrame:
    """Write the documents as token files, by default to shared scratch storage, and summarize the stored contents."""
    location = location or new_scratch_location(docs.sparkSession, "tokens")
    write_token_files(
        docs, location, get_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
    tokens_df = read_token_files(docs.sparkSession, location)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 size-balanced shards, split by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    assignments = assign_shards(
        docs, ["lang", "source", F.log1p("n_chars")], shards=NUM_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a mixture the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(docs, domain_examples(spark, data_dir), DOMAIN_WEIGHTS)
    posteriors = {
        f"posterior_{domain}": F.col("posterior")[domain] for domain in DOMAIN_WEIGHTS
    }
    return plan.withColumns(posteriors).drop("posterior")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster, linked by Hamming distance <= 2."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's offset, length and checksum as read from the token files."""
    return encode_and_read_back(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, removed line counts per rule, and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_documents(docs).drop("text", "clean_text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report the benchmark items with at least 80% of their five-word shingles in that document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of the ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, network).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using probabilities fitted on pages with an `<article>` or `<main>` element."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_content_probabilities(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to two character models' likelihood ratio."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")
