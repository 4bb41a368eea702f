"""Document quality scoring with a byte-level convolutional network.

The network has about 33,000 parameters. It is trained on a bounded sample of labelled documents and shipped to
executors in the task closure. Inference covers every byte of every document in a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.batches import sliced
from vigilake.llm.byte_network import ByteNetwork, fit_network
from vigilake.llm.columns import (
    packed,
    deterministic_uniform,
    unpack_with_results,
    encode_utf8,
)
from vigilake.llm.joins import hash_sample
from vigilake.sources.workspace import materialize

QUALITY_THRESHOLD = 0.7
TEXT_BYTES_AT_ONCE = 2**20
SCORE_DIGITS = 12


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 2**25,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network to predict the binary `quality` in `labels`, using text as the only feature.

    Training uses the `max_documents` labelled ids with the lowest hashes. If their texts exceed `max_bytes` in total,
    they are randomly downsampled to about that size, but never truncated. Null ids, labels other than 0 or 1, and
    labels without a document are ignored. Rows are deduplicated, and conflicting labels resolve to the lower value.
    Unless both classes are present, every text scores the smoothed positive rate, which is 0.5 with no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = hash_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_documents,
    )
    examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(examples.distinct())
    total_bytes = examples.agg(F.sum(F.length("text"))).first()[0] or 1
    # Sample on both id and text so the size limit holds even when many texts share an id.
    rows = sorted(
        examples.filter(
            deterministic_uniform(F.struct("doc_id", "text"), seed)
            < max_bytes / total_bytes
        ).collect()
    )
    return fit_network(
        [bytes(row.text) for row in rows],
        np.array([row.quality for row in rows]),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality, and `predicted`, 1 if `score >= threshold`.

    Null text is scored as an empty string, and identical texts get identical scores. Rows are processed
    independently, so duplicates and nulls in other columns are preserved. Output columns overwrite input columns of
    the same name. Empty input returns an empty result.
    """

    @F.arrow_udf("double")
    def predict_proba_udf(texts: pa.Array) -> pa.Array:
        batches = sliced([pa.record_batch({"text": texts})], "text", TEXT_BYTES_AT_ONCE)
        scores = [network.probabilities(batch["text"].to_pylist()) for batch in batches]
        # Round because the last digits of a matrix product depend on the other rows in the batch.
        return pa.array(np.concatenate([[], *scores]).round(SCORE_DIGITS))

    scored_df = packed(docs, predict_proba_udf(encode_utf8("text")).alias("score"))
    return unpack_with_results(
        scored_df,
        {
            "score": F.col("score"),
            "predicted": (F.col("score") >= threshold).cast("int"),
        },
    )
