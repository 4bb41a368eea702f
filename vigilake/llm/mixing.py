"""Corpus resampling to target domain weights using probabilistic domain assignments.

A naive Bayes classifier trained on labelled data gives each document a posterior over the domains. A document
with t tokens, sampled at rate r, contributes r * t * posterior to each domain's expected token count. The rates
are fitted to the targets by least squares with accelerated projected gradient descent. Each step runs one
aggregation and collects only one total per domain to the driver. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import (
    WORD_SEPARATOR_PATTERN,
    packed,
    deterministic_uniform,
    unpack_with_results,
)
from vigilake.sources.workspace import materialize

NUM_WORD_BUCKETS = 2**17
SMOOTHING = 0.1
# Words are far from independent, so a document's log-likelihood is scaled to at most this many average words.
EVIDENCE_WORDS = 4
STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `weights` holds per-domain log-likelihoods by word `bucket`, in at most NUM_WORD_BUCKETS rows."""

    domains: Sequence[str]
    priors: Sequence[float]
    weights: DataFrame


def _explode_word_buckets(df: DataFrame, key: str) -> DataFrame:
    """Return one row per word with its hash `bucket`. Texts without words are retained with a null bucket."""
    words = df.select(
        key,
        F.explode_outer(F.split(F.lower("text"), WORD_SEPARATOR_PATTERN)).alias("word"),
    )
    bucket = F.when(
        F.col("word") != "", F.xxhash64("word").bitwiseAND(NUM_WORD_BUCKETS - 1)
    )
    return words.select(key, bucket.alias("bucket"))


def train_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train a naive Bayes classifier on `text` and `domain`, ignoring rows with a null or unlisted domain.

    A domain with no training words is never predicted. If no domain has any, the priors are uniform.
    """
    domain_indices = range(len(domains))
    indexed_df = labelled_df.select(
        "text",
        (F.array_position(F.lit(list(domains)), F.col("domain")) - 1).alias("place"),
    )
    words = _explode_word_buckets(indexed_df.filter("place >= 0"), "place").dropna()
    counts = words.groupBy("bucket").agg(
        F.array(*(F.count_if(F.col("place") == i) for i in domain_indices)).alias(
            "counts"
        )
    )
    counts = materialize(counts)
    totals = [
        total or 0
        for total in counts.agg(
            *(F.sum(F.col("counts")[i]) for i in domain_indices)
        ).first()
    ]

    frequencies = [F.col("counts")[i] / max(totals[i], 1) for i in domain_indices]
    mean_frequency = sum(frequencies) / len(domains)
    weights = [
        F.log((1 - SMOOTHING) * frequencies[i] / mean_frequency + SMOOTHING).alias(
            f"weight_{i}"
        )
        for i in domain_indices
    ]
    priors = [
        total / sum(totals) if any(totals) else 1 / len(domains) for total in totals
    ]
    return DomainClassifier(tuple(domains), priors, counts.select("bucket", *weights))


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return `n_tokens` (word count) and `posterior` (an array ordered like `classifier.domains`) per `doc_id`."""
    domain_indices = range(len(classifier.domains))
    words = _explode_word_buckets(docs, "doc_id").join(
        F.broadcast(classifier.weights), "bucket", "left"
    )
    evidence_df = words.groupBy("doc_id").agg(
        F.count("bucket").alias("n_tokens"),
        *(F.sum(f"weight_{i}").alias(f"evidence_{i}") for i in domain_indices),
    )
    damping = EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
    odds = [
        F.exp(F.coalesce(f"evidence_{i}", F.lit(0.0)) * damping) * classifier.priors[i]
        for i in domain_indices
    ]
    odds_df = evidence_df.select(
        "doc_id", "n_tokens", F.array(*odds).alias("odds"), sum(odds).alias("all_odds")
    )
    posterior = F.array(*(F.col("odds")[i] / F.col("all_odds") for i in domain_indices))
    return odds_df.select("doc_id", "n_tokens", posterior.alias("posterior"))


def _sum_expected_tokens(
    rates_df: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    sums = [
        F.sum(rate * F.col("n_tokens") * F.col("posterior")[i])
        for i in range(num_domains)
    ]
    return [total or 0.0 for total in rates_df.agg(*sums).first()]


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling `rate` in [0, `max_rate`] that allocates `budget_share` of all tokens to domains by weight.

    Each domain's squared error is normalized by its available tokens, and each document's update by its token count.
    With this scaling, a step size of 1 cannot overshoot and rates are independent of document length. Fitting starts
    from a uniform rate and stops when the totals are within `tolerance` (relative to the budget) of their targets
    or stop changing. Infeasible targets yield the closest totals that the bounds allow.
    """
    if min(weights) < 0 or not any(weights) or budget_share <= 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative or all 0; budget_share and max_rate must be positive"
        )
    initial_rate = float(min(budget_share, max_rate))
    rates_df = materialize(posteriors).withColumns(
        {"rate": F.lit(initial_rate), "last_rate": F.lit(initial_rate)}
    )
    available_tokens = _sum_expected_tokens(rates_df, F.lit(1.0), len(weights))
    budget = budget_share * sum(available_tokens)
    targets = [budget * weight / sum(weights) for weight in weights]
    totals = prev_totals = [initial_rate * tokens for tokens in available_tokens]

    for step in range(max_steps):
        if math.dist(totals, targets) <= tolerance * budget:
            break
        momentum = step / (step + 3)
        lookahead = [
            current + momentum * (current - prev)
            for current, prev in zip(totals, prev_totals)
        ]
        errors = [
            (total - target) / tokens if tokens else 0.0
            for total, target, tokens in zip(lookahead, targets, available_tokens)
        ]
        gradient = sum(F.col("posterior")[i] * error for i, error in enumerate(errors))
        updated_rate = (
            F.col("rate") + momentum * (F.col("rate") - F.col("last_rate")) - gradient
        )
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        rates_df = rates_df.withColumns(
            {"last_rate": F.col("rate"), "rate": projected_rate}
        )
        if (step + 1) % STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize(rates_df)
        prev_totals, totals = totals, _sum_expected_tokens(
            rates_df, F.col("rate"), len(weights)
        )
        if (
            math.dist(totals, prev_totals) + math.dist(totals, lookahead)
            <= tolerance * budget
        ):
            break
    return rates_df.drop("last_rate")


def plan_mixture(
    docs: DataFrame,
    labelled_df: DataFrame,
    targets: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return `n_tokens`, the most likely `domain`, a `posterior` map, `rate` and sampled `copies` per `doc_id`.

    Tokens are words (runs of letters and digits), counted over the full text. Null or wordless text has no tokens,
    and its posterior equals the prior. Ties between domains are broken by their order in `targets`. Rows with the
    same id, including null, are treated as one document. Other columns are ignored. Empty input returns an empty plan.
    """
    classifier = train_domain_classifier(labelled_df, list(targets))
    rates_df = fit_sampling_rates(
        compute_domain_posteriors(docs, classifier),
        list(targets.values()),
        budget_share,
        max_rate,
    )
    domains = F.lit(list(targets))
    return rates_df.select(
        "doc_id",
        "n_tokens",
        F.element_at(
            domains, F.array_position("posterior", F.array_max("posterior")).cast("int")
        ).alias("domain"),
        F.map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + deterministic_uniform("doc_id", seed))
        .cast("int")
        .alias("copies"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by the number of `copies` planned for its id, preserving all columns."""
    copies_df = plan.filter("copies > 0").select(
        F.col("doc_id").alias("drawn_id"), "copies"
    )
    sampled_df = packed(docs, "doc_id").join(
        copies_df, F.col("doc_id").eqNullSafe(F.col("drawn_id"))
    )
    return unpack_with_results(
        sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))), {}
    )
