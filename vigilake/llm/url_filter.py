"""Rule-based URL classification, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character from up to four
preceding characters, using Witten-Bell interpolation with shorter contexts. Rare contexts are skipped, so the order
is variable. A URL's score is its log-likelihood ratio per character, calibrated to a probability by Platt scaling
on held-out URLs. The models are stored as tables, and everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import sanitize_text, packed, unpack_with_results
from vigilake.llm.joins import broadcast_or_salted_lookup, salted_lookup
from vigilake.sources.workspace import materialize, run_concurrently

ORDER = 4
MIN_CONTEXT_COUNT = 2
UNSEEN_CHAR_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 4
CLASSES = ("accepted", "rejected")
START, END = "\x02", "\x03"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Hostname keywords that indicate gambling, pill, adult, advertising and spam sites.
SUSPICIOUS_HOST_PATTERN = r"(?<![a-z])(?:casino|poker|bets?|betting|pills|viagra|porn|xxx|ads|adserver|spam)(?![a-z])"


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts: the frequency of each `gram`, and the total and distinct successors of each `context`."""

    grams: DataFrame
    contexts: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL for the models: lowercase it, strip the scheme and replace every digit with 0."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(sanitize_text(url)), "^[a-z]*://", ""), "[1-9]", "0"
    )


def _explode_char_windows(url_col: str) -> Column:
    """Emit one row per character, including the end marker, together with the preceding ORDER characters."""
    padded = F.concat(F.lit(START * ORDER), url_col, F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."))
    )


def _explode_ngrams(windows: DataFrame) -> DataFrame:
    """Explode each `window` into one row per `order`, with its last `order + 1` characters as `gram`."""
    exploded = windows.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(ORDER)))
    )
    return exploded.withColumn("gram", F.right("window", F.col("order") + 1))


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1).alias("context")


def _count_ngrams(urls: DataFrame) -> UrlModel:
    sums = [F.sum(label).alias(label) for label in CLASSES]
    windows = (
        urls.select(*CLASSES, _explode_char_windows("shape").alias("window"))
        .groupBy("window")
        .agg(*sums)
    )
    ngrams = materialize(_explode_ngrams(windows).groupBy("gram").agg(*sums))
    contexts = ngrams.groupBy(_ngram_context()).agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in CLASSES),
    )
    return UrlModel(ngrams, materialize(contexts))


def _log_probability(counts_by_order: Column, label: str) -> Column:
    def interpolate(backoff_prob: Column, counts: Column) -> Column:
        ngram_count = F.coalesce(counts[label], F.lit(0))
        total = counts[f"{label}_total"]
        n_distinct = counts[f"{label}_kinds"]
        return F.when(
            total >= MIN_CONTEXT_COUNT,
            (ngram_count + n_distinct * backoff_prob) / (total + n_distinct),
        ).otherwise(backoff_prob)

    return F.log(
        F.aggregate(counts_by_order, F.lit(UNSEEN_CHAR_PROBABILITY), interpolate)
    )


def score_normalized_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add `score`, the mean log-likelihood ratio of accepted to rejected.

    `urls` must be materialized, with one row per distinct normalized URL (`shape`).
    """
    # Key the per-character rows by digest; carrying the full URL would make the cost quadratic in its length.
    keyed = urls.withColumn("digest", F.unhex(F.md5("shape")))
    positions = keyed.select("digest", _explode_char_windows("shape").alias("window"))
    ngrams = _explode_ngrams(positions.select("window").distinct()).select(
        "*", _ngram_context()
    )
    ngrams = broadcast_or_salted_lookup(ngrams, model.grams, "gram", spread_by="window")
    ngrams = broadcast_or_salted_lookup(
        ngrams, model.contexts, "context", spread_by="window"
    )
    counts = F.struct(
        "order",
        *(
            f"{label}{suffix}"
            for label in CLASSES
            for suffix in ("", "_total", "_kinds")
        ),
    )
    windows = ngrams.groupBy("window").agg(
        F.sort_array(F.collect_list(counts)).alias("orders")
    )
    accepted_log_prob, rejected_log_prob = (
        _log_probability(F.col("orders"), label) for label in CLASSES
    )
    log_ratios = materialize(
        windows.select("window", (accepted_log_prob - rejected_log_prob).alias("ratio"))
    )
    scored = broadcast_or_salted_lookup(
        positions, log_ratios, "window", spread_by="digest"
    )
    return keyed.join(
        scored.groupBy("digest").agg(F.avg("ratio").alias("score")), "digest"
    ).drop("digest")


def fit_calibration(
    histogram: Sequence[tuple[float, int, int]], n_iterations: int = 25
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to (score, accepted, rejected) counts.

    Both are 0 if either class is missing. Classes are weighted equally because the class balance of the examples
    is not representative of the URLs to be classified.
    """
    n_accepted, n_rejected = (
        sum(counts[index] for counts in histogram) for index in (1, 2)
    )
    if not (n_accepted and n_rejected):
        return 0.0, 0.0
    label_smoothing = 1 / (min(n_accepted, n_rejected) + 2)
    points = [
        (score, count / n_accepted, 1 - label_smoothing)
        for score, count, _ in histogram
    ]
    points += [
        (score, count / n_rejected, label_smoothing) for score, _, count in histogram
    ]
    slope = intercept = 0.0
    for _ in range(n_iterations):
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = 1e-6
        for score, weight, target in points:
            predicted = 0.5 + 0.5 * math.tanh((slope * score + intercept) / 2)
            error = weight * (predicted - target)
            curvature = weight * predicted * (1 - predicted)
            grad_slope += error * score
            grad_intercept += error
            hess_slope += curvature * score**2
            hess_intercept += curvature
            hess_cross += curvature * score
        determinant = hess_slope * hess_intercept - hess_cross**2
        slope -= (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept -= (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return (slope, intercept) if slope > 0 else (0.0, 0.0)


def train_url_model(labelled: DataFrame) -> UrlModel:
    """Train a model on rows with a `url` and a boolean `accepted` label, skipping null labels.

    URLs are deduplicated after normalization so that a frequent URL cannot dominate the model. Calibration is
    fitted on a 25% holdout, scored by models trained on the rest; the final models use all the data. If the holdout
    is missing a class, or its scores do not favour the correct class, every URL gets probability 0.5.
    """
    is_accepted = F.col("accepted")
    urls = labelled.filter(is_accepted.isNotNull()).groupBy(
        normalize_url("url").alias("shape")
    )
    flags = [
        F.max(flag.cast("long")).alias(label)
        for label, flag in zip(CLASSES, (is_accepted, ~is_accepted))
    ]
    urls = materialize(urls.agg(*flags))
    is_holdout = F.pmod(F.xxhash64("shape"), F.lit(CALIBRATION_FOLDS)) == 0
    fold_model, model = run_concurrently(
        urls.sparkSession,
        lambda: _count_ngrams(urls.filter(~is_holdout)),
        lambda: _count_ngrams(urls),
    )
    # Scores are means of bounded log ratios, so the histogram has a few thousand bins at most.
    bins = (
        score_normalized_urls(urls.filter(is_holdout), fold_model)
        .groupBy(F.round("score", 2))
        .sum(*CLASSES)
    )
    slope, intercept = fit_calibration(sorted(bins.collect()))
    return replace(model, slope=slope, intercept=intercept)


def _longest_matching_rule(
    rules: Mapping[str, str], host: Column, path: Column
) -> Column:
    """Return the longest matching rule and its verdict, breaking ties by the longer host."""
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "A rule is a host and a path, such as example.net/en/, and its verdict allow or block"
        )
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        domain, _, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            f"/{path_prefix}"
        )
        cases.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block), `score` and the acceptance `probability`.

    `rules` maps a lowercase host and path prefix, such as `example.net/en/`, to a verdict. A rule matches that
    prefix on its host and all subdomains, and the longest match takes precedence. Unmatched URLs are allowed if
    their probability is at least `min_probability`. If no model is given, one is trained on all the URLs with weak
    labels: the rule's verdict if any, else rejected if the host matches SUSPICIOUS_HOST_PATTERN, else accepted.

    A URL that is null or lacks `://` gets an empty host and path and is classified by the model. Long URLs are not
    truncated. Duplicate rows and nulls in other columns pass through. Result columns overwrite input columns of the
    same name, and empty input returns an empty result. All columns are shuffled, so drop wide ones first.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed = packed(
        pages,
        "url",
        host.alias("host"),
        path.alias("path"),
        normalize_url("url").alias("shape"),
    )
    parsed = materialize(
        parsed.withColumn(
            "ruling", _longest_matching_rule(rules, F.col("host"), F.col("path"))
        )
    )
    weak_label = F.coalesce(
        F.col("ruling.verdict") == "allow",
        ~F.col("host").rlike(SUSPICIOUS_HOST_PATTERN),
    )
    model = model or train_url_model(parsed.select("url", weak_label.alias("accepted")))
    scores = score_normalized_urls(
        materialize(parsed.select("shape").distinct()), model
    )

    # Salt by file name and row index in the materialized table, which distinguish even exact duplicate rows.
    salted = parsed.withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    probability = 0.5 + 0.5 * F.tanh(
        (model.slope * F.col("score") + model.intercept) / 2
    )
    model_verdict = F.when(probability >= min_probability, "allow").otherwise("block")
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruling.rule"),
        "verdict": F.coalesce("ruling.verdict", model_verdict),
        "score": F.col("score"),
        "probability": probability,
    }
    return unpack_with_results(
        salted_lookup(salted, scores, "shape", spread_by="place"), results
    )
