"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word gets a positive score: the probability that similar words are content. Each tag gets a negative score:
the log of its content probability, which is near zero for tags common in articles and strongly negative for tags
that separate articles from boilerplate. A linear scan finds the contiguous region with the highest total score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import sanitize_text
from vigilake.llm.html_tokens import Token, tokenize_html
from vigilake.llm.joins import hash_sample

ContentProbabilities = Mapping[tuple[str, str], float]


def content_prior(zone: str, kind: str) -> float:
    """Return the prior content probability, used for unseen features and for smoothing with a pseudocount of 2."""
    if zone in ("outside", "fringe"):
        return 0.05
    return 0.5 if kind.startswith("menu") else 0.9


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice (earliest and shortest on ties), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, stop)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = stop, 0.0
    return best_slice


def _extract_features(
    tokens: Sequence[Token], use_landmark: bool
) -> list[tuple[str, str]]:
    if use_landmark:
        return [
            ("inside" if token.in_landmark else "outside", token.kind)
            for token in tokens
        ]
    return [("core" if token.in_core else "fringe", token.kind) for token in tokens]


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the start and stop token indices and the text of each non-blank block."""
    stop = 0
    for _, block_tokens in groupby(tokens, key=lambda token: token.ends_block):
        texts = [token.text for token in block_tokens]
        start, stop = stop, stop + len(texts)
        if text := " ".join("".join(texts).split()):
            yield start, stop, text


def extract_page_text(html: str, content_probs: ContentProbabilities) -> str:
    """Return the blocks overlapping the top-scoring region, one per line, or "" if the region has only links."""
    tokens = tokenize_html(html)
    features = _extract_features(tokens, any(token.in_landmark for token in tokens))
    token_probs = [
        content_probs.get(feature) or content_prior(*feature) for feature in features
    ]
    scores = [
        token.words * prob if token.text else math.log(prob)
        for token, prob in zip(tokens, token_probs)
    ]
    region = find_max_subarray(scores)
    if not any(token.words and token.kind == "word" for token in tokens[region]):
        return ""
    return "\n".join(
        text
        for start, stop, text in _iter_text_blocks(tokens)
        if start < region.stop and stop > region.start
    )


def _label_content_tokens(
    tokens: Sequence[Token], known_text: str | None
) -> list[bool]:
    """Label each token as content or not. Return an empty list if the page has no ground truth text or landmark."""
    if known_text is not None:
        lines = set(known_text.split("\n"))
        match_indices = [
            i
            for start, stop, text in _iter_text_blocks(tokens)
            if text in lines
            for i in (start, stop - 1)
        ]
        return [
            bool(match_indices) and match_indices[0] <= i <= match_indices[-1]
            for i in range(len(tokens))
        ]
    word_indices = [
        i
        for i, token in enumerate(tokens)
        if token.in_landmark and token.words and token.kind == "word"
    ]
    return [
        token.in_landmark
        and (
            word_indices[0] <= i <= word_indices[-1]
            or not token.kind.startswith("menu")
        )
        for i, token in enumerate(tokens if word_indices else ())
    ]


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for html, known_text in zip(batch["html"], batch["known_text"]):
            tokens = tokenize_html(html.as_py())
            labels = _label_content_tokens(tokens, known_text.as_py())
            # Also count each page with its landmark ignored, to learn probabilities for pages that have none.
            for use_landmark in {False, any(token.in_landmark for token in tokens)}:
                for token, feature, label in zip(
                    tokens, _extract_features(tokens, use_landmark), labels
                ):
                    count = token.words if token.text else 1
                    total_counts[feature] += count
                    content_counts[feature] += count * label
    if total_counts:
        rows = [
            {
                "zone": zone,
                "kind": kind,
                "seen": n,
                "content": content_counts[zone, kind],
            }
            for (zone, kind), n in total_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


def fit_content_probabilities(
    pages: DataFrame, known_text_col: str | None = None, max_pages: int = 10_000
) -> ContentProbabilities:
    """Estimate the smoothed content probability for each zone and token kind from labelled pages.

    `known_text_col` names the column with the ground truth main text. Pages without ground truth are labelled from
    their `<article>` or `<main>` element, or skipped if they have neither. Uses the `max_pages` pages with the
    lowest `page_id` hashes. The result has at most 28 entries.
    """
    sampled_ids = hash_sample(pages.select("page_id").dropna(), "page_id", max_pages)
    ground_truth = (
        F.col(known_text_col) if known_text_col else F.lit(None).cast("string")
    )
    labelled_df = pages.select(
        "page_id", sanitize_text("html").alias("html"), ground_truth.alias("known_text")
    )
    counts = labelled_df.join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    ).mapInArrow(_count_labels, "zone string, kind string, seen long, content long")
    totals = counts.groupBy("zone", "kind").sum("content", "seen").collect()
    return {
        (zone, kind): (content_count + 2 * content_prior(zone, kind))
        / (total_count + 2)
        for zone, kind, content_count, total_count in totals
    }


def extract_main_text(
    pages: DataFrame, content_probs: ContentProbabilities
) -> DataFrame:
    """Add `text`, the article extracted from the full `html` without boilerplate, scripts, styles or markup.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines. Null,
    empty or wordless HTML yields an empty string, and malformed markup is parsed on a best-effort basis. Rows are
    processed independently, so duplicates and nulls in other columns are preserved. An existing `text` column is
    overwritten. Empty input returns an empty result.
    """

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), content_probs) for html in htmls],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(sanitize_text("html")))
