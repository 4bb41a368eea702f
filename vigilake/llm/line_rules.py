"""Quality filtering with line-level rules followed by document-level thresholds.

Each line is checked against navigation, boilerplate and punctuation rules. Failing lines are removed, and a
document is rejected if it loses too much text as a result. A good article with a cookie notice is kept without
the notice, while a page of menus is dropped. Runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.columns import (
    WORD_PATTERN,
    sanitize_text,
    packed,
    unpack_with_results,
    encode_utf8,
)
from vigilake.operators.shaping import with_columns_evaluated_once

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LINE_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]|:\s*$"""
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>~^=+@_]{2,}"
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·]\s"
# Phrases from navigation controls and notices that sites repeat on every page.
NAVIGATION_PATTERN = (
    "home|menu|search|next(?: page)?|previous(?: page)?|back to top|skip to (?:main )?content|read more"
    r"|log ?in|sign (?:in|up)|share this|page \d+ of \d+"
)
BOILERPLATE_PATTERN = (
    r"©|all rights reserved|copyright (?:\(c\) )?\d{4}|(?:privacy|cookie) policy|terms of (?:use|service)"
    "|(?:uses?|accept) cookies|enable javascript|subscribe to our|follow us on|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns for line-level and document-level filtering."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3
    max_separators_per_word: float = 0.2
    max_mark_runs_per_word: float = 0.25
    max_notice_chars: int = 200
    navigation_phrases: str = NAVIGATION_PATTERN
    boilerplate_phrases: str = BOILERPLATE_PATTERN


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    occurrences = Counter(ngrams)
    num_covered = 0
    end = 0
    for start, ngram in enumerate(ngrams):
        if occurrences[ngram] > 1:
            num_covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return num_covered


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, WHITESPACE_AND_CONTINUATION_BYTES))
    num_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_text_statistics(text.as_py()) for text in texts], pa.list_(pa.int64())
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them. Blank lines pass."""

    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        match_count, word_count = (
            F.regexp_count(line, F.lit(regex)) for regex in (pattern, WORD_PATTERN)
        )
        return line.rlike(pattern) & (match_count > max_per_word * word_count)

    is_short = F.length(line) <= rules.max_notice_chars
    is_nav_control = is_short & line.rlike(
        rf"(?iU)^\W*(?:{rules.navigation_phrases})\W*$"
    )
    lacks_sentence_end = ~line.rlike(SENTENCE_END_PATTERN) & line.rlike(WORD_PATTERN)
    return (
        F.when(
            exceeds_density(MENU_SEPARATOR_PATTERN, rules.max_separators_per_word)
            | is_nav_control,
            "navigation",
        )
        .when(is_short & line.rlike(f"(?i){rules.boilerplate_phrases}"), "boilerplate")
        .when(
            lacks_sentence_end
            | exceeds_density(PUNCTUATION_RUN_PATTERN, rules.max_mark_runs_per_word),
            "punctuation",
        )
    )


def _apply_line_rules(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the packed rows with per-line rule results, and the expressions for the output columns."""
    statistics_udf = F.arrow_udf(_compute_batch_statistics, "array<long>")
    packed_df = packed(
        docs,
        sanitize_text("text").alias("text"),
        statistics_udf(encode_utf8("text")).alias("statistics"),
    )
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("fault")
        ),
    )
    packed_df = with_columns_evaluated_once(packed_df, lines=lines)
    packed_df = with_columns_evaluated_once(
        packed_df,
        clean=F.array_join(
            F.filter("lines", lambda line: line.fault.isNull())["text"], "\n"
        ),
    )

    def count_failed_lines(rule_name: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.fault == rule_name))

    counts = {name: F.col("statistics")[i] for i, name in enumerate(STATISTIC_COLUMNS)}
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
    removed_fraction = (F.length("text") - F.length("clean")) / F.greatest(
        F.length("text"), F.lit(1)
    )
    return packed_df, {
        **counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        **{
            f"{rule_name}_lines": count_failed_lines(rule_name)
            for rule_name in LINE_RULE_NAMES
        },
        "lost_share": removed_fraction,
        "clean_text": F.col("clean"),
    }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add statistics for the full `text`, failed line counts per rule, `clean_text`, `lost_share` and `kept`.

    Words are split on ASCII whitespace. `base_failed` flags texts that are too short or have too many words in
    repeated 8-grams; these are always rejected. Null or empty text has zero counts and therefore fails.
    Values exactly at a threshold pass. Rows are processed independently, so duplicates and nulls in other columns
    are preserved. Output columns overwrite input columns of the same name. Empty input returns an empty result.
    """
    return unpack_with_results(*_apply_line_rules(docs, rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass, with their original columns and with failing lines removed from `text`."""
    packed_df, result_columns = _apply_line_rules(docs, rules)
    return unpack_with_results(
        packed_df.filter(result_columns["kept"]), {"text": result_columns["clean_text"]}
    )
