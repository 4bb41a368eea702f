import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import fetch_sql_rows, table
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.llm import duckdb_sql, joins, queries, url_filter
from vigilake.llm.url_filter import (
    fit_calibration,
    classify_urls,
    score_normalized_urls,
    train_url_model,
)

LABELLED_SCHEMA = "url string, accepted boolean"
WORDS_BY_LABEL = {
    True: "library science garden history recipe museum".split(),
    False: "casino pills bonus xxl bets win4u".split(),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    return [
        (
            "https://{}-{}.example/{}".format(
                *rng.choices(WORDS_BY_LABEL[n % 2 == 0], k=3)
            ),
            n % 2 == 0,
        )
        for n in range(count)
    ]


def log_likelihood(normalized_url: str, training_urls: list[str]) -> float:
    def extract_ngrams(text):
        return [("\x02" * 4 + text + "\x03")[i : i + 5] for i in range(len(text) + 1)]

    training_ngrams = [
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ]
    total = 0.0
    for ngram in extract_ngrams(normalized_url):
        probability = 1 / 256
        for order in range(5):
            next_chars = [
                other[4]
                for other in training_ngrams
                if other[4 - order : 4] == ngram[4 - order : 4]
            ]
            if len(next_chars) >= 2:
                probability = (
                    next_chars.count(ngram[4]) + len(set(next_chars)) * probability
                ) / (len(next_chars) + len(set(next_chars)))
        total += math.log(probability)
    return total / (len(normalized_url) + 1)


def test_url_verdicts_match_sql_rules_and_fall_back_to_model(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, str(corpus_dir))
    rule_verdicts_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("verdict")),
    )
    assert_rows_equal(
        rule_verdicts_df, fetch_sql_rows(duckdb_sql.URL_RULE_VERDICTS, corpus_dir)
    )
    model_verdicts_df = (
        verdicts_df.where("rule IS NULL")
        .selectExpr("verdict", "probability >= 0.5")
        .distinct()
    )
    assert collect_sorted_rows(model_verdicts_df) == [("allow", True), ("block", False)]


def test_url_verdicts_block_spam_hosts_and_allow_others(spark, sample_data):
    unmatched_pdf = (
        queries.url_verdicts(spark, str(sample_data / "sf0.1"))
        .where("rule IS NULL")
        .toPandas()
    )
    # In the sample data, a host is spam if and only if it contains a hyphen.
    block_rates = (
        (unmatched_pdf["verdict"] == "block")
        .groupby(unmatched_pdf["host"].str.contains("-"))
        .mean()
    )
    assert block_rates[True] > 0.98 and block_rates[False] < 0.02


@pytest.mark.parametrize("broadcast_values", [0, joins.BROADCAST_VALUES])
def test_scores_match_reference_markov_model(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(joins, "BROADCAST_VALUES", broadcast_values)
    accepted = ["abc.org/abc", "abd.org", "é🙂.org"]
    rejected = ["xbc.net/x", "xxx.net"]
    training_rows = [(url, 1, 0) for url in accepted] + [
        (url, 0, 1) for url in rejected
    ]
    model = url_filter._count_ngrams(
        table(spark, training_rows, "shape string, accepted long, rejected long")
    )
    test_urls = ["abc.net/ab", "", "q\nq", "🙂🙂é🙂.org"]
    expected = [
        (url, log_likelihood(url, accepted) - log_likelihood(url, rejected))
        for url in test_urls
    ]
    assert_rows_equal(
        score_normalized_urls(table(spark, zip(test_urls), "shape string"), model),
        expected,
    )


def test_classifies_unseen_urls(spark):
    training_rows = generate_labelled_urls(1, 120)
    model = train_url_model(
        table(
            spark, [*training_rows, (None, True), ("unlabelled", None)], LABELLED_SCHEMA
        )
    )
    verdicts_df = classify_urls(
        table(
            spark,
            set(generate_labelled_urls(2, 200)) - set(training_rows),
            LABELLED_SCHEMA,
        ),
        {},
        model,
    )
    assert collect_sorted_rows(
        verdicts_df.select("accepted", "verdict").distinct()
    ) == [(False, "block"), (True, "allow")]
    accepted, rejected = (
        {url for url, label in training_rows if label == target_label}
        for target_label in (True, False)
    )
    end_grams_df = model.grams.where(F.col("gram") == url_filter.END)
    assert collect_sorted_rows(end_grams_df, "accepted", "rejected") == [
        (len(accepted | {None}), len(rejected))
    ]


def test_calibration_recovers_logistic_curve():
    probabilities = {n / 10: 1 / (1 + math.exp(2 - 2 * n / 10)) for n in range(-20, 41)}
    histogram = [
        (score, round(10**6 * p), round(10**4 * (1 - p)))
        for score, p in probabilities.items()
    ]
    assert fit_calibration(histogram) == pytest.approx((2, -2), abs=0.01)
    assert fit_calibration([(1.0, 5, 0)]) == fit_calibration([]) == (0, 0)


def test_classifies_edge_case_urls_with_insufficient_calibration_data(spark):
    long_path = "/" + "a1é" * 100_000
    rows = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("x://A.Net/", "a.net", "/", "net/", "block"),
        ("x://A.Net/", "a.net", "/", "net/", "block"),
        ("x://a.net?/", "a.net", "", None, "allow"),
        ("x://internet/", "internet", "/", None, "allow"),
        (f"x://b{long_path}#x://net/", "b", long_path, None, "allow"),
    ]
    pages_df = table(
        spark,
        [(row[0], "own", "own", None) for row in rows],
        "url string, host string, shape string, row long",
    )
    verdicts_df = classify_urls(pages_df, {"net/": "block"})
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "shape"),
        [(*row, "own") for row in rows],
    )


def test_empty_table(spark):
    assert classify_urls(table(spark, [], "url string"), queries.URL_RULES).count() == 0
