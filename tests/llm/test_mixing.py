import numpy as np
import pytest

from tests.llm.corpora import prose, table
from tests.support import assert_rows_equal, collect_records
from vigilake.llm import queries
from vigilake.llm.mixing import apply_mixture, fit_sampling_rates, plan_mixture

POSTERIORS_SCHEMA = "doc_id long, n_tokens long, posterior array<double>"
LABELLED_SCHEMA = "text string, domain string"
DOMAIN_ALPHABETS = {"a": "abcdefgh", "b": "stuvwxyz"}


def fitted(spark, token_counts, posteriors, weights, **kwargs):
    posteriors_df = table(
        spark,
        zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist()),
        POSTERIORS_SCHEMA,
    )
    return (
        fit_sampling_rates(posteriors_df.coalesce(2), weights, **kwargs)
        .orderBy("doc_id")
        .toPandas()["rate"]
        .to_numpy()
    )


def make_labelled_examples(spark):
    examples = [
        (prose(seed, 500, letters), domain)
        for domain, letters in DOMAIN_ALPHABETS.items()
        for seed in range(4)
    ]
    return table(
        spark,
        [*examples, (None, "a"), ("stray", None), ("stray", "c")],
        LABELLED_SCHEMA,
    )


def test_query_meets_target_weights_and_identifies_languages(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, str(corpus_dir), "documents")
    plan = queries.mixture_plan(spark, str(corpus_dir)).join(docs, "doc_id").toPandas()
    assert len(plan) == docs.count() and (plan["domain"] == plan["lang"]).mean() > 0.97
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        expected_tokens = (
            plan["rate"] * plan["n_tokens"] * plan[f"posterior_{domain}"]
        ).sum()
        assert expected_tokens / plan["n_tokens"].sum() == pytest.approx(
            weight, abs=1e-4
        )
    assert (plan["copies"] - plan["rate"]).abs().max() < 1
    assert plan["copies"].mean() == pytest.approx(plan["rate"].mean(), abs=0.05)


def test_soft_assignments_meet_targets_with_both_rate_bounds_active(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 400)
    posteriors = rng.dirichlet([0.8, 0.4, 0.4], 400)
    rates = fitted(
        spark,
        token_counts,
        posteriors,
        [4, 9, 7],
        budget_share=0.5,
        max_rate=1.5,
        tolerance=1e-4,
    )
    assert (rates * token_counts) @ posteriors / (
        0.5 * token_counts.sum()
    ) == pytest.approx([0.2, 0.45, 0.35], abs=1e-3)
    assert rates.min() == 0 and rates.max() == 1.5


def test_infeasible_target_yields_closest_feasible_rates(spark):
    rates = fitted(
        spark, np.array([90, 10]), np.eye(3)[:2], [0.45, 0.45, 0.1], max_rate=2
    )
    assert rates == pytest.approx([0.5, 2], abs=1e-4)


def test_handles_mixed_domain_blank_duplicate_and_long_documents(spark):
    mixed_text = (
        prose(8, 400, DOMAIN_ALPHABETS["a"])
        + " "
        + prose(8, 400, DOMAIN_ALPHABETS["b"])
    )
    rows = [
        (1, prose(9, 50_000, DOMAIN_ALPHABETS["b"])),
        (2, mixed_text),
        (3, None),
        (4, " "),
        (5, "x y"),
        (5, "x y"),
        (None, "z"),
    ]
    docs = table(
        spark, [(*row, "own") for row in rows], "doc_id long, text string, rate string"
    )
    plan = {
        row["doc_id"]: row
        for row in collect_records(
            plan_mixture(docs, make_labelled_examples(spark), {"a": 1, "b": 1})
        )
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in plan.items()} == {
        1: 50_000,
        2: 800,
        3: 0,
        4: 0,
        5: 4,
        None: 1,
    }
    assert (
        dict(plan[1]["posterior"])["b"] > 0.99
        and 0.3 < dict(plan[2]["posterior"])["b"] < 0.7
    )
    assert (
        dict(plan[3]["posterior"]) == {"a": 0.5, "b": 0.5} and plan[3]["domain"] == "a"
    )


def test_replicates_rows_as_planned_and_preserves_input_columns(spark):
    docs = table(
        spark,
        [(1, "a", "x"), (2, None, "y"), (None, "c", "z")],
        "doc_id long, text string, copies string",
    )
    plan = table(spark, [(1, 0), (2, 2), (None, 1)], "doc_id long, copies int")
    assert_rows_equal(
        apply_mixture(docs, plan), [(2, None, "y"), (2, None, "y"), (None, "c", "z")]
    )


def test_empty_tables(spark):
    assert (
        plan_mixture(table(spark, []), make_labelled_examples(spark), {"a": 1}).count()
        == 0
    )
    plan = plan_mixture(
        table(spark, [(1, "word")]), table(spark, [], LABELLED_SCHEMA), {"a": 1, "b": 1}
    )
    assert_rows_equal(plan.select("doc_id", "rate", "copies"), [(1, 1.0, 1)])
