from pyspark.sql import functions as F

from tests.llm.corpora import prose, fetch_sql_rows, table
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.llm import duckdb_sql, queries
from vigilake.llm.line_rules import (
    STATISTIC_COLUMNS,
    QualityRules,
    clean_documents,
    evaluate_documents,
    first_failed_rule,
)

# Synthetic lines, some deliberately low quality, mapped to the first rule they fail.
LINE_CASES = {
    "A sentence.": None,
    "He said “stop.” And went on without an end": None,
    "These are the parts:": None,
    "这是一句话。": None,
    "": None,
    " \r": None,
    "If a > b, the first of the two is the greater one.": None,
    "We went home.": None,
    "Home | News | About us.": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies.": "boilerplate",
    "© Someone. All rights reserved.": "boilerplate",
    "cheap shoes best shoes buy shoes": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "win### big$$$ today.": "punctuation",
}


def test_query_statistics_match_sql_and_verdicts_match_labels(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, str(corpus_dir))
    assert_rows_equal(
        verdicts.select("doc_id", *STATISTIC_COLUMNS, "base_failed"),
        fetch_sql_rows(duckdb_sql.TEXT_STATISTICS, corpus_dir),
    )
    labelled = verdicts.join(
        queries.read_corpus_table(spark, str(corpus_dir), "labels"), "doc_id"
    ).toPandas()
    assert not (labelled["kept"] & labelled["base_failed"]).any()
    assert labelled[(labelled["quality"] == 1) & ~labelled["base_failed"]]["kept"].all()
    assert labelled[labelled["quality"] == 0]["kept"].mean() < 0.05


def test_reports_first_failed_rule_per_line(spark):
    lines = table(spark, zip(LINE_CASES), "line string")
    assert_rows_equal(
        lines.select("line", first_failed_rule(F.col("line"), QualityRules())),
        LINE_CASES.items(),
    )


def test_filters_lines_first_and_drops_documents_only_on_excessive_text_loss(spark):
    clean_text = prose(1, 100)
    long_text = prose(2, 200_000)
    rows = [
        (1, f"Home | News\n{clean_text}\nAll rights reserved."),
        (2, clean_text + "\na | b" * 2 + "\n" + "x" * 400),
        (3, None),
    ]
    rows += [(4, ""), (None, long_text), (6, clean_text), (6, clean_text)]
    docs = table(
        spark,
        [(*row, "k", "r", "l") for row in rows],
        "doc_id long, text string, kept string, row string, lines string",
    )
    assert_rows_equal(
        clean_documents(docs),
        [
            (*row, "k", "r", "l")
            for row in [
                (1, clean_text),
                (None, long_text),
                (6, clean_text),
                (6, clean_text),
            ]
        ],
    )
    verdicts = evaluate_documents(docs.where("doc_id < 5")).select(
        "doc_id", "kept", "navigation_lines", "boilerplate_lines"
    )
    assert collect_sorted_rows(verdicts) == [
        (1, True, 1, 1),
        (2, False, 2, 0),
        (3, False, 0, 0),
        (4, False, 0, 0),
    ]


def test_thresholds_are_inclusive(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count)) + "."

    padded = make_distinct_words(20).rjust(140, "w")
    texts = [
        make_distinct_words(20),
        make_distinct_words(19),
        "a " * 9 + make_distinct_words(21),
        "a " * 10 + make_distinct_words(21),
    ]
    texts += [padded + "\n" + "x" * 59, padded + "\n" + "x" * 60]
    assert collect_sorted_rows(
        evaluate_documents(table(spark, enumerate(texts))), "doc_id", "kept"
    ) == [(i, i % 2 == 0) for i in range(6)]


def test_empty_table(spark):
    assert clean_documents(table(spark, [])).count() == 0
