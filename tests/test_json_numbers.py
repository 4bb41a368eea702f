"""Test that JSON numbers read into string fields keep their original text. All documents are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import make_bronze_report, make_dataframe, make_page
from tests.support import assert_rows_equal, collect_sorted_rows
from vigilake.care.raw_files import extract_raw_fields
from vigilake.functions.strict_json import read_json
from vigilake.reports.bronze import extract_bronze_reports
from vigilake.reports.pages import parse_pages, read_pages
from vigilake.reports.silver import CHILD_LISTS, child_rows
from vigilake.schemas import (
    JSON_FILES_SCHEMA,
    REPORT_BRONZE_SCHEMA,
    REPORT_PAGES_SCHEMA,
    string_schema,
)

NUMBERS = [
    "2.50",
    "1e3",
    "0.0005",
    "1e999",
    "801.0",
    "12345678.5",
    "123456789012345678.25",
    "-0",
    "7",
    "9" * 50,
    "-1E+2",
]


def report_json(number):
    return f'{{"safetyreportid": "n{number}", "patient": {{"patientsex": {number} , "drug": [{{"dose": {number}}}]}}}}'


@pytest.mark.parametrize("neighbour", ["{}", '{"patient": "mistyped"}'])
def test_preserves_number_text_in_bronze_reports_and_nested_arrays(spark, neighbour):
    content = (
        '{"results": [' + ", ".join([*map(report_json, NUMBERS), neighbour]) + "]}"
    )
    reports_df = extract_bronze_reports(
        make_dataframe(spark, [make_page(1, content)], REPORT_PAGES_SCHEMA)
    )
    assert_rows_equal(
        reports_df.select("patientsex", "drugs_json"),
        ((number, f'[{{"dose":{number}}}]') for number in NUMBERS),
    )


def test_preserves_number_text_in_response_array_file(spark, tmp_path):
    (tmp_path / "pages.json").write_text('[{"results": [' + report_json("2.50") + "]}]")
    assert collect_sorted_rows(
        extract_bronze_reports(read_pages(spark, str(tmp_path))), "patientsex"
    ) == [("2.50",)]


@pytest.mark.parametrize("child", CHILD_LISTS, ids=lambda child: child.table)
def test_preserves_number_text_in_child_rows(spark, child):
    array_json = (
        "[" + ",".join(f'{{"{child.name_field}":{number}}}' for number in NUMBERS) + "]"
    )
    child_df = child_rows(
        make_dataframe(
            spark,
            [make_bronze_report("1", **{child.cell: array_json})],
            REPORT_BRONZE_SCHEMA,
        ),
        child,
    )
    assert_rows_equal(
        child_df.select(child.index, child.name_field), enumerate(NUMBERS, 1)
    )


@pytest.mark.parametrize("event", ["{}", '["mistyped"]'])
def test_preserves_number_text_in_raw_files(spark, event):
    files = (
        {
            "file_path": n,
            "json_content": f'{{"event": {event},\n "event_hub_offset":\n {n}\n}}',
        }
        for n in NUMBERS
    )
    assert_rows_equal(
        extract_raw_fields(make_dataframe(spark, files, JSON_FILES_SCHEMA)).select(
            "file_path", "event_hub_offset"
        ),
        zip(NUMBERS, NUMBERS),
    )


def test_declared_total_accepts_whole_numbers_in_any_notation(spark):
    totals = {
        "20000000.0": 20_000_000,
        "2e7": 20_000_000,
        "9007199254740993": 2**53 + 1,
        "2.5": None,
        "1e999": None,
    }
    pages = (
        make_page(n, f'{{"meta": {{"results": {{"total": {text}}}}}, "results": []}}')
        for n, text in enumerate(totals)
    )
    parsed_df = parse_pages(
        make_dataframe(spark, pages, REPORT_PAGES_SCHEMA), string_schema(["a"])
    )
    assert_rows_equal(
        parsed_df.select("page_id", "declared_total"), enumerate(totals.values())
    )


def test_preserves_strings_and_rejects_malformed_numbers(spark):
    strings = [": 1.5,", '\\": 2.0}', '{"b": 1.50, "c": 1}', 'x\\"' * 100_000]
    valid_cases = [
        (
            json.dumps(
                {"a": text, **dict.fromkeys(map(str, range(5000)), 1), "b": 0.5}
            ),
            text,
        )
        for text in strings
    ]
    malformed_cases = [
        (f'{{"b": 0.5, "a": {number}}}', None)
        for number in ("01.5", "1.", "1.5.2", "1e", "+1.5")
    ]
    documents_df = spark.createDataFrame(
        valid_cases + malformed_cases, "text string, expected string"
    )
    assert (
        documents_df.filter(
            ~read_json("text", string_schema("ab"))["a"].eqNullSafe(F.col("expected"))
        ).count()
        == 0
    )
