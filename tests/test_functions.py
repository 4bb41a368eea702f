import json
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import ArrayType

from tests.support import collect_sorted_rows
from vigilake.functions.clock import (
    current_timestamp_iso,
    format_year_month,
    seconds_between,
    utc_date,
    utc_hour,
)
from vigilake.functions.measures import percent, total
from vigilake.functions.parsing import (
    null_field_names,
    read_day,
    read_number,
    read_time,
    read_written_date,
)
from vigilake.functions.strict_json import json_type, parse_json_variant, read_json
from vigilake.schemas import string_schema

TIMESTAMP_CASES = {
    "2021-03-04": datetime(2021, 3, 4),
    "2021-03-04T05:06:07": datetime(2021, 3, 4, 5, 6, 7),
    "2021-03-04 05:06:07.5": datetime(2021, 3, 4, 5, 6, 7, 500000),
    "2021-03-04T05:06:07.123456Z": datetime(2021, 3, 4, 5, 6, 7, 123456),
    "2021-03-04T23:30:00-05:30": datetime(2021, 3, 5, 5),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
    **dict.fromkeys(
        [
            None,
            "",
            "2021",
            "2021-3-4",
            " 2021-03-04",
            "2021-03-04\n",
            "2021-02-30",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-03-04Z",
            "2021-03-04T05:06",
            "2021-03-04T24:00:00",
            "2021-03-04T05:06:60",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-03-04T05:06:07.1234567",
            "2021-03-04T05:06:07+0100",
            "2021-03-04t05:06:07",
            "now",
        ]
    ),
}
LOCAL_DATE_CASES = {
    "2021-03-04T23:30:00-05:30": date(2021, 3, 4),
    "2021-03-04T25:00:00": None,
    "20210304": None,
}
COMPACT_DATE_CASES = {
    "20240229": date(2024, 2, 29),
    "00010101": date(1, 1, 1),
    **dict.fromkeys(
        [
            None,
            "",
            "20230229",
            "20181345",
            "2018013",
            "202401011",
            " 20240101",
            "00000101",
            "２０２４０１０１",
        ]
    ),
}
NUMBER_CASES = {
    **{
        "3206.0": 3206.0,
        " 12 ": 12.0,
        "+7": 7.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "5.": 5.0,
        "01": 1.0,
        "1e-999": 0.0,
    },
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "NaN",
            "Infinity",
            "1e999",
            "5d",
            "5f",
            "1,204",
            "0x10",
            "\t5",
            "٣",
            ".",
            "1e",
        ]
    ),
}
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def evaluate_column(spark, texts, column):
    return dict(
        collect_sorted_rows(
            spark.createDataFrame([(text,) for text in texts], "text string").select(
                "text", column
            )
        )
    )


def reference_json_type(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return JSON_TYPES.get(
            type(json.loads(text, parse_constant=reject_constant)), "number"
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def documents():
    """Generate synthetic JSON documents, most of them deliberately corrupted by random edits."""
    rng = random.Random(5)
    tokens = [
        *"{}[]\",:'\\ \n\t01.-e/",
        "NaN",
        "null",
        "true",
        ",null]",
        "\ufeff",
        "é",
        "",
    ]
    texts = {"", "1,2", "1],[2", '{},null],"seal":1}'}
    for valid_json in [
        '{"a": "x", "b": {"c": [1, 2.5e3, null]}}',
        '[{"a": 1}, {}]',
        '"text"',
        "-12",
        "null",
        "true",
    ]:
        texts.add(valid_json)
        for _ in range(250):
            position = rng.randrange(len(valid_json) + 1)
            texts.add(
                valid_json[:position]
                + rng.choice(tokens)
                + valid_json[position + rng.choice([0, 0, 1, 99]) :]
            )
    return texts


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (read_time, TIMESTAMP_CASES),
        (read_written_date, LOCAL_DATE_CASES),
        (read_day, COMPACT_DATE_CASES),
        (read_number, NUMBER_CASES),
    ],
)
def test_parsers_accept_only_their_expected_format(spark, reader, expected):
    assert evaluate_column(spark, expected, reader("text")) == expected


def test_json_type_matches_strict_reference_parser(spark, documents):
    expected = {text: reference_json_type(text) for text in documents}
    assert (
        evaluate_column(spark, documents, json_type(parse_json_variant("text")))
        == expected
    )


@pytest.mark.parametrize(
    ("schema", "kind"),
    [(string_schema("a"), "object"), (ArrayType(string_schema("a")), "array")],
)
def test_read_json_accepts_only_valid_json_of_schema_type(
    spark, documents, schema, kind
):
    expected = {text: reference_json_type(text) == kind for text in documents}
    assert (
        evaluate_column(spark, documents, read_json("text", schema).isNotNull())
        == expected
    )


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    schema = string_schema(["a", "z"]).add("inner", string_schema("b"))
    text = '{"a": 7, "A": "other case", "inner": [{"b": "x"}], "z": "kept"}'
    assert evaluate_column(spark, [text], read_json("text", schema)) == {
        text: {"a": "7", "z": "kept", "inner": None}
    }


def test_time_functions_use_utc_and_round_down(spark):
    instant = read_time("'1969-12-31T23:59:59.25'")
    iso_timestamp = current_timestamp_iso(datetime(2025, 1, 2, tzinfo=timezone.utc))
    columns = (
        utc_date(instant),
        utc_hour(instant),
        seconds_between(instant, read_time("'1970-01-01'")),
        iso_timestamp,
    )
    assert collect_sorted_rows(
        spark.range(1).select(*columns, format_year_month(read_day("'00010203'")))
    ) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23),
            0.75,
            "2025-01-02T00:00:00.000000+00:00",
            "0001-02",
        )
    ]


def test_measures_handle_nulls_and_zero_denominator(spark):
    df = spark.createDataFrame([(None, 0, 1)], "a int, b int, c int")
    assert collect_sorted_rows(
        df.select(percent(df.c, df.b), null_field_names("c", "a", "b"))
    ) == [(None, "a")]
    assert collect_sorted_rows(df.agg(total("a"))) == [(0,)]
