"""Strict JSON parsers that accept exactly one complete, well-formed value.

Spark's JSON functions ignore trailing content after the first value, and `from_json` returns partial
results on a parse error. Both would let malformed documents pass as valid. These parsers embed the
input in a wrapper document that parses only if the input is a single complete value. The wrapper ends
with a checksum of the input, so the input cannot inject its own closing sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Numeric field values that a parser would reformat: decimals, exponents, very long integers and negative zero.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_LOSSY_NUMBER_PATTERN = rf"(?:{_INTEGER_PATTERN}(?:\.\d++)?[eE][+-]?\d++|{_INTEGER_PATTERN}\.\d++|-?[1-9]\d{{18,}}+|-0)(?=\s*+[,}}])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'

# Unicode noncharacters, which are reserved for internal use by applications.
NUMBER_MARKER = "\ufdd0\ufde1\ufdd5"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def parse_json_variant(text: Column | str) -> Column:
    """Parse JSON as a VARIANT; null if invalid. A JSON `null` yields a variant null rather than SQL NULL."""
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == checksum,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return evaluate_once(wrapped, unwrap)


def parse_json_strict(text: Column | str, schema: DataType) -> Column:
    """Parse JSON with the given schema; null on any mismatch. String fields accept any JSON value."""
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(',null],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    wrapper_schema = (
        StructType()
        .add("pair", ArrayType(schema))
        .add("seal", "long")
        .add("fault", "string")
    )

    def unwrap(parsed: Column) -> Column:
        pair = parsed["pair"]
        return F.when(
            F.isnull(parsed["fault"])
            & (parsed["seal"] == checksum)
            & (F.array_size(pair) == 2),
            F.get(pair, 0),
        )

    return evaluate_once(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def quote_numbers(text: Column | str, marker: str = "") -> Column:
    """Quote numeric field values that a JSON parser would reformat, prefixing each with `marker`.

    A cheap regex check rules out most documents; only the rest are fully scanned, skipping string literals.
    """
    quoted = F.regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{marker}$2"')
    return F.when(
        F.rlike(text, F.lit(rf":\s*+{_LOSSY_NUMBER_PATTERN}")), quoted
    ).otherwise(F.concat(text))


def unquote_numbers(text: Column | str) -> Column:
    """Restore numbers quoted with NUMBER_MARKER to their original JSON literals."""
    return F.regexp_replace(text, f'"{NUMBER_MARKER}([^"]*)"', "$1")


def read_json(
    text: Column | str, schema: DataType, number_marker: str | None = ""
) -> Column:
    """Parse JSON with the given schema; null if it is malformed or has the wrong top-level type.

    A type mismatch in a field or array element nulls only that value. Documents that match the schema are
    parsed once; only the others are reparsed.

    Numbers are quoted before parsing so that string fields preserve their original formatting. For schemas
    with VARIANTs, pass NUMBER_MARKER to identify those numbers later, or None to disable quoting.
    """

    def parse(document: Column | str) -> Column:
        lenient_result = F.try_variant_get(
            parse_json_variant(document), "$", schema.simpleString()
        )
        return F.coalesce(parse_json_strict(document, schema), lenient_result)

    return (
        parse(text)
        if number_marker is None
        else evaluate_once(quote_numbers(text, number_marker), parse)
    )


def variant_to_struct(value: Column | str, field_names: Iterable[str]) -> Column:
    """Extract the named fields as a struct of VARIANTs, with null for missing fields. Non-objects return null."""
    return F.try_variant_get(
        value, "$", f"struct<{','.join(f'{name}:variant' for name in field_names)}>"
    )


def variant_to_map(value: Column | str) -> Column:
    """Convert an object to a map of VARIANTs. Non-objects return null."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a VARIANT: `object`, `array`, `string`, `boolean`, `null` or `number`."""
    scalar_types = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return (
        F.when(F.isnotnull(variant_to_struct(value, ())), "object")
        .when(F.isnotnull(F.try_variant_get(value, "$", "array<variant>")), "array")
        .when(
            F.isnotnull(value),
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number")),
        )
    )


def extract_variant_string(value: Column | str) -> Column:
    """Return the string value of a VARIANT, or null if it is not a JSON string."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )
