"""Read, parse and store report API pages. Each page is a JSON document with its reports under `results`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from vigilake.functions.clock import utc_date
from vigilake.functions.measures import zero_if_null
from vigilake.functions.parsing import read_number
from vigilake.functions.strict_json import (
    NUMBER_MARKER,
    parse_json_strict,
    quote_numbers,
    read_json,
    unquote_numbers,
    strip_byte_order_mark,
)
from vigilake.jobs import Summary, job
from vigilake.operators.shaping import with_columns_evaluated_once
from vigilake.schemas import REPORT_PAGES_SCHEMA, string_schema
from vigilake.sources.extracts import read_parquet, repartition_if_needed
from vigilake.sources.file_listing import read_whole_files
from vigilake.sources.json_files import contains_parquet
from vigilake.sources.tables import TableLayout, commit

RAW_LAYOUT = TableLayout(folders=["fetch_date"], order=["run_id", "page_id"])

# Safe to split on: within one JSON document, a line ending in `}` is never followed by one starting with `{`.
_RESPONSE_SEPARATOR_PATTERN = r"(?<=\})[ \t\r]*\n\s*(?=\{)"


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read fetched pages from a Parquet table or a directory tree of `.json` files.

    A JSON file holds a single response, newline-delimited responses, or an array of responses. Each directory
    is treated as one run, and the file modification time is used as the fetch time.
    """
    if contains_parquet(spark, location):
        return repartition_if_needed(
            read_parquet(spark, location, REPORT_PAGES_SCHEMA), location
        )
    content = strip_byte_order_mark(F.col("content"))
    elements = parse_json_strict(
        quote_numbers(content, NUMBER_MARKER), ArrayType(StringType())
    )
    page_array = F.when(content.startswith("["), F.transform(elements, unquote_numbers))
    responses = read_whole_files(spark, location, ".json").select(
        "file_path",
        F.col("modified_at").alias("fetched_at"),
        F.posexplode(
            F.coalesce(page_array, F.split(content, _RESPONSE_SEPARATOR_PATTERN))
        ).alias("place", "page_json"),
    )
    pagination = F.from_json(
        "page_json", "meta struct<results: struct<skip: int, limit: int>>"
    )
    return responses.select(
        (F.shiftright(F.xxhash64("file_path"), 1) + F.col("place")).alias("page_id"),
        F.xxhash64(F.regexp_replace("file_path", "/[^/]*$", "")).alias("run_id"),
        "fetched_at",
        zero_if_null(pagination["meta"]["results"]["skip"]).alias("page_skip"),
        zero_if_null(pagination["meta"]["results"]["limit"]).alias("page_limit"),
        "page_json",
    )


def parse_pages(
    pages: DataFrame, report_schema: DataType, number_mark: str | None = ""
) -> DataFrame:
    """Parse each page, adding `results` (its reports in the given schema) and the `declared_total` of its run.

    Both are null for a malformed page, i.e. one that is not a JSON object with a `results` array.
    `number_mark` is passed through to `read_json`.
    """
    meta_schema = StructType().add("results", string_schema(["total"]))
    schema = (
        StructType().add("meta", meta_schema).add("results", ArrayType(report_schema))
    )
    parsed = with_columns_evaluated_once(
        pages,
        _page=read_json(strip_byte_order_mark(F.col("page_json")), schema, number_mark),
    )
    total_path = "_page.meta.results.total"
    decimal_total = F.when(
        read_number(total_path).isNotNull(),
        F.col(total_path).try_cast("decimal(38, 19)"),
    )
    integer_total = F.when(decimal_total % 1 == 0, decimal_total.try_cast("bigint"))
    results = F.col("_page.results")
    columns = {
        "results": results,
        "declared_total": F.when(results.isNotNull(), integer_total),
    }
    return parsed.withColumns(columns).drop("_page")


@job
def keep_raw_pages(spark: SparkSession, pages: str, raw: str) -> Summary:
    """Append new pages to the RAW `pages` table, partitioned by fetch date and sorted by run.

    The table is append-only, so no run overwrites another. A run has only a few pages, so partitioning
    by run would create too many small files.
    """
    dated_pages = read_pages(spark, pages).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    with commit(spark, raw) as txn:
        return {
            "new_pages": txn.insert_new(
                "pages", dated_pages, ["run_id", "page_id", "fetched_at"], RAW_LAYOUT
            )
        }
