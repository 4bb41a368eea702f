"""Normalize Bronze reports into three Silver tables: typed events, reactions and drugs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vigilake.functions.clock import format_year_month
from vigilake.functions.parsing import or_empty, read_day, read_number
from vigilake.functions.strict_json import read_json, evaluate_once
from vigilake.jobs import Summary, job
from vigilake.operators.guards import (
    require_columns,
    require_no_rejects,
    require_unique,
)
from vigilake.operators.shaping import union_all, with_columns_evaluated_once
from vigilake.reports.bronze import read_bronze
from vigilake.schemas import (
    DRUG_FIELDS,
    REACTION_FIELDS,
    REPORT_BRONZE_SCHEMA,
    REPORT_FIELDS,
    REPORT_ID,
    REPORT_NUMERIC_FIELDS,
    string_schema,
)
from vigilake.sources.tables import MONTH, TableLayout, Snapshot, commit
from vigilake.sources.workspace import materialize, run_concurrently

# Lineage recorded on every Silver event.
SOURCE = "openFDA"
SOURCE_DATASET = "FDA adverse event data"


@dataclass(frozen=True)
class ChildList:
    """Mapping from a JSON array column in Bronze to a child table in Silver."""

    table: str
    cell: str
    index: str
    fields: Sequence[str]
    name_field: str


REACTIONS = ChildList(
    "reactions", "reactions_json", "reaction_index", REACTION_FIELDS, "reactionmeddrapt"
)
DRUGS = ChildList("drugs", "drugs_json", "drug_index", DRUG_FIELDS, "medicinalproduct")
CHILD_LISTS = (REACTIONS, DRUGS)
TABLES = ("events", REACTIONS.table, DRUGS.table)


def _typed_fields() -> list[Column]:
    return [
        (read_number if name in REPORT_NUMERIC_FIELDS else or_empty)(name).alias(name)
        for name in REPORT_FIELDS
    ]


def _lineage_columns() -> list[Column]:
    return [
        F.lit(SOURCE).alias("source"),
        F.lit(SOURCE_DATASET).alias("source_dataset"),
    ]


def receipt_month() -> Column:
    """Return the partition column for a report and its child rows: the month it was first received."""
    return F.coalesce(
        format_year_month(read_day("receivedate")), F.lit("unknown")
    ).alias(MONTH)


def report_events(bronze: DataFrame) -> DataFrame:
    """Return one row per report, with codes and ages cast to numbers and dates kept as source strings."""
    return bronze.select(*_typed_fields(), *_lineage_columns())


def _parse_child_items(child: ChildList, fields: Sequence[str]) -> Column:
    """Parse the child's JSON column into structs with the given fields; null unless it is an array of only objects."""
    parsed = read_json(child.cell, ArrayType(string_schema(fields)))
    return evaluate_once(
        parsed, lambda items: F.when(F.forall(items, F.isnotnull), items)
    )


def _explode_child_rows(
    reports: DataFrame, items: Column | str, child: ChildList, *extra_columns: str
) -> DataFrame:
    exploded = reports.select(
        REPORT_ID, F.posexplode(items).alias("position", "item"), *extra_columns
    )
    return exploded.select(
        REPORT_ID, (F.col("position") + 1).alias(child.index), "item.*", *extra_columns
    )


def child_rows(bronze: DataFrame, child: ChildList) -> DataFrame:
    """Return one row per array element, with a 1-based index. Blank or malformed JSON yields no rows."""
    return _explode_child_rows(bronze, _parse_child_items(child, child.fields), child)


def events_with_names(bronze: DataFrame) -> DataFrame:
    """Return Silver events with `reactions` and `drugs` arrays holding the reaction and drug names.

    Jobs that need a report together with its children use this instead of joining the three tables. Unused
    arrays are pruned, so they are neither read nor parsed.
    """
    name_arrays = (
        F.coalesce(
            _parse_child_items(child, [child.name_field])[child.name_field], F.array()
        ).alias(child.table)
        for child in CHILD_LISTS
    )
    return bronze.select(*_typed_fields(), *name_arrays)


def with_child_counts(
    events: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each report's row count per child table, using the keys of `children` as column names.

    Child rows are aggregated before the join to avoid fan-out between reactions and drugs.
    """
    ids = union_all(
        df.select(REPORT_ID, F.lit(1).alias(name)) for name, df in children.items()
    )
    counts = ids.groupBy(REPORT_ID).agg(
        *(F.count(name).alias(name) for name in children)
    )
    return events.join(counts, REPORT_ID, "left").fillna(0, list(children))


def parse_reports(bronze: DataFrame, tables: Collection[str] = TABLES) -> DataFrame:
    """Parse the columns needed for the requested Silver tables, partitioned by month.

    Each JSON column is parsed once into a typed array. The raw JSON is kept only if it is non-blank and malformed.
    """
    df = TableLayout([MONTH]).arrange(bronze.select("*", receipt_month()))
    columns = (
        [*_typed_fields(), *_lineage_columns()]
        if "events" in tables
        else [F.col(REPORT_ID)]
    )
    for child in CHILD_LISTS:
        if child.table in tables:
            df = with_columns_evaluated_once(
                df, **{child.table: _parse_child_items(child, child.fields)}
            )
            is_malformed = F.col(child.table).isNull() & F.col(child.cell).rlike(
                r"(?U)\S"
            )
            columns += [
                F.col(child.table),
                F.when(is_malformed, F.col(child.cell)).alias(child.cell),
            ]
    return df.select(*columns, MONTH)


def materialize_parsed_reports(
    bronze: DataFrame, tables: Collection[str] = TABLES
) -> DataFrame:
    """Materialize the output of `parse_reports` so that Bronze is read only once for all derived tables."""
    return materialize(parse_reports(bronze, tables))


def split_silver_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split parsed reports into named Silver tables, plus a malformed-JSON table per child. All include `month`."""
    child_columns = [
        name for child in CHILD_LISTS for name in (child.table, child.cell)
    ]
    tables = (
        {"events": parsed.drop(*child_columns)} if "source" in parsed.columns else {}
    )
    for child in CHILD_LISTS:
        if child.table in parsed.columns:
            tables[child.table] = _explode_child_rows(parsed, child.table, child, MONTH)
            tables[f"damaged_{child.table}"] = parsed.select(
                REPORT_ID, child.cell, MONTH
            ).dropna(subset=child.cell)
    return tables


@job
def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    strict: bool = False,
    tables: Collection[str] = TABLES,
) -> Summary:
    """Rebuild the Silver `events`, `reactions` and `drugs` tables in one commit, and quarantine malformed JSON.

    Fails on a missing column, empty input, or an empty or duplicate id. In strict mode, malformed JSON also
    fails the job and nothing is written. Use `tables` to build a subset of the three tables;
    existing tables are always rebuilt as well, so that they stay consistent.
    """
    reports = read_bronze(spark, bronze)
    require_columns(reports, REPORT_BRONZE_SCHEMA.names, "Bronze")
    with commit(spark, silver, made_from=Snapshot(spark, bronze).bookmark) as txn:
        parsed = materialize_parsed_reports(
            reports.to(REPORT_BRONZE_SCHEMA), {*tables, *txn.tables}
        )
        outputs = split_silver_tables(parsed)
        if strict:
            malformed_count = sum(
                df.count() for name, df in outputs.items() if name not in TABLES
            )
            require_no_rejects(malformed_count, "JSON cells are no array of objects")
        _, row_counts = run_concurrently(
            spark,
            lambda: require_unique(parsed, REPORT_ID, "Bronze"),
            lambda: txn.replace_all(outputs, MONTH),
        )
    return row_counts
