"""Audits of stored reports: completeness, value distribution, duplicates, referential integrity and cardinality."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.measures import zero_if_null, percent, total
from vigilake.functions.parsing import or_empty, read_number
from vigilake.operators.profiling import measure
from vigilake.operators.shaping import union_all
from vigilake.reports.bronze import read_bronze
from vigilake.reports.gold import reporter_country
from vigilake.schemas import REPORT_FIELDS, REPORT_ID, string_schema
from vigilake.sources.workspace import create_literal_df, materialize

logger = logging.getLogger(__name__)

BRONZE_VIEW = "vw_report_bronze"
SAMPLE_ROWS = 10
CASE_MATCH_FIELDS = (
    "receivedate",
    "reportercountry",
    "patientonsetage",
    "patientonsetageunit",
    "patientsex",
    "reactions_json",
    "drugs_json",
)

# 2**14 registers per sketch give a standard error of about 0.8 percent.
HLL_PRECISION = 14

BRONZE_SUMMARY = """
SELECT count(*) AS bronze_row_count,
       count(DISTINCT safetyreportid) AS distinct_report_count,
       count(*) - count(DISTINCT safetyreportid) AS duplicate_report_count,
       count_if(coalesce(safetyreportid, '') = '') AS missing_safetyreportid,
       count_if(coalesce(transmissiondate, '') = '') AS missing_transmissiondate,
       count_if(coalesce(receivedate, '') = '') AS missing_receivedate,
       count_if(coalesce(receiptdate, '') = '') AS missing_receiptdate
FROM IDENTIFIER(:view)
"""


def inspect_bronze(
    spark: SparkSession, bronze_path: str, view_name: str = BRONZE_VIEW
) -> DataFrame:
    """Register Bronze as a temp view, log sample rows, and count rows, IDs and missing required values."""
    read_bronze(spark, bronze_path).createOrReplaceTempView(view_name)
    for row in spark.table(view_name).select(*REPORT_FIELDS).take(SAMPLE_ROWS):
        logger.info("Sample of %s: %s", view_name, row.asDict())
    return spark.sql(BRONZE_SUMMARY, args={"view": view_name})


def value_distribution(bronze_df: DataFrame) -> DataFrame:
    """Compute report counts and percentages by raw seriousness code, raw country and model target."""
    values_by_column = F.create_map(
        F.lit("serious"),
        or_empty("serious"),
        F.lit("reportercountry"),
        or_empty("reportercountry"),
        F.lit("target_serious"),
        (read_number("serious") == 1).cast("int").cast("string"),
    )
    unpivoted_df = bronze_df.select(
        F.explode(values_by_column).alias("column_name", "column_value")
    ).dropna()
    counts_df = unpivoted_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("report_count")
    )
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("report_count").alias("counted")
    )
    joined_df = counts_df.join(F.broadcast(column_totals_df), "column_name")
    return joined_df.withColumn(
        "report_pct", percent(F.col("report_count"), F.col("counted"))
    ).drop("counted")


def find_duplicate_cases(bronze_df: DataFrame) -> DataFrame:
    """Return reports that appear to describe the same case under different IDs, which inflates metrics.

    Reports are matched on received date, country, patient demographics and the full reaction and drug lists.
    Reports with no received date, or with neither reactions nor drugs, are too sparse to match and are excluded.
    `case_id` is the minimum report ID in each group. Matching uses a hash to avoid shuffling the full match fields.
    """
    matchable_df = bronze_df.fillna("").filter(
        "receivedate != '' AND contains(reactions_json || drugs_json, '{')"
    )
    digest = F.unhex(F.sha2(F.to_json(F.array(*CASE_MATCH_FIELDS)), 256)).alias(
        "digest"
    )
    reports_df = materialize(
        matchable_df.select(digest, REPORT_ID, "receivedate", "reportercountry")
    )
    cases_df = reports_df.groupBy("digest").agg(
        F.min(REPORT_ID).alias("case_id"), F.count("*").alias("reports")
    )
    duplicates_df = reports_df.join(cases_df.filter("reports > 1"), "digest")
    return duplicates_df.select(
        "case_id", REPORT_ID, "reports", "receivedate", "reportercountry"
    )


def check_referential_integrity(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows and childless parents for each child-parent table pair, shuffling the IDs only once."""
    tables = {**children, **parents}
    ids_df = union_all(
        df.select(REPORT_ID, F.lit(name).alias("table")) for name, df in tables.items()
    )
    id_counts_df = ids_df.groupBy(REPORT_ID).agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )

    def build_integrity_metrics(child: str, parent: str) -> dict[str, Column | str]:
        has_parent = F.col(parent) > 0
        has_child = F.col(child) > 0
        return {
            "child_table": child,
            "parent_table": parent,
            "child_rows": total(child),
            "parent_rows": total(parent),
            "orphan_rows": total(F.when(~has_parent, F.col(child))),
            "orphan_reports": F.count_if(has_child & ~has_parent),
            "childless_parents": total(F.when(~has_child, F.col(parent))),
            "most_children": zero_if_null(F.max(F.when(has_parent, F.col(child)))),
        }

    return measure(
        id_counts_df,
        (
            build_integrity_metrics(child, parent)
            for child in children
            for parent in parents
        ),
    )


def estimate_cardinality(reports_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of drugs, reactions and senders, per country and overall.

    Expects the output of `events_with_names`. Only fixed-size HyperLogLog sketches are shuffled, and the overall
    estimate comes from their union.
    """
    arrays = {
        "drugs": F.col("drugs"),
        "reactions": F.col("reactions"),
        "senders": F.array("senderorganization"),
    }
    names_by_kind = F.map_from_arrays(F.lit(list(arrays)), F.array(*arrays.values()))
    unpivoted_df = reports_df.select(
        reporter_country(), F.explode(names_by_kind).alias("kind", "names")
    )
    names_df = unpivoted_df.select(
        "reporter_country", "kind", F.explode("names").alias("name")
    )
    sketch_inputs = {
        kind: F.expr(f"IF(kind = '{kind}', nullif(name, ''), NULL)") for kind in arrays
    }
    sketches_df = names_df.groupBy("reporter_country").agg(
        F.expr("count_if(kind = 'senders') AS reports"),
        *(
            F.hll_sketch_agg(expr, HLL_PRECISION).alias(kind)
            for kind, expr in sketch_inputs.items()
        ),
    )
    group_cols = ["grain", "reporter_country"]
    rollup_keys = F.create_map(
        F.lit("country"), "reporter_country", F.lit("total"), F.lit("ALL")
    )
    rollup_df = sketches_df.select(
        F.explode(rollup_keys).alias(*group_cols), "reports", *arrays
    )
    default_total_df = create_literal_df(
        reports_df.sparkSession, [("total", "ALL")], string_schema(group_cols)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(kind, True)).alias(f"distinct_{kind}")
        for kind in arrays
    )
    return (
        union_all([rollup_df, default_total_df])
        .groupBy(group_cols)
        .agg(total("reports").alias("reports"), *estimates)
    )
