"""Feature table for the seriousness model: one row per report, excluding fields that cause target leakage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.errors import ReconciliationError
from vigilake.functions.measures import ratio
from vigilake.functions.parsing import read_day
from vigilake.jobs import Summary, job
from vigilake.operators.guards import require_no_rejects
from vigilake.reports.silver import CHILD_LISTS, events_with_names, with_child_counts
from vigilake.schemas import REPORT_ID
from vigilake.sources.tables import publish_tables, read_table

TARGET = "target_serious"
FEATURE_COLUMNS = (
    REPORT_ID,
    "patientonsetage",
    "patientonsetageunit",
    "patientsex",
    "reportercountry",
    "reporterqualification",
    "number_of_reactions",
    "number_of_drugs",
    "transmission_year",
    "transmission_month",
    "reporting_delay_days",
    TARGET,
    "drug_reaction_ratio",
)
CATEGORICAL_INPUTS = ("patientonsetageunit", "reportercountry")
NUMERIC_INPUTS = tuple(
    name
    for name in FEATURE_COLUMNS
    if name not in (REPORT_ID, TARGET, *CATEGORICAL_INPUTS)
)
INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)

# Fields that encode the target, are derived from it, or identify the case.
LEAKAGE_FIELDS = (
    "serious",
    "seriousnessdeath",
    "fulfillexpeditecriteria",
    "patientdeathdate",
    "companynumb",
)


def require_no_leakage(columns: Iterable[str]) -> None:
    """Raise `ReconciliationError` if any of the columns leaks the target."""
    leaking_columns = sorted(set(columns) & set(LEAKAGE_FIELDS))
    if leaking_columns:
        raise ReconciliationError(
            f"These fields reveal the label and must not be model inputs: {', '.join(leaking_columns)}"
        )


def target() -> Column:
    """Return 1 for a serious Silver event, 0 for any other code, and null if the label is missing or unparseable."""
    return (F.col("serious") == 1).cast("int")


def _derive_features(events_with_counts: DataFrame) -> DataFrame:
    transmission_date = read_day("transmissiondate")
    derived_columns = {
        "transmission_year": F.year(transmission_date),
        "transmission_month": F.month(transmission_date),
        "reporting_delay_days": F.datediff(transmission_date, read_day("receivedate")),
        TARGET: target(),
        "drug_reaction_ratio": ratio(
            F.col("number_of_drugs"), F.col("number_of_reactions")
        ),
    }
    return events_with_counts.withColumns(derived_columns).select(*FEATURE_COLUMNS)


def features_from_silver(
    events: DataFrame, reactions: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Build features for every Silver report. The target is null where the label is missing or unparseable."""
    child_tables = {"number_of_reactions": reactions, "number_of_drugs": drugs}
    events_with_counts = with_child_counts(events, child_tables)
    return _derive_features(
        events_with_counts.withColumns(
            {name: F.col(name).cast("int") for name in child_tables}
        )
    )


def features_from_bronze(bronze: DataFrame) -> DataFrame:
    """Build the same features as `features_from_silver` directly from Bronze rows, without a shuffle."""
    child_counts = {
        f"number_of_{child.table}": F.size(child.table) for child in CHILD_LISTS
    }
    return _derive_features(events_with_names(bronze).withColumns(child_counts))


def filter_labelled(features: DataFrame) -> DataFrame:
    """Return the feature rows with a non-null target."""
    return features.filter(F.col(TARGET).isNotNull())


@job
def build_features(
    spark: SparkSession, silver: str, output: str, strict: bool = False
) -> Summary:
    """Rebuild the `features` table from the three Silver tables and write unlabelled reports to `rejects`.

    In strict mode, fail without writing anything if any report is unlabelled.
    """
    events, reactions, drugs = (
        read_table(spark, silver, name) for name in ("events", "reactions", "drugs")
    )
    label = F.col("serious")
    counts = events.agg(
        F.count("*").alias("reports"),
        F.count_if(label == 1).alias("serious"),
        F.count_if(label != 1).alias("not_serious"),
    ).first()
    if strict:
        require_no_rejects(
            counts.reports - counts.serious - counts.not_serious,
            "reports have no readable label",
        )
    features = filter_labelled(features_from_silver(events, reactions, drugs))
    require_no_leakage(features.columns)
    rejects = events.filter(label.isNull()).select(
        REPORT_ID, F.lit("no readable label").alias("reason")
    )
    return {
        **counts.asDict(),
        **publish_tables(spark, output, {"features": features, "rejects": rejects}),
    }
