"""The five SQL views that expose the lake to dashboards.

Each view selects from its table's directory, which is listed again on every query, so it reflects each refresh. The
view SQL is stored in the lake, so any later session can register the views without a metastore.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.errors import MissingInputError
from vigilake.jobs import Summary, job
from vigilake.operators.shaping import union_all
from vigilake.reports import gold as report_gold
from vigilake.schemas import REPORT_ID
from vigilake.sources.lake import Lake
from vigilake.sources.tables import Snapshot, commit
from vigilake.surveillance import gold as surveillance_gold

SURVEILLANCE_VIEW = "vw_cdc_surveillance"
REPORT_VIEW = "vw_openfda_analytics"


@dataclass(frozen=True)
class View:
    """A view definition: its name, underlying table and unique key columns."""

    name: str
    location: str
    table: str
    key: Sequence[str]


def get_view_definitions(lake: Lake) -> list[View]:
    """Return the view definitions. Dashboards depend on these view names."""
    return [
        View(
            SURVEILLANCE_VIEW, lake.surveillance_gold, "facts", surveillance_gold.GRAIN
        ),
        View(REPORT_VIEW, lake.report_gold, "facts", report_gold.GRAIN),
        View("vw_openfda_ml_predictions", lake.classifier, "predictions", [REPORT_ID]),
        View(
            "vw_openfda_feature_importance", lake.classifier, "importance", ["feature"]
        ),
        View("vw_openfda_anomalies", lake.anomalies, "anomalies", [REPORT_ID]),
    ]


def _build_view_sql(spark: SparkSession, view: View) -> str:
    snapshot = Snapshot(spark, view.location)
    return f"SELECT {', '.join(snapshot.read(view.table).columns)} FROM parquet.`{snapshot.path(view.table)}`"


@job
def define_views(
    spark: SparkSession, root: str, names: list[str] | None = None
) -> Summary:
    """Save the SQL for the named views (all five by default). Nothing is saved if an underlying table is missing."""
    views_by_name = {view.name: view for view in get_view_definitions(Lake(root))}
    statements = {
        name: _build_view_sql(spark, views_by_name[name])
        for name in names or views_by_name
    }
    with commit(spark, Lake(root).views, **statements):
        return statements


def load_views(spark: SparkSession, root: str) -> list[View]:
    """Register the lake's saved views as temporary views. Raise if none exist or an underlying table is missing."""
    statements = Snapshot(spark, Lake(root).views).notes
    views = [
        view for view in get_view_definitions(Lake(root)) if view.name in statements
    ]
    if not views:
        raise MissingInputError(f"No view has been defined in the lake at {root}")
    for view in views:
        Snapshot(spark, view.location).path(view.table)
    for view in views:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS {statements[view.name]}"
        )
    return views


def register_views(spark: SparkSession, root: str) -> list[View]:
    """Define all five views and register them in this session."""
    define_views(spark, root)
    return load_views(spark, root)


def profile_views(spark: SparkSession, views: Sequence[View]) -> DataFrame:
    """Query each view for its column, row and distinct key counts."""
    return union_all(
        spark.table(view.name).agg(
            F.lit(view.name).alias("view_name"),
            F.lit(len(spark.table(view.name).columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*view.key)).alias("key_count"),
        )
        for view in views
    )
