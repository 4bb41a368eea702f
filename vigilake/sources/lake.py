"""Output paths for each job under the data lake root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vigilake.sources.workspace import new_scratch_location


class Lake:
    """The standard lake layout: one directory per layer, with one subdirectory per job."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.report_raw = f"{root}/raw/reports"
        self.surveillance_log = f"{root}/log/surveillance"
        self.surveillance_landing = f"{root}/landing/surveillance"
        self.report_bronze = f"{root}/bronze/reports"
        self.surveillance_silver = f"{root}/silver/surveillance"
        self.report_silver = f"{root}/silver/reports"
        self.surveillance_gold = f"{root}/gold/surveillance"
        self.report_gold = f"{root}/gold/reports"
        self.dimensions = f"{root}/gold/dimensions"
        self.features = f"{root}/ml/features"
        self.models = f"{root}/ml/models"
        self.classifier = f"{root}/ml/classifier"
        self.anomalies = f"{root}/ml/anomalies"
        self.scores = f"{root}/ml/scores"
        self.experiments = f"{root}/ml/experiments"
        self.forecasts = f"{root}/ml/forecasts"
        self.lineage = f"{root}/gold/lineage"
        self.views = f"{root}/views"
        self.quality = f"{root}/quality"
        self.progress = f"{root}/progress"


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the cluster's shared scratch directory. It is deleted when the application exits."""
    return Lake(new_scratch_location(spark, "lake"))
