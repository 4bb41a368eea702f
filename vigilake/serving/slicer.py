"""Region and date filters selected by a dashboard user."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.shaping import union_all
from vigilake.schemas import string_schema
from vigilake.sources.workspace import create_literal_df

ALL_DATES_LABEL = "all"


@dataclass(frozen=True)
class Slicer:
    """A filter on states or countries and an inclusive date range. Fields set to None apply no filter."""

    regions: Sequence[str] | None = None
    first_date: date | None = None
    last_date: date | None = None

    def by_region(self, df: DataFrame, column: str) -> DataFrame:
        return (
            df
            if self.regions is None
            else df.filter(F.col(column).isin(list(self.regions)))
        )

    def by_date(self, df: DataFrame, column: str) -> DataFrame:
        if self.first_date:
            df = df.filter(F.col(column) >= self.first_date)
        if self.last_date:
            df = df.filter(F.col(column) <= self.last_date)
        return df


NO_FILTER = Slicer()


def with_date_ranges(df: DataFrame, period: Column) -> DataFrame:
    """Emit each row twice, with `date_range` set to its period and to `all`.

    An otherwise null placeholder row ensures that aggregations include the `all` group even for empty input.
    """
    exploded = df.withColumn(
        "date_range", F.explode(F.array(F.lit(ALL_DATES_LABEL), period))
    )
    return union_all(
        [
            exploded,
            create_literal_df(
                df.sparkSession, [[ALL_DATES_LABEL]], string_schema(["date_range"])
            ),
        ]
    )
