"""DuckDB SQL equivalents of the multi-stage pipeline outputs."""

from vigilake.reports.duckdb_sql import (
    DAILY_FACTS,
    FETCHED_BRONZE,
    UPSERTED_BRONZE,
    with_bronze_source,
)
from vigilake.surveillance.duckdb_sql import (
    FACT_COLUMNS,
    PERIOD_FACTS,
    REFRESHED_FACTS,
    TYPED_MESSAGES,
)

STREAMED_FACTS = (
    f"SELECT {FACT_COLUMNS} FROM ({TYPED_MESSAGES}) WHERE complete GROUP BY 1, 2, 3"
)

LOADED_REPORT_FACTS = with_bronze_source(DAILY_FACTS, FETCHED_BRONZE)

METRICS_BEFORE_AFTER_REFRESH = f"""
WITH periods AS (
    SELECT 'before' AS stage, * FROM ({PERIOD_FACTS})
    UNION ALL SELECT 'after', * EXCLUDE (row_change) FROM ({REFRESHED_FACTS})
), days AS (
    SELECT 'before' AS stage, * FROM ({DAILY_FACTS})
    UNION ALL SELECT 'after', * FROM ({with_bronze_source(DAILY_FACTS, UPSERTED_BRONZE)})
)
SELECT stage, 'state' AS dimension, state AS member_code, count(*) AS fact_rows,
    coalesce(arg_max(total_cases, (end_date, start_date)), 0) AS total_cases,
    coalesce(arg_max(total_deaths, (end_date, start_date)), 0) AS total_deaths,
    sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
FROM periods WHERE end_date BETWEEN '2021-07-01' AND '2022-06-30' GROUP BY ALL
UNION ALL BY NAME
SELECT stage, 'country' AS dimension, reporter_country AS member_code, count(*) AS fact_rows,
    sum(adverse_event_reports)::BIGINT AS total_reports, sum(serious_reports)::BIGINT AS serious_reports,
    100 * sum(serious_reports) / total_reports AS serious_report_pct
FROM days WHERE transmission_date BETWEEN '2021-07-01' AND '2022-06-30' GROUP BY 1, 2, 3
"""
