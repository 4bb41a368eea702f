"""DuckDB SQL implementations of the dimensions and dashboard metrics."""

from vigilake.functions.duckdb_sql import expand_template
from vigilake.reports.duckdb_sql import DAILY_FACTS
from vigilake.surveillance.duckdb_sql import PERIOD_FACTS

_PERIODS_CTE = f"periods AS MATERIALIZED ({PERIOD_FACTS})"
_REPORT_DAYS_CTE = f"report_days AS MATERIALIZED ({DAILY_FACTS})"
_REPORT_FLAGS = ("serious", "death", "expedited")
_TOTAL_COLUMNS = ("total_cases", "total_deaths")
_LATEST_TOTALS = expand_template(
    "last(@ ORDER BY end_date, start_date) FILTER (@ IS NOT NULL) AS @", _TOTAL_COLUMNS
)

DATE_DIMENSION = f"""
WITH {_PERIODS_CTE}, {_REPORT_DAYS_CTE}, dates(fact_date) AS (
    SELECT unnest([start_date, end_date]) FROM periods UNION ALL SELECT transmission_date FROM report_days
), calendar AS (
    SELECT unnest(generate_series(min(fact_date), max(fact_date), INTERVAL 1 DAY))::DATE AS calendar_date FROM dates
)
SELECT calendar_date, {expand_template("@(calendar_date)::INTEGER AS calendar_@", ("year", "quarter", "month"))},
    day(calendar_date)::INTEGER AS day_of_month, isodow(calendar_date)::INTEGER AS iso_weekday,
    left(calendar_date::VARCHAR, 7) AS year_month
FROM calendar
"""

GEOGRAPHY_DIMENSIONS = f"""
WITH {_PERIODS_CTE}, {_REPORT_DAYS_CTE}
SELECT 'state' AS dimension, state AS member_code, count(*) AS fact_rows,
    min(end_date) AS first_date, max(end_date) AS last_date
FROM periods GROUP BY state
UNION ALL
SELECT 'country', reporter_country, count(*), min(transmission_date), max(transmission_date)
FROM report_days GROUP BY reporter_country
"""

SURVEILLANCE_KPIS = f"""
WITH {_PERIODS_CTE}, states AS (
    SELECT date_range, state, {_LATEST_TOTALS}, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM (SELECT *, unnest(['all', left(end_date::VARCHAR, 4) || '-Q' || quarter(end_date)]) AS date_range FROM periods)
    GROUP BY 1, 2
)
SELECT date_range, count(state) AS states_covered,
    {expand_template("coalesce(sum(@), 0) AS @", (*_TOTAL_COLUMNS, "new_cases", "new_deaths"))}
FROM (SELECT * FROM states UNION ALL BY NAME SELECT 'all' AS date_range)
GROUP BY 1
"""

SURVEILLANCE_TREND = f"""
WITH {_PERIODS_CTE}, reported AS (
    SELECT end_date AS report_day, count(DISTINCT state) AS states_reporting,
        sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
    FROM periods GROUP BY 1
), known AS (
    SELECT report_day, state, {_LATEST_TOTALS} FROM reported JOIN periods ON end_date <= report_day GROUP BY 1, 2
)
SELECT report_day AS end_date, states_reporting, new_cases, new_deaths, {expand_template("coalesce(sum(@), 0) AS @", _TOTAL_COLUMNS)}
FROM reported JOIN known USING (report_day)
GROUP BY ALL
"""

STATE_COMPARISON = f"""
SELECT *, CASE WHEN total_cases > 0 THEN 100 * total_deaths / total_cases END AS death_case_ratio_pct,
    CASE WHEN total_cases IS NOT NULL THEN rank() OVER (ORDER BY total_cases DESC NULLS LAST) END AS case_rank,
    CASE WHEN total_deaths IS NOT NULL THEN rank() OVER (ORDER BY total_deaths DESC NULLS LAST) END AS death_rank
FROM (
    SELECT state, count(*) AS periods, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, {_LATEST_TOTALS}
    FROM ({PERIOD_FACTS}) GROUP BY state
)
"""

REPORT_KPIS = f"""
WITH {_REPORT_DAYS_CTE}, sums AS (
    SELECT coalesce(report_year, 'all') AS date_range, count(DISTINCT reporter_country) AS countries,
        {expand_template("coalesce(sum(@_reports), 0)::BIGINT AS @_reports", ("adverse_event", *_REPORT_FLAGS))}
    FROM (SELECT *, left(transmission_date::VARCHAR, 4) AS report_year FROM report_days)
    GROUP BY ROLLUP (report_year)
)
SELECT date_range, adverse_event_reports AS total_reports, serious_reports,
    total_reports - serious_reports AS non_serious_reports, death_reports, expedited_reports, countries,
    {expand_template("coalesce(100 * @_reports / nullif(total_reports, 0), 0) AS @_report_pct", _REPORT_FLAGS)}
FROM sums
"""

VOLUME_BREAKDOWN = f"""
WITH {_REPORT_DAYS_CTE}, sums AS (
    SELECT ['country_month', 'country', 'month', 'total'][grouping(country, report_month) + 1] AS grain,
        coalesce(country, 'ALL') AS reporter_country, coalesce(report_month, 'ALL') AS report_month,
        {expand_template("sum(@_reports)::BIGINT AS @_reports", ("adverse_event", *_REPORT_FLAGS))}
    FROM (SELECT *, reporter_country AS country, left(transmission_date::VARCHAR, 7) AS report_month FROM report_days)
    GROUP BY CUBE (country, report_month)
)
SELECT *, {expand_template("100 * @_reports / adverse_event_reports AS @_report_pct", _REPORT_FLAGS)}
FROM sums WHERE adverse_event_reports > 0
"""
