"""DuckDB reference SQL for the analytics queries."""

from vigilake.reports.duckdb_sql import (
    DAILY_FACTS,
    DRUG_ROWS,
    REACTION_ROWS,
    REPORT_EVENTS,
)
from vigilake.surveillance.duckdb_sql import PERIOD_FACTS


def _distinct_names_sql(source_sql: str, column: str) -> str:
    # DuckDB uses one-to-one case mapping, whereas full Unicode case mapping expands a sharp s to "SS".
    normalized_name = f"upper(replace(trim({column}, ' '), 'ß', 'ss'))"
    return f"SELECT DISTINCT safetyreportid, {normalized_name} AS item_name FROM ({source_sql}) WHERE item_name <> ''"


def _baseline_score_sql(
    region_col: str, time_col: str, value_col: str, window_size: int
) -> str:
    return f"""
    SELECT {region_col}, {time_col}, {value_col}, list_avg(baseline) AS baseline_mean,
        list_stddev_samp(baseline) AS baseline_stddev,
        CASE WHEN list_unique(baseline) > 1 THEN ({value_col} - baseline_mean) / baseline_stddev END AS z_score,
        coalesce(abs(z_score) > 3, {value_col} <> baseline[1]) AS is_unusual
    FROM (
        SELECT *, list({value_col}) OVER (
            PARTITION BY {region_col} ORDER BY {time_col} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING
        ) AS baseline
        FROM series
    )
    WHERE len(baseline) = {window_size}
    """


_NAMES_CTE = f"""drugs AS MATERIALIZED ({_distinct_names_sql(DRUG_ROWS, "medicinalproduct")}),
    reactions AS MATERIALIZED ({_distinct_names_sql(REACTION_ROWS, "reactionmeddrapt")})"""
_WEEKS_CTE = f"""series AS MATERIALIZED (
    SELECT state, end_date, new_cases, (end_date - DATE '2021-01-06') / 7 AS week_number
    FROM ({PERIOD_FACTS}) WHERE end_date - start_date = 6
)"""

MOST_REPORTED = f"""
WITH {_NAMES_CTE}, items AS (SELECT 'drug' AS item_kind, * FROM drugs UNION ALL SELECT 'reaction', * FROM reactions)
SELECT item_kind, item_name,
    (row_number() OVER (PARTITION BY item_kind ORDER BY count(*) DESC, item_name))::INTEGER AS item_rank,
    count(*) AS reports, count(*) FILTER (serious = 1) AS serious_reports
FROM items JOIN ({REPORT_EVENTS}) USING (safetyreportid)
GROUP BY 1, 2 QUALIFY item_rank <= 20
"""

REACTIONS_PER_DRUG = f"""
WITH {_NAMES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS drug_reports FROM drugs)
SELECT counted.item_name AS drug_name, reactions.item_name AS reaction_name,
    (row_number() OVER (PARTITION BY drug_name ORDER BY count(*) DESC, reaction_name))::INTEGER AS reaction_rank,
    count(*) AS pair_reports, drug_reports, 100 * pair_reports / drug_reports AS pair_pct
FROM counted JOIN reactions USING (safetyreportid)
GROUP BY 1, 2, drug_reports QUALIFY reaction_rank <= 5
"""

ACCELERATION = f"""
WITH {_WEEKS_CTE}, changes AS (
    SELECT this.state, this.end_date, this.new_cases, this.new_cases - previous.new_cases AS growth,
        CASE WHEN previous.new_cases > 0 THEN 100 * growth / previous.new_cases END AS growth_pct,
        growth - (previous.new_cases - earlier.new_cases) AS acceleration
    FROM series this
    LEFT JOIN series previous ON previous.state = this.state AND previous.end_date = this.end_date - 7
    LEFT JOIN series earlier ON earlier.state = this.state AND earlier.end_date = this.end_date - 14
)
SELECT *, CASE WHEN acceleration IS NOT NULL
               THEN rank() OVER (PARTITION BY end_date ORDER BY acceleration DESC NULLS LAST) END AS acceleration_rank
FROM changes
"""

TREND_FORECAST = f"""
WITH {_WEEKS_CTE}, lines AS (
    SELECT state, max(end_date) AS last_end, max(week_number) AS last_week, count(*)::INTEGER AS weeks_used,
        regr_slope(new_cases, week_number) AS weekly_slope, regr_intercept(new_cases, week_number) AS intercept
    FROM (SELECT * FROM series QUALIFY row_number() OVER (PARTITION BY state ORDER BY end_date DESC) <= 8)
    GROUP BY state HAVING weeks_used >= 2
)
SELECT state, horizon, last_end + 7 * horizon AS forecast_end_date,
    greatest(intercept + weekly_slope * (last_week + horizon), 0) AS forecast_cases, weekly_slope, weeks_used
FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM lines)
"""

TREND_BACKTEST = f"""
WITH {_WEEKS_CTE}, tested AS (
    SELECT state, new_cases, last(new_cases) OVER history AS naive,
        greatest(
            regr_intercept(new_cases, week_number) OVER history
                + regr_slope(new_cases, week_number) OVER history * week_number,
            0
        ) AS trend
    FROM series
    WINDOW history AS (PARTITION BY state ORDER BY end_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history = 8 AND max(end_date) OVER history = end_date - 7
)
SELECT state, count(*) AS tested_weeks, avg(abs(trend - new_cases)) AS trend_mae,
    avg(abs(naive - new_cases)) AS naive_mae, avg(trend - new_cases) AS trend_bias
FROM tested GROUP BY state
"""

WEEKLY_OUTLIERS = (
    f"WITH {_WEEKS_CTE} {_baseline_score_sql('state', 'end_date', 'new_cases', 8)}"
)

MONTHLY_OUTLIERS = f"""
WITH monthly AS MATERIALIZED (
    SELECT reporter_country, date_trunc('month', transmission_date)::DATE AS month_start,
        sum(adverse_event_reports)::BIGINT AS reports
    FROM ({DAILY_FACTS}) GROUP BY ALL
), calendar AS (
    SELECT reporter_country, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (
        SELECT reporter_country, min(month_start) AS first_month, max(max(month_start)) OVER () AS last_month
        FROM monthly GROUP BY 1
    )
), series AS (
    SELECT calendar.*, coalesce(reports, 0) AS reports
    FROM calendar LEFT JOIN monthly USING (reporter_country, month_start)
)
{_baseline_score_sql("reporter_country", "month_start", "reports", 12)}
"""
