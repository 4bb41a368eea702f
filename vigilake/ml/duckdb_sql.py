"""DuckDB SQL equivalents of the features, the train/test split, the baseline and its metrics."""

from vigilake.functions.duckdb_sql import day_of, expand_template
from vigilake.ml.features import (
    CATEGORICAL_INPUTS,
    FEATURE_COLUMNS,
    INPUTS,
    NUMERIC_INPUTS,
)
from vigilake.reports.duckdb_sql import CHILD_COUNTS, FETCHED_BRONZE, with_bronze_source

_UNION = " UNION ALL "

FEATURES = f"""
SELECT safetyreportid, patientonsetage, patientonsetageunit, patientsex, reportercountry, reporterqualification,
    reaction_rows::INTEGER AS number_of_reactions, drug_rows::INTEGER AS number_of_drugs,
    year(sent)::INTEGER AS transmission_year, month(sent)::INTEGER AS transmission_month,
    (sent - {day_of("receivedate")})::INTEGER AS reporting_delay_days,
    (serious = 1)::INTEGER AS target_serious, drug_rows / nullif(reaction_rows, 0) AS drug_reaction_ratio
FROM (SELECT *, {day_of("transmissiondate")} AS sent FROM ({CHILD_COUNTS})) WHERE serious IS NOT NULL
"""

_HOLDOUT_CTE = f"""holdout AS MATERIALIZED (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY target_serious ORDER BY sha256('42|' || safetyreportid))
                        <= ceil(count(*) OVER (PARTITION BY target_serious) / 5) THEN 'test'
                   ELSE 'train' END AS split_name
    FROM ({FEATURES})
), train AS (FROM holdout WHERE split_name = 'train'), test AS (FROM holdout WHERE split_name = 'test')"""

SPLIT = f"WITH {_HOLDOUT_CTE} SELECT safetyreportid, target_serious, split_name FROM holdout"

_COLUMN_COUNTS = """SELECT '@' AS column_name, typeof(min(@)) AS stored_type, count(*) AS total_rows,
    count(*) - count(@) AS missing, count(*) FILTER (@::VARCHAR = '') AS blank FROM features"""

COLUMN_PROFILE = f"""
WITH features AS MATERIALIZED ({FEATURES})
SELECT column_name,
    CASE stored_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    CASE WHEN column_name = 'safetyreportid' THEN 'identifier'
         WHEN column_name = 'target_serious' THEN 'target'
         WHEN stored_type = 'VARCHAR' THEN 'categorical'
         ELSE 'numeric' END AS feature_role,
    total_rows, missing, blank, coalesce(floor(10000 * missing / nullif(total_rows, 0) + 0.5) / 100, 0) AS missing_pct
FROM ({expand_template(_COLUMN_COUNTS, FEATURE_COLUMNS, _UNION)})
"""

DUPLICATE_FEATURE_ROWS = f"""
WITH {_HOLDOUT_CTE}, marked AS (
    SELECT *, row_number() OVER pattern AS nth, bool_or(split_name = 'train') OVER pattern AS trained_on,
        min(target_serious) OVER pattern < max(target_serious) OVER pattern AS conflicting
    FROM holdout WINDOW pattern AS (PARTITION BY {expand_template("@", INPUTS)})
)
SELECT count(*) AS total_rows, count(*) - count(DISTINCT safetyreportid) AS duplicate_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (split_name) FROM holdout)) AS duplicate_rows,
    count(*) FILTER (nth > 1) AS duplicate_patterns, count(*) FILTER (nth = 1 AND conflicting) AS conflicting_patterns,
    count(*) FILTER (split_name = 'test' AND trained_on) AS test_rows_seen_in_train
FROM marked
"""

_MEDIAN = """SELECT '@' AS column_name, coalesce(median(@::DOUBLE), 0) AS fill_number, NULL::VARCHAR AS fill_text,
    count(*) - count(@) AS train_nulls FROM train"""
_MODE = """SELECT '@', NULL, coalesce((SELECT @ FROM train GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1), ''),
    count(*) - count(@) FROM train"""

FILL_VALUES = f"""
WITH {_HOLDOUT_CTE} {expand_template(_MEDIAN, NUMERIC_INPUTS, _UNION)} UNION ALL {expand_template(_MODE, CATEGORICAL_INPUTS, _UNION)}
"""

_NUMERIC_CELLS = """SELECT safetyreportid, 'numeric__@' AS feature, split_name,
    coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM train), 0) AS feature_value FROM holdout"""
_ONE_HOT_CELLS = """SELECT safetyreportid, 'categorical__@_' || @, split_name, 1
    FROM holdout WHERE @ IN (SELECT @ FROM train)"""

LONG_MATRIX = f"""
WITH {_HOLDOUT_CTE}
{expand_template(_NUMERIC_CELLS, NUMERIC_INPUTS, _UNION)} UNION ALL {expand_template(_ONE_HOT_CELLS, CATEGORICAL_INPUTS, _UNION)}
"""

_RATE_GROUP_COLUMNS = (
    "reportercountry",
    "reporterqualification",
    "number_of_reactions",
)

RATE_PREDICTIONS = f"""
WITH {_HOLDOUT_CTE}, rates AS (
    SELECT {expand_template("@", _RATE_GROUP_COLUMNS)}, sum(target_serious) / count(*) AS rate FROM train GROUP BY ALL
), rated AS (
    SELECT safetyreportid, target_serious,
        coalesce(rate, (SELECT sum(target_serious) / count(*) FROM train), 0) AS probability
    FROM test LEFT JOIN rates ON {expand_template("test.@ IS NOT DISTINCT FROM rates.@", _RATE_GROUP_COLUMNS, " AND ")}
)
SELECT safetyreportid, target_serious AS actual_serious, (probability > 0.5)::INTEGER AS predicted_serious,
    probability AS predicted_probability
FROM rated
"""

_SCORED_CTE = (
    f"scored(id, actual, predicted, probability) AS MATERIALIZED ({RATE_PREDICTIONS})"
)
_CLASSES = "(VALUES (0, 'Not Serious'), (1, 'Serious')) classes(code, class_label)"

SUMMARY_METRICS = f"""
WITH {_SCORED_CTE}, ranked AS (
    SELECT *, rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2 AS mid_rank,
        avg(actual) OVER (ORDER BY probability DESC) AS precision_here
    FROM scored
)
SELECT count(*) AS scored, coalesce(avg((actual = predicted)::INTEGER), 0) AS accuracy,
    coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision_score,
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall_score,
    coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1_score,
    (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0) AS roc_auc,
    CASE WHEN roc_auc IS NOT NULL THEN avg(precision_here) FILTER (actual = 1) END AS pr_auc
FROM ranked
"""

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

CLASS_REPORT = f"""
WITH {_SCORED_CTE}, per_class AS (
    SELECT class_label,
        (SELECT coalesce(avg((actual = code)::INTEGER), 0) FROM scored WHERE predicted = code) AS precision_score,
        (SELECT coalesce(avg((predicted = code)::INTEGER), 0) FROM scored WHERE actual = code) AS recall_score,
        (SELECT count(*) FROM scored WHERE actual = code) AS support
    FROM {_CLASSES}
), lines AS (
    SELECT class_label, precision_score, recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score, support
    FROM per_class
)
SELECT * FROM lines
UNION ALL SELECT 'macro avg', {expand_template("avg(@)", _SCORE_COLUMNS)}, sum(support)::BIGINT FROM lines
UNION ALL SELECT 'weighted avg', {expand_template("coalesce(sum(@ * support) / nullif(sum(support), 0), 0)", _SCORE_COLUMNS)},
    sum(support)::BIGINT FROM lines
"""

CONFUSION_TABLE = f"""
WITH {_SCORED_CTE}
SELECT 'Actual ' || class_label AS actual_label,
    count(*) FILTER (predicted = 0) AS predicted_not_serious, count(*) FILTER (predicted = 1) AS predicted_serious
FROM {_CLASSES} LEFT JOIN scored ON actual = code
GROUP BY 1
"""

PROBABILITY_HISTOGRAM = f"""
WITH {_SCORED_CTE}, bands AS (
    SELECT n::INTEGER AS bin_index, n / 10 AS bin_low, (n + 1) / 10 AS bin_high FROM range(10) t(n)
)
SELECT bands.*, count(id) AS reports, count(*) FILTER (actual = 1) AS serious_reports,
    avg(probability) AS mean_probability, avg(actual) AS serious_share
FROM bands LEFT JOIN scored ON probability >= bin_low AND (probability < bin_high OR bin_index = 9)
GROUP BY ALL
"""

_DRIFT = """SELECT '@' AS column_name,
    count(@) FILTER (is_old) AS old_values, count(@) FILTER (NOT is_old) AS new_values,
    count(*) FILTER (is_old) - old_values AS old_nulls, count(*) FILTER (NOT is_old) - new_values AS new_nulls,
    CASE WHEN old_values > 0 AND new_values > 0 THEN (
        SELECT {distance} FROM (
            SELECT gap, sum(gap) OVER (ORDER BY @) AS gap_so_far FROM (
                SELECT @, count(*) FILTER (is_old) / sum(count(*) FILTER (is_old)) OVER ()
                    - count(*) FILTER (NOT is_old) / sum(count(*) FILTER (NOT is_old)) OVER () AS gap
                FROM sides WHERE @ IS NOT NULL GROUP BY @
            )
        )
    ) END AS distance
FROM sides"""

INPUT_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT *, true AS is_old FROM ({FEATURES}) UNION ALL SELECT *, false FROM ({with_bronze_source(FEATURES, FETCHED_BRONZE)})
)
{expand_template(_DRIFT.format(distance="max(abs(gap_so_far))"), NUMERIC_INPUTS, _UNION)}
UNION ALL {expand_template(_DRIFT.format(distance="sum(abs(gap)) / 2"), CATEGORICAL_INPUTS, _UNION)}
"""
