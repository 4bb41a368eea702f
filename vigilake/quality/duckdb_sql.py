"""DuckDB SQL equivalents of the data quality checks and audits."""

from collections.abc import Callable

from vigilake.care.duckdb_sql import RAW_FILES
from vigilake.functions.duckdb_sql import (
    day_of,
    expand_template,
    number_of,
    time_of,
    try_parse_local_date,
)
from vigilake.ml.duckdb_sql import FEATURES
from vigilake.reports.duckdb_sql import (
    BRONZE_AS_TEXT,
    DAILY_FACTS,
    DRUG_ROWS,
    PAGE_REPORTS,
    PAGES,
    REACTION_ROWS,
    REPORT_EVENTS,
)
from vigilake.schemas import (
    COUNT_FIELDS,
    ENVELOPE_STRING_FIELDS,
    PAYLOAD_FIELDS,
    PERIOD_FIELDS,
    REPORT_DATE_FIELDS,
    REPORT_NUMERIC_FIELDS,
)
from vigilake.streaming.duckdb_sql import LOG_MESSAGES
from vigilake.surveillance.duckdb_sql import (
    BRONZE_FILES,
    CLASSIFIED_FILES,
    MERGED_EVENTS,
    PERIOD_FACTS,
    SILVER_EVENTS,
    TYPED_MESSAGES,
)

_UNION = " UNION ALL "
_DATASETS = {
    "surveillance_silver": SILVER_EVENTS,
    "surveillance_gold": PERIOD_FACTS,
    "report_events": REPORT_EVENTS,
    "report_gold": DAILY_FACTS,
}
_COLUMN_STATS = """SELECT '@' AS dataset, column_name, count(*) AS cells, count(cell) AS filled,
    count(DISTINCT cell) AS different
    FROM (SELECT COLUMNS(*)::VARCHAR FROM @) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY 2"""
_PUBLISHED_CTES = f"""{", ".join(f"{name} AS MATERIALIZED ({query})" for name, query in _DATASETS.items())},
    column_facts AS MATERIALIZED ({expand_template(_COLUMN_STATS, _DATASETS, _UNION)})"""
_JSON_TYPE = """CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
    WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END"""


def _cast_check_sql(
    table: str, columns: tuple[str, ...], parser: Callable[[str], str]
) -> str:
    return expand_template(
        f"SELECT '{table}', '@', nullif(@, ''), {parser('@')} IS NOT NULL FROM {table}",
        columns,
        _UNION,
    )


STANDARD_CHECKS = f"""
WITH {_PUBLISHED_CTES}, results(dataset, check_name, observed) AS (
    {expand_template("SELECT '@', 'rows', count(*) FROM @", _DATASETS, _UNION)}
    UNION ALL SELECT dataset, 'regions', different FROM column_facts
        WHERE column_name IN ('state', 'reportercountry', 'reporter_country')
    UNION ALL SELECT dataset, 'duplicate_keys', cells - different FROM column_facts
        WHERE column_name IN ('event_id', 'safetyreportid')
    UNION ALL SELECT 'surveillance_gold', 'duplicate_keys', count(*) - count(DISTINCT (state, start_date, end_date))
        FROM surveillance_gold
    UNION ALL SELECT 'report_gold', 'duplicate_keys', count(*) - count(DISTINCT (reporter_country, transmission_date))
        FROM report_gold
    UNION ALL SELECT dataset, 'null_cells', sum(cells - filled) FROM column_facts
        WHERE CASE dataset WHEN 'surveillance_silver' THEN column_name IN {(*ENVELOPE_STRING_FIELDS, *PERIOD_FIELDS)}
                           WHEN 'report_events' THEN column_name = 'safetyreportid'
                           ELSE column_name <> 'cumulative_death_case_ratio_pct' END
        GROUP BY dataset
    UNION ALL SELECT 'surveillance_gold', 'unreconciled',
        (SELECT count(*) FROM surveillance_silver) - sum(source_event_count) FROM surveillance_gold
    UNION ALL SELECT 'report_gold', 'unreconciled',
        (SELECT count(*) FROM report_events) - sum(adverse_event_reports) FROM report_gold
)
SELECT dataset, check_name, observed::BIGINT AS observed,
    CASE WHEN check_name IN ('rows', 'regions') THEN observed > 0 ELSE observed = 0 END AS passed
FROM results
"""

RULE_RESULTS = f"""
WITH {_PUBLISHED_CTES}, sizes AS ({expand_template("SELECT '@' AS dataset, count(*) AS row_count FROM @", _DATASETS, _UNION)})
SELECT rule_id, dataset, column_name, metric, severity,
    (CASE metric WHEN 'row_count' THEN row_count
                 WHEN 'null_count' THEN cells - filled
                 WHEN 'null_pct' THEN 100 * (cells - filled) / cells
                 WHEN 'distinct_count' THEN different
                 WHEN 'duplicate_count' THEN filled - different END)::DOUBLE AS observed,
    CASE WHEN observed IS NULL THEN 'ERROR'
         WHEN (observed < min_value OR observed > max_value) IS NOT TRUE THEN 'PASS'
         WHEN severity = 'hard' THEN 'FAIL'
         ELSE 'WARN' END AS status
FROM quality_rules LEFT JOIN sizes USING (dataset) LEFT JOIN column_facts USING (dataset, column_name)
"""

LAYER_COUNTS = f"""
WITH typed AS (
    SELECT log_partition, count(*) FILTER (complete) AS passing, count(*) FILTER (NOT complete) AS failing
    FROM ({TYPED_MESSAGES}) GROUP BY 1
)
SELECT log_partition, count(*) AS messages, count(*) - count(doc) AS unparsed, count(doc) AS raw_records,
    count(reason) - unparsed AS invalid, count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'accepted') AS bronze_records,
    coalesce(max(passing), 0) AS silver_records, coalesce(max(failing), 0) AS silver_rejected,
    raw_records - bronze_records - duplicates - invalid AS unaccounted
FROM ({LOG_MESSAGES}) LEFT JOIN typed USING (log_partition)
GROUP BY 1
"""

_REFERENTIAL_CHECK = """SELECT '{child}' AS child_table, '@' AS parent_table, coalesce(sum(n), 0)::BIGINT AS child_rows,
    count(@.safetyreportid) AS parent_rows,
    coalesce(sum(n) FILTER (@.safetyreportid IS NULL), 0)::BIGINT AS orphan_rows,
    count(*) - parent_rows AS orphan_reports, count(*) - count(n) AS childless_parents,
    coalesce(max(n) FILTER (@.safetyreportid IS NOT NULL), 0) AS most_children
FROM @ FULL JOIN (SELECT safetyreportid AS id, count(*) AS n FROM {child} GROUP BY 1) ON id = @.safetyreportid"""

REFERENTIAL_INTEGRITY = f"""
WITH events AS ({REPORT_EVENTS}), features AS ({FEATURES}), reactions AS ({REACTION_ROWS}), drugs AS ({DRUG_ROWS})
{expand_template(_REFERENTIAL_CHECK.format(child="reactions"), ("events", "features"), _UNION)}
UNION ALL {expand_template(_REFERENTIAL_CHECK.format(child="drugs"), ("events", "features"), _UNION)}
"""

DELIVERY_GAPS = f"""
WITH periods AS (
    SELECT state, {try_parse_local_date("end_date")} AS ends,
        sha256(state || '|' || start_date || '|' || end_date)
            IN (SELECT event_id FROM ({LOG_MESSAGES}) WHERE outcome = 'accepted') AS in_bronze
    FROM (SELECT DISTINCT state, start_date, end_date FROM weekly_counts)
    WHERE {expand_template("@ IS NOT NULL", PERIOD_FIELDS, " AND ")}
)
SELECT state, count(*) AS source_events, count(*) FILTER (in_bronze) AS delivered, source_events - delivered AS pending,
    min(ends) FILTER (NOT in_bronze) AS first_pending_end, max(ends) FILTER (NOT in_bronze) AS last_pending_end
FROM periods GROUP BY state
"""

DAILY_LATENCY = f"""
SELECT ingestion_time::DATE AS ingestion_day, source, count(*) AS events, count(processing_lag) AS processed_events,
    {expand_template("avg(@) AS @_mean, median(@) AS @_median, max(@) AS @_max", ("source_lag", "processing_lag"))}
FROM (
    SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS source_lag,
        (epoch_us(processed_time) - epoch_us(ingestion_time)) / 1e6 AS processing_lag
    FROM ({SILVER_EVENTS})
)
GROUP BY 1, 2
"""

CROSS_FILE_DUPLICATES = f"""
WITH stored_ids(layer, event_id, file_path) AS (
    SELECT 'raw', doc ->> '$.event.event_id', file_path FROM ({RAW_FILES})
    UNION ALL SELECT 'bronze', doc ->> '$.event_id', file_path FROM ({BRONZE_FILES})
)
SELECT layer, event_id, count(*) AS copies, min(file_path) AS first_path, max(file_path) AS last_path
FROM stored_ids WHERE event_id IS NOT NULL
GROUP BY 1, 2 HAVING copies > 1
"""

REJECT_TREND = f"""
SELECT *, lag(reject_pct) OVER (ORDER BY ingestion_date) AS previous_reject_pct
FROM (
    SELECT ingestion_date, count(*) AS files, count(*) FILTER (reason = 'unreadable') AS unreadable,
        count(*) FILTER (reason = 'duplicate') AS duplicates, count(*) FILTER (reason = 'required') AS missing_required,
        count(*) - count(reason) AS silver_rows, 100 * (unreadable + missing_required) / files AS reject_pct
    FROM ({CLASSIFIED_FILES}) WHERE ingestion_date IS NOT NULL GROUP BY 1
)
"""

FRESHNESS = f"""
SELECT state, min(end_date) AS first_period_end, max(end_date) AS last_period_end,
    max(ingestion_time) AS last_ingestion_time, count(DISTINCT end_date) AS periods,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days, (max(newest) - max(end_date))::INTEGER AS days_behind,
    days_behind > 7 AS is_stale
FROM (
    SELECT *, end_date - lag(end_date) OVER (PARTITION BY state ORDER BY end_date) AS gap,
        max(end_date) OVER () AS newest
    FROM ({MERGED_EVENTS})
)
GROUP BY state
"""

RESTATED_PERIODS = f"""
SELECT state, start_date, end_date, count(*) AS versions, min(updated) AS first_updated, max(updated) AS last_updated,
    first(cases ORDER BY updated, cases DESC NULLS LAST) AS first_new_cases,
    first(cases ORDER BY updated DESC, cases DESC NULLS LAST) AS last_new_cases,
    last_new_cases - first_new_cases AS new_cases_change
FROM (SELECT DISTINCT *, {time_of("date_updated")} AS updated, {number_of("new_cases")} AS cases FROM weekly_counts)
WHERE {expand_template("@ IS NOT NULL", (*PERIOD_FIELDS, "updated"), " AND ")}
GROUP BY 1, 2, 3 HAVING versions > 1
"""

CAST_FAILURES = f"""
WITH cells(table_name, column_name, cell, fits) AS (
    {_cast_check_sql("weekly_counts", ("date_updated", "start_date", "end_date"), time_of)}
    UNION ALL {_cast_check_sql("weekly_counts", COUNT_FIELDS, number_of)}
    UNION ALL {_cast_check_sql("report_archive", REPORT_DATE_FIELDS, day_of)}
    UNION ALL {_cast_check_sql("report_archive", REPORT_NUMERIC_FIELDS, number_of)}
)
SELECT table_name, column_name, count(*) - count(cell) AS missing, count(*) FILTER (fits) AS readable,
    count(cell) - readable AS unreadable,
    first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL AND NOT fits) AS commonest_bad
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
GROUP BY 1, 2
"""

ENVELOPE_FIELD_PROFILE = f"""
WITH objects AS (
    SELECT arrived, unnest(['envelope', 'payload']) AS scope, unnest([doc, doc -> '$.payload']) AS part
    FROM ({LOG_MESSAGES})
), inventory AS (
    SELECT scope, member.key AS member_name, {_JSON_TYPE} AS json_type, count(*) AS messages,
        min(arrived) AS first_seen, max(arrived) AS last_seen
    FROM objects, LATERAL json_each(part) member WHERE json_type(part) = 'OBJECT'
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN scope = 'payload' THEN member_name IN {PAYLOAD_FIELDS} AND json_type = 'string'
               WHEN member_name = 'payload' THEN json_type = 'object'
               ELSE member_name IN {ENVELOPE_STRING_FIELDS} AND json_type = 'string' END AS expected
FROM inventory
"""

_NESTED_OBJECT = (
    "SELECT page_id, place, fetched, '@', report -> '$.@' FROM fetched_reports"
)
_ARRAY_ITEMS = "SELECT page_id, place, fetched, '@', unnest(report -> '$.patient.@[*]') FROM fetched_reports"

REPORT_FIELD_PROFILE = f"""
WITH fetched_reports AS MATERIALIZED ({PAGE_REPORTS}), objects AS (
    SELECT page_id, place, fetched, 'report' AS scope, report AS part FROM fetched_reports
    UNION ALL {expand_template(_NESTED_OBJECT, ("primarysource", "sender", "patient"), _UNION)}
    UNION ALL {expand_template(_ARRAY_ITEMS, ("reaction", "drug"), _UNION)}
)
SELECT scope, member.key AS member_name, {_JSON_TYPE} AS json_type, count(*) AS occurrences,
    count(DISTINCT (page_id, place)) AS reports, min(fetched) AS first_seen, max(fetched) AS last_seen
FROM objects, LATERAL json_each(part) member WHERE json_type(part) = 'OBJECT'
GROUP BY 1, 2, 3
"""

RUN_COMPLETENESS = f"""
WITH page_counts AS (
    SELECT run_id, count(*) AS pages, count(*) FILTER (readable) AS readable_pages,
        max(TRY_CAST(declared AS BIGINT)) FILTER (readable AND declared = floor(declared)) AS declared_total
    FROM (SELECT *, {number_of("(doc ->> '$.meta.results.total')")} AS declared FROM ({PAGES})) GROUP BY 1
), id_counts AS (
    SELECT run_id, count(*) AS reports, count(*) FILTER (id = '') AS missing_ids,
        count(DISTINCT nullif(id, '')) AS unique_ids, reports - missing_ids - unique_ids AS duplicate_ids,
        {expand_template("@(id ORDER BY page_skip, page_id, place) FILTER (id <> '') AS @_id", ("first", "last"))}
    FROM ({PAGE_REPORTS}) GROUP BY 1
)
SELECT run_id, pages, readable_pages,
    {expand_template("coalesce(@, 0) AS @", ("reports", "missing_ids", "unique_ids", "duplicate_ids"))},
    first_id, last_id, declared_total, coalesce(unique_ids, 0) IS NOT DISTINCT FROM declared_total AS is_complete
FROM page_counts LEFT JOIN id_counts USING (run_id)
"""

INVALID_REPORT_IDS = f"""
SELECT id AS safetyreportid, CASE WHEN id = '' THEN 'missing' ELSE 'duplicate' END AS problem,
    count(*) AS occurrences, count(DISTINCT page_id) AS pages, count(DISTINCT run_id) AS runs,
    min(fetched) AS first_fetched, max(fetched) AS last_fetched
FROM ({PAGE_REPORTS})
GROUP BY id HAVING id = '' OR occurrences > 1
"""

_MISSING_COUNT = "count(*) - count(nullif(@, '')) AS missing_@"

BRONZE_COUNTS = f"""
SELECT count(*) AS bronze_row_count, count(DISTINCT safetyreportid) AS distinct_report_count,
    bronze_row_count - distinct_report_count AS duplicate_report_count,
    {expand_template(_MISSING_COUNT, ("safetyreportid", "transmissiondate", "receivedate", "receiptdate"))}
FROM report_archive
"""

VALUE_DISTRIBUTION = f"""
WITH cells(column_name, column_value) AS (
    {expand_template("SELECT '@', coalesce(@, '') FROM report_archive", ("serious", "reportercountry"), _UNION)}
    UNION ALL SELECT 'target_serious', (serious = 1)::INTEGER::VARCHAR FROM ({REPORT_EVENTS}) WHERE serious IS NOT NULL
)
SELECT column_name, column_value, count(*) AS report_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS report_pct
FROM cells GROUP BY 1, 2
"""

DUPLICATE_CASES = f"""
SELECT min(safetyreportid) OVER same_case AS case_id, safetyreportid, count(*) OVER same_case AS reports,
    receivedate, reportercountry
FROM ({BRONZE_AS_TEXT}) WHERE receivedate <> '' AND (reactions_json LIKE '%{{%' OR drugs_json LIKE '%{{%')
WINDOW same_case AS (PARTITION BY
    receivedate, reportercountry, patientonsetage, patientonsetageunit, patientsex, reactions_json, drugs_json)
QUALIFY reports > 1
"""

EXACT_CARDINALITY = f"""
WITH named(safetyreportid, kind, name) AS (
    SELECT safetyreportid, 'senders', senderorganization FROM report_archive
    UNION ALL SELECT safetyreportid, 'drugs', medicinalproduct FROM ({DRUG_ROWS})
    UNION ALL SELECT safetyreportid, 'reactions', reactionmeddrapt FROM ({REACTION_ROWS})
), countries AS (
    SELECT safetyreportid, coalesce(nullif(reportercountry, ''), 'UNKNOWN') AS country FROM report_archive
)
SELECT if(country IS NULL, 'total', 'country') AS grain, coalesce(country, 'ALL') AS reporter_country,
    count(DISTINCT safetyreportid) AS reports,
    {expand_template("count(DISTINCT name) FILTER (kind = '@' AND name <> '') AS distinct_@", ("drugs", "reactions", "senders"))}
FROM named JOIN countries USING (safetyreportid)
GROUP BY ROLLUP (country)
"""
