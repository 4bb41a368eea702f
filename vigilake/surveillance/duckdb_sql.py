"""DuckDB SQL definitions of the surveillance tables."""

from vigilake.functions.duckdb_sql import (
    expand_template,
    try_parse_json,
    number_of,
    time_of,
    try_parse_local_date,
)
from vigilake.schemas import COUNT_FIELDS, ENVELOPE_STRING_FIELDS, PERIOD_FIELDS
from vigilake.streaming.duckdb_sql import LOG_MESSAGES

_TYPED_ENVELOPE = f"""doc ->> '$.event_id' AS event_id,
    {expand_template(time_of("(doc ->> '$.@')") + " AS @", ("event_time", "ingestion_time", "processed_time"))},
    doc ->> '$.source' AS source, doc ->> '$.source_dataset_id' AS source_dataset_id,
    doc ->> '$.payload.state' AS state,
    {expand_template(try_parse_local_date("(doc ->> '$.payload.@')") + " AS @", ("start_date", "end_date"))},
    {expand_template(number_of("(doc ->> '$.payload.@')") + " AS @", COUNT_FIELDS)}"""
_NULL_FIELDS = expand_template(
    "CASE WHEN @ IS NULL THEN '@' END", (*ENVELOPE_STRING_FIELDS, *PERIOD_FIELDS)
)
FACT_COLUMNS = """state, start_date, end_date,
    max(tot_cases) AS total_cases, coalesce(sum(new_cases), 0) AS new_cases,
    max(tot_deaths) AS total_deaths, coalesce(sum(new_deaths), 0) AS new_deaths,
    coalesce(sum(new_historic_cases), 0) AS historic_cases, coalesce(sum(new_historic_deaths), 0) AS historic_deaths,
    count(DISTINCT event_id) AS source_event_count,
    CASE WHEN total_cases > 0 THEN 100 * total_deaths / total_cases END AS cumulative_death_case_ratio_pct"""
_INGESTION_DATE_FROM_PATH = (
    "regexp_extract('/' || file_path, '/ingestion_date=([0-9-]{10})/', 1)"
)

ENVELOPES = """
SELECT sha256(state || '|' || start_date || '|' || end_date) AS event_id, date_updated AS event_time, *
FROM weekly_counts WHERE event_id IS NOT NULL
"""

BRONZE_FILES = f"""
SELECT file_path, json_content, {try_parse_json("json_content")} AS doc,
    coalesce(json_type(doc) = 'OBJECT', false) AS readable, {try_parse_local_date(_INGESTION_DATE_FROM_PATH)} AS ingestion_date
FROM event_archive WHERE file_path LIKE '%.json'
"""

CLASSIFIED_FILES = f"""
WITH typed AS MATERIALIZED (SELECT file_path, ingestion_date, readable, {_TYPED_ENVELOPE} FROM ({BRONZE_FILES}))
SELECT *, concat_ws(', ', {_NULL_FIELDS}) AS null_fields,
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN event_id IS NOT NULL AND file_path > min(file_path) OVER (PARTITION BY event_id) THEN 'duplicate'
         WHEN null_fields <> '' THEN 'required' END AS reason
FROM typed
"""

SILVER_EVENTS = f"""
SELECT * EXCLUDE (file_path, ingestion_date, readable, null_fields, reason)
FROM ({CLASSIFIED_FILES}) WHERE reason IS NULL
"""

REJECTED_FILES = f"""
SELECT file_path, event_id, reason, CASE WHEN reason = 'required' THEN null_fields END AS null_fields
FROM ({CLASSIFIED_FILES}) WHERE reason IS NOT NULL
"""

PERIOD_FACTS = f"SELECT {FACT_COLUMNS} FROM ({SILVER_EVENTS}) GROUP BY 1, 2, 3"

TYPED_MESSAGES = f"""
SELECT *, concat({_NULL_FIELDS}) = '' AS complete
FROM (SELECT log_partition, {_TYPED_ENVELOPE} FROM ({LOG_MESSAGES}) WHERE outcome = 'accepted')
"""

MERGED_EVENTS = f"""
WITH archived AS MATERIALIZED ({SILVER_EVENTS})
SELECT * EXCLUDE (processed_time), 'stored' AS origin FROM archived
UNION ALL
SELECT * EXCLUDE (processed_time, log_partition, complete), 'inserted'
FROM ({TYPED_MESSAGES}) WHERE complete AND event_id NOT IN (SELECT event_id FROM archived)
"""

REFRESHED_FACTS = f"""
SELECT {FACT_COLUMNS},
    CASE WHEN bool_and(origin = 'inserted') THEN 'inserted'
         WHEN bool_or(origin = 'inserted') THEN 'updated'
         ELSE 'kept' END AS row_change
FROM ({MERGED_EVENTS}) GROUP BY 1, 2, 3
"""

DELIVERY_LINEAGE = f"""
WITH deliveries AS (
    SELECT 'file' AS delivery_kind, file_path AS delivery_ref, event_id, new_cases AS delivered_new_cases,
        CASE WHEN reason IS NULL THEN 'stored' END AS counts_as
    FROM ({CLASSIFIED_FILES})
    UNION ALL
    SELECT 'message', log_partition || ':' || log_offset, event_id, {number_of("(doc ->> '$.payload.new_cases')")},
        CASE WHEN outcome = 'accepted' THEN 'inserted' END
    FROM ({LOG_MESSAGES}) WHERE reason IS NULL
), merged AS (
    SELECT *, coalesce(sum(new_cases) OVER (PARTITION BY state, start_date, end_date), 0) AS gold_new_cases
    FROM ({MERGED_EVENTS})
)
SELECT delivery_kind, delivery_ref, event_id, state, start_date, end_date,
    counts_as IS NOT DISTINCT FROM origin AS is_counted, delivered_new_cases, gold_new_cases
FROM deliveries JOIN merged USING (event_id)
"""

COMPACTED_FILES = f"""
SELECT file_path, ingestion_date, readable, doc ->> '$.event_id' AS event_id, sha256(json_content) AS content_sha256
FROM ({BRONZE_FILES})
"""
