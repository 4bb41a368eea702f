"""DuckDB batch SQL equivalents of the streaming jobs."""

from vigilake.care.duckdb_sql import CARE_MESSAGES
from vigilake.functions.duckdb_sql import (
    day_of,
    expand_template,
    try_parse_json,
    extract_json_string,
    time_of,
    to_utc,
)
from vigilake.reports.duckdb_sql import PAGE_REPORTS, PAGES
from vigilake.schemas import ENVELOPE_FIELDS, PAYLOAD_FIELDS

_MISSING_ENVELOPE_FIELDS = expand_template(
    "CASE WHEN json_type(doc, '$.@') IS NULL THEN '@' END", ENVELOPE_FIELDS
)
_MISSING_PAYLOAD_FIELDS = expand_template(
    "CASE WHEN json_type(doc, '$.payload.@') IS NULL THEN '@' END", PAYLOAD_FIELDS
)
_ENVELOPE_REJECT_REASON = f"""CASE
    WHEN json_type(doc) <> 'OBJECT' THEN 'event is not an object'
    WHEN concat({_MISSING_ENVELOPE_FIELDS}) <> '' THEN 'Missing event fields: ' || concat_ws(', ', {_MISSING_ENVELOPE_FIELDS})
    WHEN coalesce({extract_json_string("doc", "$.event_id")}, '') = '' THEN 'event_id is empty'
    WHEN coalesce({extract_json_string("doc", "$.event_time")}, '') = '' THEN 'event_time is empty'
    WHEN json_type(doc, '$.payload') <> 'OBJECT' THEN 'payload is not an object'
    WHEN concat({_MISSING_PAYLOAD_FIELDS}) <> '' THEN 'Missing payload fields: ' || concat_ws(', ', {_MISSING_PAYLOAD_FIELDS})
END"""
_ARRIVAL_ORDER = "arrived, log_partition, log_offset"

LOG_MESSAGES = f"""
WITH decoded AS (
    SELECT log_partition, log_offset, {to_utc("enqueued_at")} AS arrived, msg_value, try(decode(msg_value)) AS content
    FROM event_log
), opened AS MATERIALIZED (
    SELECT *, {try_parse_json("content")} AS doc FROM decoded
), classified AS (
    SELECT *, {extract_json_string("doc", "$.event_id")} AS event_id,
        CASE WHEN msg_value IS NOT NULL AND content IS NULL THEN 'Invalid UTF-8'
             WHEN doc IS NULL THEN 'Invalid JSON'
             ELSE {_ENVELOPE_REJECT_REASON} END AS reason
    FROM opened
)
SELECT *, CASE WHEN reason IS NOT NULL THEN 'quarantined'
               WHEN row_number() OVER (PARTITION BY reason, event_id ORDER BY {_ARRIVAL_ORDER}) > 1 THEN 'duplicate'
               ELSE 'accepted' END AS outcome
FROM classified
"""

MESSAGE_OUTCOMES = f"""
SELECT log_partition, log_offset, outcome, reason, CASE WHEN reason IS NULL THEN event_id END AS event_id
FROM ({LOG_MESSAGES})
"""

ACCEPTED_EVENTS = f"""
SELECT event_id, log_partition, log_offset, arrived::DATE AS ingestion_date,
    {expand_template("doc ->> '$.@' AS @", ("event_time", "ingestion_time", "source", "source_dataset_id"))},
    {expand_template("doc ->> '$.payload.@' AS @", ("state", "new_cases"))}
FROM ({LOG_MESSAGES}) WHERE outcome = 'accepted'
"""

REJECTED_MESSAGES = f"""
SELECT log_partition, log_offset, arrived::DATE AS ingestion_date, reason, doc IS NOT NULL AS parsed, event_id,
    msg_value
FROM ({LOG_MESSAGES}) WHERE outcome = 'quarantined'
"""

LAST_DAY_OUTCOMES = f"""
WITH last_day AS (SELECT * FROM event_log QUALIFY {to_utc("enqueued_at")}::DATE = max({to_utc("enqueued_at")}::DATE) OVER ())
SELECT * FROM (WITH event_log AS (FROM last_day) {MESSAGE_OUTCOMES})
"""

LATE_EVENTS = f"""
WITH accepted AS (
    SELECT *, {time_of("(doc ->> '$.event_time')")} AS event_time FROM ({LOG_MESSAGES}) WHERE outcome = 'accepted'
), compared AS (
    SELECT log_partition, log_offset, event_id, event_time,
        max(event_time) OVER (
            PARTITION BY log_partition ORDER BY {_ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM accepted
)
SELECT *, coalesce(event_time < newest_before, false) AS is_late,
    CASE WHEN is_late THEN (epoch_us(newest_before) - epoch_us(event_time)) // 1000000 ELSE 0 END AS seconds_late
FROM compared
"""

DAILY_COUNTERS = f"""
SELECT arrived::DATE AS ingestion_date, count(*) AS messages, count(doc) AS raw_count,
    count(*) FILTER (outcome = 'accepted') AS accepted_count,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_count,
    count(reason) AS quarantine_count, count(*) FILTER (is_late) AS late_count
FROM ({LOG_MESSAGES}) LEFT JOIN ({LATE_EVENTS}) USING (log_partition, log_offset)
GROUP BY 1
"""

RAW_PARTITIONS = f"""
SELECT arrived::DATE AS ingestion_date, log_partition, count(*) AS records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS absent_offsets,
    min(arrived) AS first_enqueued, max(arrived) AS last_enqueued
FROM ({LOG_MESSAGES}) WHERE doc IS NOT NULL
GROUP BY 1, 2
"""

QUARANTINE_RESOLUTIONS = f"""
WITH messages AS MATERIALIZED ({LOG_MESSAGES}), mended AS (
    SELECT {_ARRIVAL_ORDER}, event_id, {extract_json_string("messages.doc", "$.payload.date_updated")} AS event_time,
        json_merge_patch(messages.doc, json_object('event_time', event_time)) AS doc
    FROM messages WHERE reason IS NOT NULL AND json_type(messages.doc) = 'OBJECT'
), repaired AS (
    SELECT log_partition, log_offset, event_id, event_time,
        CASE WHEN event_id IN (SELECT event_id FROM messages WHERE outcome = 'accepted')
                  OR row_number() OVER (PARTITION BY event_id ORDER BY {_ARRIVAL_ORDER}) > 1 THEN 'duplicate'
             ELSE 'recovered' END AS resolution
    FROM mended WHERE {_ENVELOPE_REJECT_REASON} IS NULL
)
SELECT log_partition, log_offset, reason, coalesce(resolution, 'unrepairable') AS resolution,
    repaired.event_id, event_time
FROM messages LEFT JOIN repaired USING (log_partition, log_offset)
WHERE reason IS NOT NULL
"""

HOURLY_REJECTS = f"""
SELECT date_trunc('hour', arrived) AS hour_start, string_split(reason, ':')[1] AS fault, count(*) AS rejected,
    (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS messages, 100 * rejected / messages AS rejected_pct
FROM ({LOG_MESSAGES})
GROUP BY 1, 2 QUALIFY fault IS NOT NULL
"""

CARE_OUTCOMES = f"SELECT log_partition, log_offset, event_id, status, outcome, reason FROM ({CARE_MESSAGES})"

CARE_SUMMARY = f"""
SELECT event_type, region, count(*) AS event_count FROM ({CARE_MESSAGES}) WHERE outcome = 'accepted' GROUP BY ALL
"""

CARE_DELIVERIES = f"""
SELECT event_id, count(*) AS deliveries,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS span_seconds
FROM ({CARE_MESSAGES}) WHERE reason IS NULL GROUP BY event_id
"""

PAGE_LEDGER = f"""
WITH reports AS (
    SELECT fetched::DATE AS fetch_date, id, {day_of("(report ->> '$.transmissiondate')")} AS sent,
        fetched::DATE = min(fetched::DATE) OVER (PARTITION BY id)
            AND id NOT IN (SELECT safetyreportid FROM report_archive) AS is_new
    FROM ({PAGE_REPORTS}) WHERE id <> ''
), report_days AS (
    SELECT fetch_date, count(*) AS reports, count(DISTINCT id) FILTER (is_new) AS new_ids,
        count(DISTINCT id) FILTER (NOT is_new) AS known_ids, max(sent) AS sent
    FROM reports GROUP BY 1
), page_days AS (
    SELECT fetched::DATE AS fetch_date, count(*) AS pages, count(*) FILTER (NOT readable) AS unreadable_pages
    FROM ({PAGES}) GROUP BY 1
)
SELECT page_days.*, {expand_template("coalesce(@, 0) AS @", ("reports", "new_ids", "known_ids"))},
    max(sent) OVER (ORDER BY fetch_date) AS newest_transmission
FROM page_days LEFT JOIN report_days USING (fetch_date)
"""
