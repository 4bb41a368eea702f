"""DuckDB reference SQL for the care jobs."""

from vigilake.functions.duckdb_sql import (
    expand_template,
    try_parse_json,
    time_of,
    to_utc,
)
from vigilake.schemas import CARE_FIELDS

CARE_MESSAGES = f"""
WITH classified AS (
    SELECT *, concat_ws(', ', {expand_template("CASE WHEN @ IS NULL THEN '@' END", CARE_FIELDS)}) AS absent,
        CASE WHEN absent <> '' THEN 'Missing event fields: ' || absent
             WHEN event_id = '' THEN 'event_id is empty'
             WHEN event_time = '' THEN 'event_time is empty' END AS reason
    FROM care_events
)
SELECT *, CASE WHEN reason IS NOT NULL THEN 'quarantined'
               WHEN row_number() OVER deliveries > 1 THEN 'duplicate'
               ELSE 'accepted' END AS outcome
FROM classified WINDOW deliveries AS (PARTITION BY reason, event_id ORDER BY received_at, log_partition, log_offset)
"""

DELIVERY_LAGS = f"""
SELECT {to_utc("received_at")}::DATE AS received_date, region,
    (epoch_us(received_at) - epoch_us({time_of("event_time")})) / 1e6 AS seconds
FROM ({CARE_MESSAGES}) WHERE outcome = 'accepted' AND seconds IS NOT NULL
"""

RAW_FILES = f"SELECT file_path, {try_parse_json('json_content')} AS doc FROM care_raw_files WHERE file_path LIKE '%.json'"

_SCALAR_FIELD_TEMPLATE = "CASE WHEN json_type(doc, '{0}') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '{0}' END AS @"

RAW_FIELDS = f"""
SELECT file_path, {expand_template(_SCALAR_FIELD_TEMPLATE.format("$.event.@"), (name for name in CARE_FIELDS if name != "source"))},
    {expand_template(_SCALAR_FIELD_TEMPLATE.format("$.@"), ("event_hub_partition", "event_hub_offset", "received_at"))}
FROM ({RAW_FILES})
"""

REPLAYED_EVENTS = f"""
WITH events AS (
    SELECT {expand_template("doc ->> '$.event.@' AS @", CARE_FIELDS)},
        {time_of("(doc ->> '$.received_at')")} AS received_at, file_path
    FROM ({RAW_FILES})
)
SELECT * FROM events
WHERE {expand_template("@ IS NOT NULL", CARE_FIELDS, " AND ")} AND event_id <> '' AND event_time <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST, file_path) = 1
"""
