"""DuckDB SQL definitions of the safety-report tables."""

from vigilake.functions.duckdb_sql import (
    day_of,
    expand_template,
    try_parse_json,
    number_of,
    to_utc,
)
from vigilake.schemas import (
    DRUG_FIELDS,
    REACTION_FIELDS,
    REPORT_BRONZE_FIELDS,
    REPORT_FIELDS,
    REPORT_NUMERIC_FIELDS,
)


def with_bronze_source(query: str, bronze_query: str) -> str:
    """Wrap `query` so that its references to `report_archive` read from `bronze_query` instead."""
    return f"WITH other AS ({bronze_query}) SELECT * FROM (WITH report_archive AS (FROM other) SELECT * FROM ({query}))"


def _child_rows_sql(
    json_column: str, index_column: str, fields: tuple[str, ...]
) -> str:
    return f"""
    WITH lists AS (SELECT safetyreportid, {try_parse_json(json_column)} -> '$[*]' AS items FROM report_archive)
    SELECT safetyreportid, place::INTEGER AS {index_column}, {expand_template("item ->> '$.@' AS @", fields)}
    FROM (
        SELECT safetyreportid, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM lists WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN items])
    )
    """


PAGES = f"""
SELECT page_id, run_id, page_skip, {to_utc("fetched_at")} AS fetched,
    {try_parse_json("regexp_replace(page_json, '^' || chr(65279), '')")} AS doc,
    coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS readable
FROM report_pages
"""

PAGE_REPORTS = f"""
SELECT *, coalesce(report ->> '$.safetyreportid', '') AS id
FROM (
    SELECT page_id, run_id, page_skip, fetched, unnest(results) AS report, generate_subscripts(results, 1) AS place
    FROM (SELECT *, doc -> '$.results[*]' AS results FROM ({PAGES}) WHERE readable)
)
"""

FETCHED_BRONZE = f"""
SELECT {expand_template("coalesce(report ->> '$.@', '') AS @", REPORT_FIELDS[:8])},
    coalesce(report ->> '$.primarysource.reportercountry', '') AS reportercountry,
    coalesce(report ->> '$.primarysource.qualification', '') AS reporterqualification,
    coalesce(report ->> '$.sender.senderorganization', '') AS senderorganization,
    {expand_template("coalesce(report ->> '$.patient.@', '') AS @", ("patientonsetage", "patientonsetageunit", "patientsex"))},
    coalesce(report ->> '$.patient.patientdeath.patientdeathdate', '') AS patientdeathdate,
    coalesce(report ->> '$.patient.reaction', '[]') AS reactions_json,
    coalesce(report ->> '$.patient.drug', '[]') AS drugs_json
FROM ({PAGE_REPORTS}) WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched DESC, page_id DESC, place DESC) = 1
"""

BRONZE_AS_TEXT = (
    "SELECT "
    + expand_template("coalesce(@, '') AS @", REPORT_BRONZE_FIELDS)
    + " FROM report_archive"
)

REPORT_EVENTS = f"""
SELECT * EXCLUDE (reactions_json, drugs_json) REPLACE ({expand_template(number_of("@") + " AS @", REPORT_NUMERIC_FIELDS)}),
    'openFDA' AS source, 'FDA adverse event data' AS source_dataset
FROM ({BRONZE_AS_TEXT})
"""

REACTION_ROWS = _child_rows_sql("reactions_json", "reaction_index", REACTION_FIELDS)
DRUG_ROWS = _child_rows_sql("drugs_json", "drug_index", DRUG_FIELDS)

DAILY_FACTS = f"""
SELECT coalesce(nullif(reportercountry, ''), 'UNKNOWN') AS reporter_country,
    {day_of("transmissiondate")} AS transmission_date,
    count(DISTINCT safetyreportid) AS adverse_event_reports,
    count(*) FILTER (serious = 1) AS serious_reports,
    count(*) FILTER (seriousnessdeath = 1) AS death_reports,
    count(*) FILTER (fulfillexpeditecriteria = 1) AS expedited_reports,
    {expand_template("100 * @_reports / adverse_event_reports AS @_report_pct", ("serious", "death", "expedited"))}
FROM ({REPORT_EVENTS}) WHERE transmission_date IS NOT NULL
GROUP BY 1, 2
"""

CHILD_COUNTS = f"""
SELECT events.*, coalesce(reactions.n, 0) AS reaction_rows, coalesce(drugs.n, 0) AS drug_rows
FROM ({REPORT_EVENTS}) events
LEFT JOIN (SELECT safetyreportid, count(*) AS n FROM ({REACTION_ROWS}) GROUP BY 1) reactions USING (safetyreportid)
LEFT JOIN (SELECT safetyreportid, count(*) AS n FROM ({DRUG_ROWS}) GROUP BY 1) drugs USING (safetyreportid)
"""

UPSERTED_BRONZE = f"""
WITH incoming AS MATERIALIZED ({FETCHED_BRONZE})
SELECT * FROM incoming UNION ALL SELECT * FROM report_archive ANTI JOIN incoming USING (safetyreportid)
"""

UPSERTED_REPORTS = f"""
SELECT safetyreportid,
    CASE WHEN safetyreportid NOT IN (SELECT id FROM ({PAGE_REPORTS})) THEN 'kept'
         WHEN safetyreportid IN (SELECT safetyreportid FROM report_archive) THEN 'updated'
         ELSE 'inserted' END AS row_change,
    transmissiondate, reportercountry, serious, reaction_rows, drug_rows
FROM ({with_bronze_source(CHILD_COUNTS, UPSERTED_BRONZE)})
"""

_COUNT_COLUMNS = (
    "adverse_event_reports",
    "serious_reports",
    "death_reports",
    "expedited_reports",
)

REFRESHED_FACTS = f"""
SELECT reporter_country, transmission_date, {expand_template("coalesce(later.@, 0) AS @", _COUNT_COLUMNS)},
    later.serious_report_pct, later.death_report_pct, later.expedited_report_pct,
    CASE WHEN earlier.adverse_event_reports IS NULL THEN 'inserted'
         WHEN later.adverse_event_reports IS NULL THEN 'deleted'
         WHEN {expand_template("earlier.@ <> later.@", _COUNT_COLUMNS, " OR ")} THEN 'updated'
         ELSE 'kept' END AS row_change
FROM ({DAILY_FACTS}) earlier
FULL JOIN ({with_bronze_source(DAILY_FACTS, UPSERTED_BRONZE)}) later USING (reporter_country, transmission_date)
"""
