"""Field names and explicit schemas for the source data. Readers never infer schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every field is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def typed_schema(**field_types: str) -> StructType:
    """Build a schema from field names mapped to simple type names."""
    schema = StructType()
    for name, type_name in field_types.items():
        schema.add(name, type_name)
    return schema


# Fields of a weekly record and its event envelope, in source order.
PERIOD_FIELDS = ("state", "start_date", "end_date")
COUNT_FIELDS = (
    "tot_cases",
    "new_cases",
    "tot_deaths",
    "new_deaths",
    "new_historic_cases",
    "new_historic_deaths",
)
PAYLOAD_FIELDS = ("date_updated", *PERIOD_FIELDS, *COUNT_FIELDS)
ENVELOPE_STRING_FIELDS = (
    "event_id",
    "event_time",
    "ingestion_time",
    "source",
    "source_dataset_id",
)
ENVELOPE_FIELDS = (*ENVELOPE_STRING_FIELDS, "payload")

# Fields of an admission, transfer or discharge event.
CARE_FIELDS = (
    "event_id",
    "event_time",
    "ingestion_time",
    "source",
    "patient_id",
    "event_type",
    "region",
    "status",
)

# Fields of a flattened safety report and its nested reaction and drug records.
REPORT_ID = "safetyreportid"
REPORT_FIELDS = (
    REPORT_ID,
    "transmissiondate",
    "receivedate",
    "receiptdate",
    "serious",
    "seriousnessdeath",
    "fulfillexpeditecriteria",
    "companynumb",
    "reportercountry",
    "reporterqualification",
    "senderorganization",
    "patientonsetage",
    "patientonsetageunit",
    "patientsex",
    "patientdeathdate",
)
REPORT_BRONZE_FIELDS = (*REPORT_FIELDS, "reactions_json", "drugs_json")
REPORT_DATE_FIELDS = (
    "transmissiondate",
    "receivedate",
    "receiptdate",
    "patientdeathdate",
)
REPORT_NUMERIC_FIELDS = (
    "serious",
    "seriousnessdeath",
    "fulfillexpeditecriteria",
    "reporterqualification",
    "patientonsetage",
    "patientsex",
)
REACTION_FIELDS = ("reactionmeddrapt", "reactionmeddraversionpt")
DRUG_FIELDS = (
    "drugcharacterization",
    "medicinalproduct",
    "drugbatchnumb",
    "drugauthorizationnumb",
    "drugstructuredosagenumb",
    "drugstructuredosageunit",
    "drugdosagetext",
    "drugadministrationroute",
    "drugindication",
    "drugstartdateformat",
    "drugstartdate",
)

LOG_POSITION_FIELDS = ("log_partition", "log_offset")

WEEKLY_COUNTS_SCHEMA = string_schema(PAYLOAD_FIELDS)
ENVELOPE_SCHEMA = string_schema(ENVELOPE_STRING_FIELDS).add(
    "payload", WEEKLY_COUNTS_SCHEMA
)
JSON_FILES_SCHEMA = string_schema(("file_path", "json_content"))
REPORT_BRONZE_SCHEMA = string_schema(REPORT_BRONZE_FIELDS)
FEATURE_LABELS_SCHEMA = string_schema(("feature", "display_label"))
EVENT_LOG_SCHEMA = typed_schema(
    msg_key="binary",
    msg_value="binary",
    log_partition="integer",
    log_offset="long",
    enqueued_at="timestamp",
)
CARE_EVENTS_SCHEMA = typed_schema(
    **dict.fromkeys(CARE_FIELDS, "string"),
    log_partition="integer",
    log_offset="long",
    received_at="timestamp",
)
REPORT_PAGES_SCHEMA = typed_schema(
    page_id="long",
    run_id="long",
    fetched_at="timestamp",
    page_skip="integer",
    page_limit="integer",
    page_json="string",
)
QUALITY_RULES_SCHEMA = typed_schema(
    rule_id="long",
    dataset="string",
    column_name="string",
    metric="string",
    min_value="double",
    max_value="double",
    severity="string",
)
