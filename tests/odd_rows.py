"""Edge-case rows for each source table. All are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    ABSENT,
    make_bronze_file,
    make_bronze_report,
    make_care_event,
    make_care_file,
    make_care_message,
    drugs,
    envelope,
    make_message,
    make_nested_report,
    make_page,
    reactions,
    weekly_record,
    write_parquet,
)
from vigilake.sources.extracts import EXTRACT_SCHEMAS

RECORDS = [
    weekly_record(),
    weekly_record(),
    weekly_record(new_cases="12", date_updated="2021-01-14T02:00:00+02:00"),
    weekly_record(new_cases="NaN", date_updated="2021-02-01"),
    weekly_record(date_updated=None),
    weekly_record(state=None),
    weekly_record(state=""),
    weekly_record(state=" za"),
    weekly_record(1, tot_cases="0", new_cases="-3", tot_deaths=None),
    weekly_record(2, tot_cases="1e999", new_cases=" 12 ", new_deaths="5d"),
    weekly_record(3, end_date="2021-02-03T23:30:00-05:00", tot_cases="+90"),
    weekly_record(3, start_date="2021-01-21", tot_cases="95"),
    weekly_record(4, end_date="2021-02-30"),
    *(
        weekly_record(
            week, state="FLAT", new_cases="7" if week < 9 else "8", tot_cases=None
        )
        for week in range(11)
    ),
]

DOCUMENTS = [
    *(envelope(f"odd-{i}", payload=record) for i, record in enumerate(RECORDS)),
    None,
    "",
    "null",
    "7",
    [envelope("in-array")],
    json.dumps(envelope("cut"))[:-1],
    json.dumps(envelope("followed")) + " x",
    "{'event_id': 'quoted'}",
    {},
    envelope(None),
    envelope(None),
    envelope(""),
    envelope(12),
    envelope("12"),
    envelope('{"looks": "nested"}'),
    envelope("no-source", source=None),
    envelope("no-source"),
    envelope("mended", event_time=ABSENT),
    envelope("mended", event_time=""),
    envelope("mended-in-vain", event_time=20210114),
    envelope("mended-in-vain"),
    envelope("timeless", event_time="soon"),
    envelope("text-payload", payload=json.dumps(weekly_record())),
    envelope("null-payload", payload=None),
    envelope("short-payload", payload=weekly_record(state=ABSENT, tot_cases=ABSENT)),
    envelope(
        "extras",
        Source=True,
        tags=[1],
        trace={"id": 1.5},
        payload=weekly_record(5, new_deaths=3),
    ),
]

CARE_OVERRIDES = [
    {},
    {"status": "closed"},
    {"region": None},
    {"event_time": ""},
    {"event_time": " ", "region": ""},
]

FETCHED_REPORTS = [
    make_nested_report("odd-1", "ZB"),
    make_nested_report("odd-2", transmissiondate="20241301", patient=None),
    make_nested_report("twice"),
    make_nested_report(
        "twice", serious=2, patient={"reaction": None, "drug": [*drugs("A"), 5]}
    ),
    make_nested_report(4711, primarysource="none", sender=[]),
    make_nested_report(None),
    make_nested_report(""),
    make_nested_report(ABSENT),
    None,
    "no report",
]

EDGE_CASE_ROWS = {
    "weekly_counts": [*RECORDS, {}],
    "event_log": [
        *(
            make_message(i, value, 90 + i % 2, i // 4)
            for i, value in enumerate(DOCUMENTS)
        ),
        make_message(0, b'{"event_id": "\xff"}', partition=92),
        make_message(1, envelope("odd-0"), partition=92, minute=9000),
    ],
    "event_archive": [
        *(
            make_bronze_file(f"odd-{i:03d}", content)
            for i, content in enumerate(DOCUMENTS)
        ),
        make_bronze_file("undated", envelope("undated", 6), day="2025-02-31"),
        make_bronze_file("later-copy", envelope("odd-0", 7), day="2025-04-01"),
        {
            "file_path": "bronze/half.json.tmp",
            "json_content": json.dumps(envelope("half")),
        },
    ],
    "care_events": [
        *(
            make_care_message(i, f"odd-{i // 2}", 90, 0, **overrides)
            for i, overrides in enumerate(CARE_OVERRIDES)
        ),
        make_care_message(0, "", 91),
        make_care_message(1, None, 91, status=None),
        make_care_message(2, "odd-1", 91),
    ],
    "care_raw_files": [
        *(
            make_care_file(i, make_care_event(f"odd-{i // 2}", **overrides))
            for i, overrides in enumerate(CARE_OVERRIDES)
        ),
        make_care_file(10, make_care_event("odd-1"), received_at="never"),
        make_care_file(
            11, make_care_event("odd-1", status="closed"), received_at="2025-02-09"
        ),
        make_care_file(
            12,
            make_care_event(
                None, region={"code": "ZA"}, status="[sic]", patient_id=[1]
            ),
            event_hub_offset=None,
        ),
        make_care_file(13, [make_care_event("in-array")]),
        make_care_file(14, ABSENT),
        {
            "file_path": "raw/cut.json",
            "json_content": '{"received_at": "2025-02-03", "event": {',
        },
    ],
    "report_pages": [
        make_page(901, FETCHED_REPORTS, run_id=90),
        make_page(
            902,
            "\ufeff" + json.dumps({"results": FETCHED_REPORTS[:3]}, indent=1),
            day=1,
            run_id=90,
        ),
        make_page(903, [], day=1, run_id=91),
        make_page(904, None, day=2, run_id=92),
        make_page(
            905,
            {"meta": {"results": {"total": 1}}, "results": make_nested_report("lone")},
            day=2,
            run_id=92,
        ),
        make_page(906, json.dumps({"results": FETCHED_REPORTS})[:-3], day=2, run_id=92),
    ],
    "report_archive": [
        make_bronze_report("odd-1", reportercountry="MOVED"),
        make_bronze_report(
            "odd-2", serious="01", seriousnessdeath="1.0", reportercountry=" "
        ),
        make_bronze_report(
            "odd-3",
            serious="yes",
            reportercountry=None,
            drugs_json=drugs("Straße", " STRASSE", "", None),
        ),
        make_bronze_report(
            "odd-4",
            serious="3",
            transmissiondate="2024031",
            reactions_json=" ",
            drugs_json="null",
        ),
        make_bronze_report(
            "odd-5",
            reportercountry="ALL",
            receivedate="20250101",
            reactions_json=reactions("Ache")[0],
        ),
        make_bronze_report(
            "odd-6",
            reportercountry="UNKNOWN",
            drugs_json=[*drugs("A"), None],
            reactions_json="[[]]",
        ),
        make_bronze_report(
            "odd-7",
            companynumb='a,"b"\\\r\n c',
            senderorganization="null",
            patientonsetage="1e300",
        ),
        make_bronze_report(
            "odd-8",
            drugs_json=drugs(*range(140)),
            reactions_json=reactions(*range(130)),
        ),
        make_bronze_report("odd-9", drugs_json="[{}] x", reactions_json="[{}]"),
        make_bronze_report("refiled-1"),
        make_bronze_report("refiled-2", transmissiondate="20240302"),
        {"safetyreportid": "bare"},
    ],
    "quality_rules": [
        {"rule_id": 901},
        {
            "rule_id": 902,
            "dataset": "report_events",
            "column_name": "SERIOUS",
            "metric": "null_count",
        },
        {
            "rule_id": 903,
            "dataset": "report_events",
            "column_name": "*",
            "metric": "null_count",
        },
        {
            "rule_id": 904,
            "dataset": "report_gold",
            "column_name": "no such",
            "metric": "row_count",
            "max_value": 1.0,
        },
    ],
    "feature_labels": [
        {"feature": "numeric__drug_reaction_ratio", "display_label": ""}
    ],
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy each source table to the target directory, appending its edge-case rows."""
    for table_name, schema in EXTRACT_SCHEMAS.items():
        records = pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
        write_parquet(
            target_dir / f"{table_name}.parquet",
            [*records, *EDGE_CASE_ROWS[table_name]],
            schema,
        )
