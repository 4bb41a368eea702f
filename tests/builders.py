"""Builders of source rows. Every event, patient, drug and report that they give is made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilake.schemas import REPORT_FIELDS

ABSENT = object()
START = datetime(2025, 3, 3, tzinfo=timezone.utc)

Record = dict[str, Any]


def _apply_overrides(record: Record, changes: Record) -> Record:
    return {
        name: value
        for name, value in {**record, **changes}.items()
        if value is not ABSENT
    }


def _to_json_text(content: Any) -> str | None:
    return (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, ensure_ascii=False)
    )


def week_end(week: int) -> date:
    return date(2021, 1, 13) + timedelta(weeks=week)


def weekly_record(week: int = 0, **changes: Any) -> Record:
    record = {
        "date_updated": f"{week_end(week) + timedelta(1)}T00:00:00.000",
        "state": "ZA",
        "start_date": f"{week_end(week) - timedelta(6)}T00:00:00.000",
        "end_date": f"{week_end(week)}T00:00:00.000",
        "tot_cases": "100.0",
        "new_cases": "10.0",
        "tot_deaths": "4.0",
        "new_deaths": "1.0",
        "new_historic_cases": "0",
        "new_historic_deaths": "0",
    }
    return _apply_overrides(record, changes)


def envelope(event_id: Any, week: int = 0, **changes: Any) -> Record:
    payload = weekly_record(week)
    event = {
        "event_id": event_id,
        "event_time": payload["date_updated"],
        "ingestion_time": "2025-03-03T00:00:00.000001+00:00",
        "source": "replay",
        "source_dataset_id": "weekly",
        "payload": payload,
    }
    return _apply_overrides(event, changes)


def make_message(
    offset: int, value: Any, partition: int = 0, minute: float | None = None
) -> Record:
    """Build a log message. By default, it is enqueued `offset` minutes after `START`."""
    return {
        "msg_value": (
            value
            if value is None or isinstance(value, bytes)
            else _to_json_text(value).encode()
        ),
        "log_partition": partition,
        "log_offset": offset,
        "enqueued_at": START + timedelta(minutes=offset if minute is None else minute),
    }


def make_bronze_file(name: str, content: Any, day: str = "2025-02-17") -> Record:
    return {
        "file_path": f"bronze/weekly/ingestion_date={day}/{name}.json",
        "json_content": _to_json_text(content),
    }


def make_care_event(event_id: Any, **changes: Any) -> Record:
    event = {
        "event_id": event_id,
        "event_time": "2025-03-02T23:59:00Z",
        "ingestion_time": "2025-03-02T23:59:30Z",
        "source": "ward",
        "patient_id": "P1",
        "event_type": "admission",
        "region": "ZA",
        "status": "active",
    }
    return _apply_overrides(event, changes)


def make_care_message(
    offset: int,
    event_id: Any,
    partition: int = 0,
    minute: float | None = None,
    **changes: Any,
) -> Record:
    received_at = START + timedelta(minutes=offset if minute is None else minute)
    log_metadata = {
        "log_partition": partition,
        "log_offset": offset,
        "received_at": received_at,
    }
    return make_care_event(event_id, **changes) | log_metadata


def make_care_file(offset: int, event: Any, **changes: Any) -> Record:
    content = {
        "event": event,
        "event_hub_partition": 9,
        "event_hub_offset": offset,
        "received_at": "2025-02-03",
    }
    path = f"raw/care/ingestion_date=2025-02-03/partition=9/offset={offset}.json"
    return {
        "file_path": path,
        "json_content": json.dumps(_apply_overrides(content, changes), indent=2),
    }


def reactions(*names: Any) -> list[Record]:
    return [{"reactionmeddrapt": name} for name in names]


def drugs(*names: Any) -> list[Record]:
    return [{"medicinalproduct": name} for name in names]


def make_nested_report(report_id: Any, country: str = "ZA", **changes: Any) -> Record:
    report = {
        "safetyreportid": report_id,
        "transmissiondate": "20240301",
        "receivedate": "20240220",
        "serious": "1",
        "primarysource": {"reportercountry": country, "qualification": "1"},
        "patient": {
            "patientsex": "2",
            "reaction": reactions("Ache"),
            "drug": drugs("ZORVEX"),
        },
    }
    return _apply_overrides(report, changes)


def make_page(page_id: int, content: Any, day: int = 0, run_id: int = 1) -> Record:
    """Build a fetched page. If `content` is a list of reports, wrap it in a valid response body."""
    if isinstance(content, list):
        content = {
            "meta": {"results": {"skip": 0, "limit": 10, "total": len(content)}},
            "results": content,
        }
    return {
        "page_id": page_id,
        "run_id": run_id,
        "fetched_at": START + timedelta(days=day),
        "page_skip": 0,
        "page_limit": 10,
        "page_json": _to_json_text(content),
    }


def make_bronze_report(report_id: str | None, **changes: Any) -> Record:
    report = {
        **dict.fromkeys(REPORT_FIELDS, ""),
        "safetyreportid": report_id,
        "transmissiondate": "20240301",
        "receivedate": "20240220",
        "serious": "1",
        "reportercountry": "ZA",
        "reactions_json": reactions("Ache"),
        "drugs_json": drugs("ZORVEX"),
    }
    return {
        name: _to_json_text(value)
        for name, value in _apply_overrides(report, changes).items()
    }


def make_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet(path: Path, records: Iterable[Record], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)
    return str(path)
