import json

import pytest

from tests.builders import (
    weekly_record,
)
from tests.support import collect_sorted_rows
from vigilake.cli import COMMANDS, main
from vigilake.schemas import (
    EVENT_LOG_SCHEMA,
    JSON_FILES_SCHEMA,
    QUALITY_RULES_SCHEMA,
    REPORT_BRONZE_SCHEMA,
    REPORT_PAGES_SCHEMA,
)
from vigilake.sources.lake import Lake
from vigilake.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_cli


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_extract_to_gold_is_idempotent_and_logs_malformed_file(
    run, spark, tmp_path, caplog
):
    source_dir = tmp_path / "extract"
    lake = Lake(str(tmp_path / "lake"))
    source_dir.mkdir()
    restated_record = weekly_record(date_updated="2021-02-01", new_cases="99")
    (source_dir / "a.json").write_text(
        "\ufeff" + json.dumps([restated_record, weekly_record(state=None)], indent=2)
    )
    (source_dir / "b.json").write_text(
        json.dumps([weekly_record(), weekly_record(1, date_updated=None)])
    )
    assert run("publish-events", source_dir / "a.json", tmp_path / "outbox") == (
        0,
        {"messages": 1, "rejects": 1},
    )
    for _ in range(2):
        _, counts = run("extract-to-gold", source_dir, lake.root)
        assert [
            counts[name]
            for name in (
                "source_records",
                "messages",
                "accepted_count",
                "quarantine_count",
            )
        ] == [4, 3, 1, 1]
    (source_dir / "_c.json").write_text(json.dumps([weekly_record(2, new_cases=7)]))
    run("extract-to-gold", source_dir, lake.root)
    assert collect_sorted_rows(
        read_table(spark, lake.surveillance_gold, "facts"), "new_cases"
    ) == [(7,), (10,)]
    # Synthetic, intentionally malformed input.
    (source_dir / "d.json").write_text("[{}, 1]")
    assert (
        run("extract-to-gold", source_dir, lake.root) == (1, {})
        and "d.json is not a JSON array" in caplog.text
    )


def test_query_writes_its_result(run, spark, data_dir, tmp_path):
    assert run(
        "query",
        "quality.report_cardinality_estimates",
        data_dir,
        "--output",
        tmp_path / "result",
    ) == (0, {})
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("grain = 'total'").count()
        == 1
    )


def test_lists_queries_and_rejects_unknown_names(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert "analytics.region_forecast" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["query", "reports.lake_with_silver", "data"])
