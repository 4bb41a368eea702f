"""Command-line interface with one subcommand per job and arguments derived from the job's signature.

The job summary is printed as JSON. The exit code is 1 if a check fails or the job raises a data error.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from vigilake.care.raw_files import replay_raw
from vigilake.catalog import Query, discover_queries, query_named
from vigilake.errors import DataError
from vigilake.jobs import Summary
from vigilake.ml.anomalies import screen_anomalies
from vigilake.ml.features import build_features
from vigilake.ml.jobs import record_training, score_reports, train_classifier
from vigilake.ml.promotion import retrain_and_promote
from vigilake.plans.daily_reports import load_reports
from vigilake.plans.lakehouse import build_lake
from vigilake.plans.live_surveillance import (
    extract_to_gold,
    merge_bronze,
    stream_to_gold,
)
from vigilake.quality.published import validate_lake
from vigilake.quality.rules import check_rules
from vigilake.reports import bronze as report_bronze
from vigilake.reports import gold as report_gold
from vigilake.reports import incremental as report_incremental
from vigilake.reports import silver as report_silver
from vigilake.serving.dimensions import build_dimensions
from vigilake.serving.selections import answer_selection
from vigilake.serving.views import define_views
from vigilake.session import build_session
from vigilake.streaming.bounded_dedup import pass_unique_events
from vigilake.streaming.feeds import feed_named
from vigilake.streaming.jobs import consume_log, recover_events, send_messages
from vigilake.streaming.logs import open_log
from vigilake.streaming.monitors import monitor_quarantine, summarise_care_events
from vigilake.streaming.page_loader import load_pages
from vigilake.surveillance import gold as surveillance_gold
from vigilake.surveillance import incremental as surveillance_incremental
from vigilake.surveillance import silver as surveillance_silver
from vigilake.surveillance.compaction import compact_bronze
from vigilake.surveillance.envelopes import publish_events
from vigilake.surveillance.lineage import build_lineage

logger = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, query: Query, data_dir: str, output: str | None = None
) -> None:
    """Run a query on a data directory and show the result or write it to a new Parquet directory."""
    result_df = query(spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


COMMANDS: dict[str, Callable[..., Summary | None]] = {
    "publish-events": publish_events,
    "send-messages": send_messages,
    "consume": consume_log,
    "recover-events": recover_events,
    "monitor-quarantine": monitor_quarantine,
    "pass-unique-events": pass_unique_events,
    "stream-to-gold": stream_to_gold,
    "extract-to-gold": extract_to_gold,
    "compact-bronze": compact_bronze,
    "surveillance-silver": surveillance_silver.build_silver,
    "surveillance-gold": surveillance_gold.build_gold,
    "surveillance-merge": merge_bronze,
    "surveillance-refresh": surveillance_incremental.refresh_gold,
    "surveillance-lineage": build_lineage,
    "care-replay": replay_raw,
    "care-summary": summarise_care_events,
    "reports-bronze": report_bronze.build_bronze,
    "reports-csv": report_bronze.export_csv,
    "reports-silver": report_silver.build_silver,
    "reports-gold": report_gold.build_gold,
    "reports-upsert": report_incremental.upsert_pages,
    "reports-refresh": report_incremental.refresh_gold,
    "reports-stream": load_pages,
    "reports-daily": load_reports,
    "features": build_features,
    "train": train_classifier,
    "record-training": record_training,
    "promote": retrain_and_promote,
    "score": score_reports,
    "anomalies": screen_anomalies,
    "dimensions": build_dimensions,
    "build-lake": build_lake,
    "define-views": define_views,
    "dashboard": answer_selection,
    "validate": validate_lake,
    "check-rules": check_rules,
    "query": run_query,
}

# Argument converters keyed by the job parameter's type annotation. Parameters of other types keep their defaults.
_ARGUMENT_CONVERTERS = {
    "str": str,
    "str | None": str,
    "date | None": date.fromisoformat,
    "Log": open_log,
    "Feed": feed_named,
    "Query": query_named,
}


def _add_arguments(
    parser: argparse.ArgumentParser, job_func: Callable[..., Summary | None]
) -> None:
    for name, parameter in inspect.signature(job_func).parameters.items():
        option = "--" + name.replace("_", "-")
        converter = _ARGUMENT_CONVERTERS.get(parameter.annotation)
        if parameter.annotation == "bool":
            parser.add_argument(option, action="store_true")
        elif parameter.annotation == "list[str] | None":
            parser.add_argument(option, nargs="+", help="default: all")
        elif converter and parameter.default is parameter.empty:
            parser.add_argument(name, type=converter)
        elif converter:
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand help."""
    parser = argparse.ArgumentParser(prog="vigilake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job_func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job_func),
            description=inspect.getdoc(job_func),
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_arguments(subparser, job_func)
    query_help = (
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in discover_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("vigilake").setLevel(logging.INFO)
    try:
        summary = (
            COMMANDS[command](
                spark or build_session(f"vigilake {command}"), **arguments
            )
            or {}
        )
    except DataError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if summary:
        print(json.dumps(summary, indent=2))
    return 0 if summary.get("passed", True) else 1
