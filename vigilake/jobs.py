"""What all jobs have in common: they clear away their intermediate results and report what they did."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from vigilake.sources.workspace import scratch_scope

Summary = dict[str, Any]
Arguments = ParamSpec("Arguments")


def _get_session_from_args(arguments: Iterable[Any]) -> SparkSession:
    first = next(
        argument
        for argument in arguments
        if isinstance(argument, (SparkSession, DataFrame))
    )
    return first.sparkSession if isinstance(first, DataFrame) else first


def job(run: Callable[Arguments, Summary]) -> Callable[Arguments, Summary]:
    """Run a job in a scratch scope of its own and log its summary, as a warning if it has not `passed`."""

    @wraps(run)
    def scoped(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Summary:
        with scratch_scope(_get_session_from_args([*args, *kwargs.values()])):
            summary = run(*args, **kwargs)
        level = logging.INFO if summary.get("passed", True) else logging.WARNING
        logging.getLogger(run.__module__).log(level, "%s: %s", run.__name__, summary)
        return summary

    return scoped
