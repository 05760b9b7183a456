"""Command-line interface. Each command runs a job or named query, with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import bars, collect, prices, service, topic, training, upkeep
from quotemill.plans.catalog import named_queries
from quotemill.session import build_session
from quotemill.streaming import alerts, collector, consumer, pushes, sessions, views

JOBS = (
    collect.collect,
    collector.follow_pages,
    consumer.consume,
    consumer.store_prices,
    consumer.run_chain,
    service.history,
    service.history_json,
    service.serve,
    service.publish_responses,
    bars.backfill,
    bars.compact_log,
    bars.upsert_topic,
    bars.refresh,
    prices.merge_topic,
    prices.dedupe,
    prices.expire,
    topic.screen_topic,
    topic.build_logo_dimension,
    views.log_daily_bars,
    views.keep_deduplicated_bars,
    views.keep_latest_quotes,
    views.keep_sliding_averages,
    views.keep_ingest_health,
    views.archive_candles,
    sessions.track_sessions,
    alerts.raise_alerts,
    alerts.report_silences,
    pushes.push_quotes,
    training.train_forecast,
    training.train_direction,
    training.train_profiles,
    upkeep.read_table,
    upkeep.unused_folders,
)
_ARG_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    hints = get_type_hints(function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type, *_ = get_args(hints[parameter.name]) or [hints[parameter.name]]
        converter = _ARG_PARSERS.get(arg_type, arg_type)
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="a new Parquet folder for the result; else its first rows are shown",
        )


def build_job_parser(jobs: Sequence[Callable], program: str, description: str):
    """Build a parser with one subcommand per job. Returns the parser and its subparsers action."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        metavar=("NAME", "VALUE"),
        help="set a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    return parser, subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and named queries."""
    parser, subparsers = build_job_parser(
        JOBS, "quotemill", "Market-quote jobs and queries on Spark."
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder that holds all datasets."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments and run the selected command."""
    options = vars((parser or build_parser()).parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    spark_conf = dict(options.pop("conf") or ())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"quotemill {function.__name__}", spark_conf
    )
    result = function(spark, **options)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    elif result is not None:
        print(result if isinstance(result, str) else json.dumps(result))
