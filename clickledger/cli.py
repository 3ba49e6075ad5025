"""The command line. Every job is a command whose options are the parameters of its function."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from clickledger.catalog import QUERIES
from clickledger.plans.audits import raw_log
from clickledger.plans.capture import archive, extracts, keyed_log, senders
from clickledger.plans.dashboard import panel_sql, publishing
from clickledger.plans.loading import batch, late_events, migration, upkeep
from clickledger.plans.reports import advertisers
from clickledger.session import session_builder
from clickledger.streaming import (
    ad_activity,
    changes,
    facts,
    monitors,
    routing,
    silence,
)
from clickledger.streaming.runner import Pace

logger = logging.getLogger(__name__)

JOBS = (
    batch.load_once,
    batch.load_continuously,
    batch.replay_loads,
    batch.rebuild_facts,
    late_events.upsert_facts,
    late_events.restate_facts,
    migration.cut_over,
    migration.export_facts,
    upkeep.copy_facts,
    upkeep.compact_facts,
    upkeep.drop_retries,
    upkeep.backfill_companies,
    upkeep.replaced_folders,
    senders.produce_once,
    senders.produce_continuously,
    senders.replay_producer,
    senders.export_once,
    senders.export_continuously,
    extracts.extract_events,
    extracts.copy_log,
    keyed_log.upsert_log,
    archive.import_log,
    archive.archive_log,
    facts.append_facts,
    facts.keep_hourly_facts,
    facts.keep_company_totals,
    routing.store_events,
    routing.split_dead_letters,
    routing.replay_dead_letters,
    routing.route_late_messages,
    changes.keep_first_deliveries,
    changes.drop_recent_repeats,
    changes.replay_recent_repeats,
    changes.keep_corrected_facts,
    monitors.keep_traffic,
    monitors.keep_costs,
    monitors.keep_leaderboard,
    monitors.keep_spend_alerts,
    ad_activity.keep_click_bursts,
    ad_activity.keep_application_matches,
    silence.keep_silence_alerts,
    publishing.refresh_dashboard,
    panel_sql.query_dashboard,
    raw_log.validate_log,
    advertisers.write_statements,
)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


# Maps each parameter type to its argparse converter and metavar.
_ARG_PARSERS = {
    str: (str, None),
    int: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "UTC_TIME"),
    timedelta: (seconds, "SECONDS"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one command per job and one `query` subcommand per named query."""
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output", None)
    if "pace" in inspect.signature(function).parameters:
        options["pace"] = Pace(options.pop("interval"), options.pop("batch_size"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    spark = session_builder(f"clickledger {function.__name__}").getOrCreate()
    try:
        result = function(spark, **options)
    except KeyboardInterrupt:
        logger.info("stopped; the same command carries on from here")
        return
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    _add_options(parser, function)
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if param_type is Pace:
            _add_options(parser, Pace)
        elif isinstance(param_type, type) and param_type in _ARG_PARSERS:
            converter, metavar = _ARG_PARSERS[param_type]
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                type=converter,
                metavar=metavar,
                required=is_required,
                default=parameter.default,
                help=None if is_required else f"default: {parameter.default}",
            )
