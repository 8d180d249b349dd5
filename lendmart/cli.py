"""Command-line interface: ``python -m lendmart <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.forecasting import queries as forecasting
from lendmart.functions.periods import business_now, check_period
from lendmart.goals import queries as goals
from lendmart.loads import daily, database_queries, monthly
from lendmart.loads import queries as loads
from lendmart.loads.outcomes import FAILED, LoadFailed, Outcome
from lendmart.loads.refresh import refresh_marts
from lendmart.plans import queries as plans
from lendmart.quality import queries as quality
from lendmart.risk import queries as risk
from lendmart.runlog import queries as runlog
from lendmart.runlog.history import LOG_FORMAT
from lendmart.session import build_session
from lendmart.settings import Settings
from lendmart.streaming import queries as streaming


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries that run over a folder of Parquet tables, keyed by name."""
    modules = (
        plans,
        loads,
        database_queries,
        quality,
        goals,
        risk,
        forecasting,
        runlog,
        streaming,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendmart", description="Loan reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_load_command(
        name: str, help_text: str, *, day: bool = False, period: bool = False
    ) -> None:
        load_parser = subparsers.add_parser(name, help=help_text, description=help_text)
        load_parser.set_defaults(day=None, period=None)
        load_parser.add_argument("settings", help="path of a TOML settings file")
        load_parser.add_argument(
            "--run-id", help="name of the run in the audit table; new by default"
        )
        if day:
            load_parser.add_argument(
                "--day", type=date.fromisoformat, help="yyyy-MM-dd; default today"
            )
        if period:
            load_parser.add_argument(
                "--period", type=check_period, help="yyyyMM; overrides the settings"
            )

    add_load_command("daily", "replace one day of the daily mart", day=True)
    add_load_command(
        "monthly", "replace one month of both portfolio marts", period=True
    )
    add_load_command(
        "copy-month",
        "copy one month of each configured view into its mart",
        period=True,
    )
    add_load_command(
        "refresh", "load all marts; repeat a --run-id to resume", day=True, period=True
    )
    add_load_command(
        "reload-late", "reload the days that have had arrivals since the last such run"
    )
    add_load_command("backfill", "rebuild every day and month of all marts")

    mirror_parser = subparsers.add_parser(
        "mirror", help="copy the source database's tables into the mirror"
    )
    trim_parser = subparsers.add_parser(
        "trim-journal", help="cut the journal's tables down and compact them"
    )
    trim_parser.add_argument(
        "--keep", type=int, default=10_000, help="rows to keep of each; default 10,000"
    )
    for maintenance_parser in (mirror_parser, trim_parser):
        maintenance_parser.add_argument("settings", help="path of a TOML settings file")

    subparsers.add_parser("list", help="name the queries and their purposes")
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=get_query_registry(), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--day", type=date.fromisoformat, help="yyyy-MM-dd, if the query takes one"
    )
    query_parser.add_argument(
        "--period", type=check_period, help="yyyyMM, if the query takes one"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    return parser


def run_loads(settings: Settings, args: argparse.Namespace) -> list[Outcome]:
    """Run a load command and record its outcomes in the audit table."""
    ledger = settings.ledger
    marts = settings.marts
    journal = settings.journal
    run_id = args.run_id or uuid.uuid4().hex
    day = args.day or daily.business_today(settings.time_zone)
    period = args.period or settings.period or f"{day:%Y%m}"
    logging.getLogger("lendmart").info("Run %s", run_id)

    match args.command:
        case "refresh":
            try:
                return refresh_marts(ledger, marts, journal, run_id, day, period)
            except LoadFailed as exc:
                return exc.outcomes
        case "daily":
            outcomes = [
                daily.run_daily(
                    settings.load_day, journal, day, settings.history_entries
                )
            ]
        case "monthly":
            outcomes = monthly.sync_portfolios(ledger, marts, period)
        case "copy-month":
            outcomes = [copy_month(period) for copy_month in settings.copies]
        case "reload-late":
            outcomes = daily.reload_late_days(
                ledger, marts.daily, journal, business_now(settings.time_zone)
            )
        case "backfill":
            outcomes = daily.sync_days(
                ledger, marts.daily
            ) + monthly.backfill_portfolios(ledger, marts)
    journal.record(run_id, outcomes)
    return outcomes


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. All loads are attempted, and the exit code is 1 if any of them failed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("lendmart").setLevel(logging.INFO)

    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name}: {query.__doc__}")
        return 0

    if args.command == "query":
        query = get_query_registry()[args.name]
        date_kwargs = {
            key: vars(args)[key] for key in ("day", "period") if vars(args)[key]
        }
        for key in date_kwargs.keys() - inspect.signature(query).parameters:
            parser.error(f"{args.name} takes no --{key}")
        result_df = query(spark or build_session(), args.folder, **date_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)
        return 0

    settings = Settings.from_file(spark or build_session(), args.settings)
    if args.command == "mirror":
        if not settings.mirrors:
            parser.error("the settings have no [mirror] section")
        for name, refresh in settings.mirrors.items():
            print(name, refresh())
        return 0

    if args.command == "trim-journal":
        settings.journal.trim(args.keep)
        return 0

    outcomes = run_loads(settings, args)
    for outcome in outcomes:
        print(
            outcome.target,
            outcome.slice,
            outcome.status,
            outcome.error or outcome.rows_written,
        )
    return int(any(outcome.status == FAILED for outcome in outcomes))
