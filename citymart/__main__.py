"""Command-line interface: ``python -m citymart --help``."""

import argparse
import inspect
import logging
import sys
from datetime import date

from citymart import queries
from citymart.functions.dates import date_range
from citymart.jobs.daily import DAYS_PER_STEP, catch_up
from citymart.jobs.inventory import refresh_inventory
from citymart.jobs.lineage import mart_lineage
from citymart.jobs.mart import backfill
from citymart.jobs.quarantine import merge_files_with_quarantine
from citymart.jobs.retention import find_expired_paths
from citymart.plans.companies.arrivals import build_arrival_calendar
from citymart.session import get_session
from citymart.settings import Settings
from citymart.sinks.commits import ConcurrentWriteError
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_tables
from citymart.streaming.companies import stream_upsert

# Exit status for a run that hit a concurrent write conflict and should be retried (EX_TEMPFAIL).
EXIT_TEMPFAIL = 75


def run_daily(arguments: argparse.Namespace) -> int:
    """Run the daily job for one day or a range. Exits with status 1 if any day has no mart and needs a retry."""
    end = arguments.end or arguments.start
    results = catch_up(
        _warehouse(arguments),
        arguments.start,
        end,
        arguments.rerun,
        arguments.days_per_step,
    )
    for result in results:
        print(
            f"{result.ds}  listings: {result.listings}  companies: {result.companies}"
        )
    return 0 if all(result.is_complete for result in results) else 1


def run_salvage(arguments: argparse.Namespace) -> int:
    """Merge the valid records of rejected company files and quarantine the rest. Rerun the daily job afterwards."""
    for ds in merge_files_with_quarantine(
        _warehouse(arguments),
        date_range(arguments.start, arguments.end or arguments.start),
    ):
        print(f"{ds}  companies: salvaged")
    return 0


def run_backfill(arguments: argparse.Namespace) -> int:
    """Rebuild the mart for a range of days from archived listings, companies and batches."""
    warehouse = _warehouse(arguments)
    tables = read_tables(
        warehouse.spark, arguments.data, "listings", "companies", "company_batches"
    )
    backfill(warehouse, *tables, arguments.start, arguments.end or arguments.start)
    return 0


def run_upsert_stream(arguments: argparse.Namespace) -> int:
    """Merge company files as they arrive, ahead of the daily job."""
    stream_upsert(_warehouse(arguments), arguments.interval).awaitTermination()
    return 0


def show_calendar(arguments: argparse.Namespace) -> int:
    """Show which days have a complete company file, and which files were late or empty."""
    calendar = build_arrival_calendar(
        refresh_inventory(_warehouse(arguments)).filter("missing_parts = 0")
    )
    calendar.orderBy("ds", ascending=False).show(arguments.rows, truncate=False)
    return 0


def show_lineage(arguments: argparse.Namespace) -> int:
    """Show which company files each day of the mart reflects, and which the next daily run will add."""
    mart_lineage(_warehouse(arguments)).orderBy("ds", ascending=False).show(
        arguments.rows, truncate=False
    )
    return 0


def show_expirable(arguments: argparse.Namespace) -> int:
    """Print the folders and files that the jobs no longer need. Nothing is deleted."""
    for path in find_expired_paths(_warehouse(arguments), arguments.keep):
        print(path)
    return 0


def run_query(arguments: argparse.Namespace) -> int:
    """Run a report or replay on a folder of archived tables."""
    result = getattr(queries, arguments.name)(get_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)
    return 0


def list_queries(arguments: argparse.Namespace) -> int:
    """List the reports and replays."""
    for name in queries.__all__:
        print(f"{name:32}{inspect.getdoc(getattr(queries, name)).splitlines()[0]}")
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citymart", description="Rental listings and customer companies by city."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, with_settings: bool = False, with_dates: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if with_settings:
            subparser.add_argument(
                "--settings",
                required=True,
                help="JSON file with the deployment's locations",
            )
        if with_dates:
            subparser.add_argument(
                "--start",
                required=True,
                type=date.fromisoformat,
                help="first logical date",
            )
            subparser.add_argument(
                "--end",
                type=date.fromisoformat,
                help="last logical date; by default the first",
            )
        return subparser

    daily_parser = add_command("daily", run_daily, with_settings=True, with_dates=True)
    daily_parser.add_argument(
        "--rerun", action="store_true", help="also run days that have been run before"
    )
    daily_parser.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_STEP,
        help="days that share one merge",
    )

    add_command("salvage", run_salvage, with_settings=True, with_dates=True)

    backfill_parser = add_command(
        "backfill", run_backfill, with_settings=True, with_dates=True
    )
    backfill_parser.add_argument(
        "--data", required=True, help="folder of archived tables"
    )

    stream_parser = add_command("upsert-stream", run_upsert_stream, with_settings=True)
    stream_parser.add_argument(
        "--interval",
        help="keep polling this often, as in '5 minutes'; by default take what is there",
    )

    for name, handler in (("calendar", show_calendar), ("lineage", show_lineage)):
        show_parser = add_command(name, handler, with_settings=True)
        show_parser.add_argument(
            "--rows", type=int, default=31, help="how many of the latest days to show"
        )

    expirable_parser = add_command("expirable", show_expirable, with_settings=True)
    expirable_parser.add_argument(
        "--keep", type=int, default=2, help="versions to keep of each table"
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=queries.__all__, metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("--data", required=True, help="folder of archived tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default some rows are shown",
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    add_command("list", list_queries)
    return parser


def main(argv: list[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citymart").setLevel(logging.INFO)
    try:
        return arguments.run(arguments)
    except ConcurrentWriteError as error:
        print(f"{error}; run this command again", file=sys.stderr)
        return EXIT_TEMPFAIL


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    settings = Settings.from_file(arguments.settings)
    return Warehouse(get_session(), settings)


if __name__ == "__main__":
    sys.exit(main())
