"""Command-line interface to list jobs, run a job, or find unused data folders.

The exit code is 0 on success, 1 if the job logged an error (e.g. a screen returned no rows), and 2 if the
arguments or settings are invalid. Arguments and settings are validated before Spark starts.
"""

import argparse
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from barsignals import catalog
from barsignals.session import build_session
from barsignals.settings import Settings
from barsignals.sources.database import Connection
from barsignals.sources.scratch import temporary_results
from barsignals.streaming.runner import Pace

JOBS = catalog.get_all_jobs()


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<24} {catalog.get_job_description(job)}"
                for name, job in JOBS.items()
            )
        )
        return 0
    if args.command == "unused":
        _print_unused_folders(args.output)
        return 0
    try:
        job_kwargs = _build_job_kwargs(args, catalog.parameters(JOBS[args.job]))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    return _run_job(args, job_kwargs)


def _run_job(args: argparse.Namespace, job_kwargs: dict[str, object]) -> int:
    with _capture_job_logs() as log_handler, temporary_results():
        result_df = JOBS[args.job](
            build_session(f"barsignals {args.job}", args.master),
            args.data,
            **job_kwargs,
        )
        if args.export:
            result_df.write.format(args.format).option("header", True).save(args.export)
        elif args.show:
            result_df.show(args.show, truncate=False)
    return 1 if log_handler.failed else 0


def _print_unused_folders(output_dir: str) -> None:
    spark = build_session("barsignals unused", "local[1]")
    for layout in catalog.get_all_layouts():
        for folder in layout.within(spark, output_dir).unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsignals", description="A stock screen on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and what they are for")
    unused = subparsers.add_parser(
        "unused", help="name the folders that may be removed while no job is running"
    )
    unused.add_argument(
        "--output", required=True, metavar="DIR", help="the folder of the jobs' tables"
    )
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=list(JOBS), metavar="JOB")
    run.add_argument(
        "--data", required=True, metavar="DIR", help="the folder of the input tables"
    )
    run.add_argument(
        "--output",
        metavar="DIR",
        help="the folder of the tables that the jobs maintain",
    )
    run.add_argument(
        "--settings", metavar="FILE", help="a TOML file with parameters of the screen"
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="DAY",
        help="screen as of this day",
    )
    run.add_argument(
        "--list-file", metavar="FILE", help="a CSV file to use as the only symbol list"
    )
    run.add_argument(
        "--search",
        action="append",
        metavar="TEXT",
        help="a text to search for; may be repeated",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep a stream running, and trigger it, say, "1 minute"',
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most input files in a micro-batch",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print (default 20)",
    )
    run.add_argument(
        "--export",
        metavar="DIR",
        help="write the whole result to this new folder instead",
    )
    run.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the export",
    )
    run.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    return parser


def _build_job_kwargs(
    args: argparse.Namespace, job_params: Sequence[str]
) -> dict[str, object]:
    """Build the job's keyword arguments. Jobs that accept a connection require one, so missing config fails fast."""
    options = {
        "output_dir": args.output,
        "settings": Settings.from_file(args.settings) if args.settings else None,
        "run_date": args.run_date,
        "list_file": args.list_file,
        "searches": args.search,
        "pace": (
            Pace(args.files_per_batch, args.every)
            if args.files_per_batch or args.every
            else None
        ),
        "connection": (
            Connection.from_environment() if "connection" in job_params else None
        ),
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := [name for name in job_kwargs if name not in job_params]:
        raise ValueError(f"{args.job} takes no {' or '.join(unsupported)}")
    return job_kwargs


class _ErrorTrackingHandler(logging.StreamHandler):
    """Stream handler that tracks whether any error was logged."""

    failed = False

    def emit(self, record: logging.LogRecord) -> None:
        self.failed = self.failed or record.levelno >= logging.ERROR
        super().emit(record)


@contextmanager
def _capture_job_logs() -> Iterator[_ErrorTrackingHandler]:
    logger = logging.getLogger(__package__)
    handler = _ErrorTrackingHandler(sys.stderr)
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield handler
    finally:
        logger.removeHandler(handler)
