"""Load, validate, process and report on course registration data.

The exit code is 0 on success, 1 if a data quality check failed, and 2 if the command could not be
run with the given arguments or input.
"""

import inspect
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook import catalog
from rollbook.cli.arguments import ARGUMENTS, validate_arguments
from rollbook.cli.commands import COMMANDS
from rollbook.session import get_session
from rollbook.sources.tables import SchemaError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        validate_arguments(args)
    except ValueError as error:
        parser.error(str(error))
    if args.command == "jobs":
        _describe_jobs(args.job)
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    command, _ = COMMANDS[args.command]
    try:
        return command(SparkSession.getActiveSession() or get_session(), args) or 0
    except SchemaError as error:
        print(f"rollbook: {error}", file=sys.stderr)
        return 2


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="also log each intermediate table"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the jobs that 'run' offers, or explain one."
    )
    jobs_parser.add_argument("job", nargs="?")
    for name, (command, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def _describe_jobs(job_name: str | None) -> None:
    if job_name is None:
        for name, job in catalog.jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    job = catalog.jobs()[job_name]
    print(inspect.getdoc(job))
    for name, setting in catalog.get_job_settings(job).items():
        print(f"  --set {name}={setting.default}")
