"""Command-line interface with one subcommand per scheduled job.

The exit status is 0 on success, 1 if a job aborted without publishing, and 2 for invalid arguments.
"""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import stillhere
from stillhere.cli.commands import COMMANDS
from stillhere.errors import Refused

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        action = COMMANDS[args.command].prepare(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(stillhere.__name__).setLevel(logging.INFO)
    log.info("running %s with version %s", args.command, stillhere.__version__)
    try:
        action(SparkSession.builder.appName(f"stillhere {args.command}").getOrCreate())
    except Refused as abort_error:
        log.error("refused: %s", abort_error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stillhere", description=stillhere.__doc__)
    parser.add_argument("--version", action="version", version=stillhere.__version__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (prepare, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=prepare.__doc__,
            description=prepare.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser
