"""Command-line interface: ``python -m kerbside <command> --help``.

Specify a topic as ``kafka://host:port/name``, or as a directory path for a file-backed topic.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.cli import models, queries, streams, tables
from kerbside.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand's handler as ``action``."""
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (
        *models.COMMANDS,
        *streams.COMMANDS,
        *tables.COMMANDS,
        *queries.COMMANDS,
    ):
        help_text = command.action.__doc__
        command.configure(
            subparsers.add_parser(command.name, help=help_text, description=help_text)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
