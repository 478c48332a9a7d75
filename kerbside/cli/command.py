"""Shared option definitions and output helpers for CLI commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.jobs.training import DEFAULT_FIT_SETTINGS
from kerbside.operators.reports import sort_by_pickups_desc
from kerbside.workspace import cached

Args = argparse.Namespace
Action = Callable[[SparkSession, Args], None]

# Options are defined once so that they behave the same in every command.
OPTIONS: dict[str, dict] = {
    "--files": {"help": "headed CSV pickup files: a file, a folder or a pattern"},
    "--model": {"help": "folder of the saved cluster model"},
    "--topic": {"help": "the pickup topic"},
    "--to-topic": {"help": "the topic to write to"},
    "--table": {"help": "folder of the keyed trip table"},
    "--output": {"help": "folder to write to"},
    "--quarantine": {"help": "folder for the input that is turned away"},
    "--archive": {"help": "folder of the table that takes expired trips"},
    "--dump": {"help": "Parquet trips to start the table with; they are read in place"},
    "--data": {"help": "folder of the Parquet tables"},
    "--checkpoint": {"help": "folder in which the stream records its progress"},
    "--interval": {
        "help": "keep running, a batch every so often ('5 seconds'); else catch up"
    },
    "--max-records": {"type": int, "help": "cap on the records of a batch"},
    "--rate": {"type": float, "help": "messages per second; unlimited if left out"},
    "--decay": {
        "type": float,
        "default": 0.9,
        "help": "share of its past that a centre keeps",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "pickup time before which trips expire",
    },
    "--held-out-from": {
        "type": datetime.fromisoformat,
        "help": "start of the period to judge on",
    },
    "--next-model": {"help": "folder of the saved model to switch to"},
    "--switch-at": {
        "type": datetime.fromisoformat,
        "help": "send time from which it applies",
    },
    "--k": {
        "type": int,
        "default": DEFAULT_FIT_SETTINGS.k,
        "help": "number of clusters",
    },
    "--iterations": {
        "type": int,
        "default": DEFAULT_FIT_SETTINGS.max_iterations,
        "help": "at most so many",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_FIT_SETTINGS.seed,
        "help": "seed of the split and the start",
    },
    "--cid": {"type": int, "help": "only this cluster"},
    "--base": {"help": "only this base"},
    "--key-prefix": {"help": "only keys that begin like this"},
    "--statement": {"help": "a Spark SQL query"},
    "--name": {"help": "name of a ready-made query; left out, they are listed"},
    "--rows": {"type": int, "default": 20, "help": "rows to show of each result"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small exports only",
    },
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand, defined by its handler and the options it accepts."""

    action: Action
    required: Sequence[str]
    optional: Sequence[str]

    @property
    def name(self) -> str:
        """The handler's function name in kebab case."""
        return self.action.__name__.replace("_", "-")

    def configure(self, parser: argparse.ArgumentParser) -> None:
        """Register this command's handler and options on ``parser``."""
        parser.set_defaults(action=self.action)
        for option in (*self.required, *self.optional):
            parser.add_argument(
                option, required=option in self.required, **OPTIONS[option]
            )


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Action], Command]:
    """Return a decorator that wraps a handler in a command with the given :data:`OPTIONS`."""
    return lambda action: Command(action, required, optional)


def show(title: str, df: DataFrame, args: Args) -> None:
    """Print a title and the first ``args.rows`` rows of ``df``."""
    print(title)
    df.show(args.rows, truncate=40)


def print_reports(reports_df: DataFrame, args: Args) -> None:
    """Print each report, sorting ``first_times`` by time and the rest by descending pickup count."""
    with cached(reports_df):
        for (name,) in sorted(reports_df.select("report").distinct().collect()):
            counts = reports_df.filter(col("report") == name).drop("report")
            counts = (
                counts.orderBy("dt", "cid")
                if name == "first_times"
                else sort_by_pickups_desc(counts)
            )
            show(f"Report: {name}", counts, args)
