"""Command for listing and running the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbside.cli.command import Args, command, show
from kerbside.plans import discover_queries


@command(optional=("--name", "--data", "--output", "--rows"))
def query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query on a data directory, and show the result or write it as Parquet."""
    queries = discover_queries()
    if args.name is None:
        for name, query_fn in queries.items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
    elif args.name not in queries or args.data is None:
        raise SystemExit("give --data, and a --name that 'kerbside query' lists")
    elif args.output:
        queries[args.name](spark, args.data).write.parquet(args.output)
    else:
        show(args.name, queries[args.name](spark, args.data), args)


COMMANDS = (query,)
