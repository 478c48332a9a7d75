"""Commands that create, read and maintain the trip table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbside.cli.command import Args, command, show, print_reports
from kerbside.jobs import reporting, upkeep
from kerbside.operators.lookups import find_trips
from kerbside.sources.model_store import load_model
from kerbside.sources.pickup_files import PickupFiles
from kerbside.sources.trip_table import load_trips, open_trip_table


@command("--table", optional=("--dump",))
def create_table(spark: SparkSession, args: Args) -> None:
    """Create the keyed trip table, either empty or backed by an existing Parquet dump."""
    table = open_trip_table(spark, args.table)
    if args.dump:
        table.create_over(args.dump)
    else:
        table.create()


@command("--table", optional=("--rows",))
def report(spark: SparkSession, args: Args) -> None:
    """Show the trip table's schema, a preview of its rows and the standard reports."""
    result = reporting.report_on_table(spark, args.table)
    result.preview.printSchema()
    show("First trips", result.preview, args)
    print_reports(result.counts, args)


@command("--table", optional=("--cid", "--base", "--key-prefix", "--rows"))
def find(spark: SparkSession, args: Args) -> None:
    """Look up stored trips by cluster, base or key prefix."""
    filters = {"cid": args.cid, "base": args.base, "key_prefix": args.key_prefix}
    show(
        "Trips",
        find_trips(load_trips(spark, args.table), limit=args.rows, **filters),
        args,
    )


@command("--table", "--statement", optional=("--rows",))
def sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL query with the trip table registered as the temp view 'trips'."""
    reporting.register_temp_view(load_trips(spark, args.table), "trips")
    show("Result", spark.sql(args.statement), args)


@command("--files", "--model", "--table", "--quarantine")
def backfill(spark: SparkSession, args: Args) -> None:
    """Backfill missing trips into the trip table from pickup files."""
    table = open_trip_table(spark, args.table)
    raw_pickups = PickupFiles(args.files).read(spark)
    inserted = upkeep.backfill(
        table, raw_pickups, load_model(spark, args.model), args.quarantine
    )
    print(f"Trips inserted: {inserted.count()}")


@command("--model", "--table", "--quarantine")
def relabel(spark: SparkSession, args: Args) -> None:
    """Rewrite the trip table's cluster IDs, centroids and row keys using the given model."""
    table = open_trip_table(spark, args.table)
    quarantined = upkeep.relabel(table, load_model(spark, args.model), args.quarantine)
    print(f"Trips set aside: {quarantined.count()}")


@command("--table", "--archive", "--before", optional=("--rows",))
def expire(spark: SparkSession, args: Args) -> None:
    """Move old trips to an archive and compact the trip table."""
    table = open_trip_table(spark, args.table)
    archive = open_trip_table(spark, args.archive)
    upkeep.expire(table, archive, args.before)
    summary = upkeep.summarize_trip_stores(archive=archive, table=table)
    show("Stores", summary.orderBy("store", "cid"), args)


@command("--table")
def compact(spark: SparkSession, args: Args) -> None:
    """Compact the trip table by merging all change batches and rewriting it in key order."""
    open_trip_table(spark, args.table).compact()


@command("--table")
def superseded(spark: SparkSession, args: Args) -> None:
    """List a keyed table's obsolete files and directories without deleting them."""
    for path in open_trip_table(spark, args.table).superseded_paths():
        print(path)


COMMANDS = (
    create_table,
    report,
    find,
    sql,
    backfill,
    relabel,
    expire,
    compact,
    superseded,
)
