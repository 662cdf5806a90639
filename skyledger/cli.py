"""Command-line interface: run ``python -m skyledger <command> ...``, or pass the same arguments via ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import (
    landing,
    loading,
    maintenance,
    publishing,
    reconciling,
    registry,
    reporting,
    retention,
)
from skyledger.plans.registry import registry_coverage
from skyledger.queries.catalog import discover_queries
from skyledger.schemas import STAGED_STATE_SCHEMA
from skyledger.scratch import temporary_tables
from skyledger.session import start_session
from skyledger.sources.database import get_configured_database
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.ingest import ingest_landing

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 40

_ARGUMENTS = {
    "landing": {
        "help": "folder of raw JSON snapshots, or a packed *.parquet table of them"
    },
    "exports": {"help": "folder of CSV exports, or a packed *.parquet table of them"},
    "cleaned": {"help": "output folder of the clean command"},
    "staged": {
        "help": "Parquet table of staged states, such as the pack command writes"
    },
    "extract": {"help": "registry extract file"},
    "warehouse": {"help": "warehouse folder"},
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "data": {"help": "data folder with a warehouse and its waiting deliveries"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "name",
    },
    "--latest": {
        "help": "take only the file with the greatest name",
        "action": "store_true",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--keep": {
        "help": "days of facts to keep (default %(default)s)",
        "type": int,
        "default": retention.RETENTION_DAYS,
    },
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of showing its first rows"
    },
}


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw snapshots by day."""
    landing.archive_landing(spark, args.landing, args.output)


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean raw snapshots into CSV."""
    landing.clean_landing(spark, args.landing, args.output, latest_only=args.latest)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load what the clean command wrote."""
    loading.load_cleaned(args.cleaned, Warehouse(spark, args.warehouse))


def load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder with one CSV export per poll."""
    loading.load_exports(args.exports, Warehouse(spark, args.warehouse), args.latest)


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack CSV exports into one typed table."""
    maintenance.exports_to_table(spark, args.exports, args.output)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge staged states, once per aircraft and snapshot."""
    loading.merge_states(
        _read_staged_states(spark, args.staged), Warehouse(spark, args.warehouse)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed snapshots into the warehouse."""
    ingest_landing(
        args.landing, Warehouse(spark, args.warehouse), args.checkpoint, args.every
    ).awaitTermination()


def rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, load and report in one run."""
    return loading.rebuild(args.landing, Warehouse(spark, args.warehouse), args.output)


def load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the registry by an extract and show how well it covers the observed aircraft."""
    warehouse = Warehouse(spark, args.warehouse).create()
    registry.load_registry_file(args.extract, warehouse)
    return registry_coverage(warehouse.aircraft(), warehouse.registry())


def reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the five standard reports."""
    return reporting.write_reports(Warehouse(spark, args.warehouse), args.output)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's figures and series as JSON."""
    reporting.write_dashboard(Warehouse(spark, args.warehouse), args.output)


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the wide table of observations."""
    reporting.write_enriched(Warehouse(spark, args.warehouse), args.output)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the warehouse and staged states against the integrity rules."""
    return maintenance.check_integrity(
        Warehouse(spark, args.warehouse),
        _read_staged_states(spark, args.staged),
        args.output,
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the facts without those that were loaded twice."""
    return maintenance.compact_facts(Warehouse(spark, args.warehouse), args.output)


def expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move old facts from the warehouse to an archive in the output folder, keeping their daily totals."""
    job = retention.Retention(Warehouse(spark, args.warehouse), args.output)
    job.expire(args.keep)
    return job.report().orderBy("snapshot_date", ascending=False)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the landed snapshots with the warehouse, and count the polls by their status."""
    polls = reconciling.reconcile_snapshots(
        args.landing, Warehouse(spark, args.warehouse), args.output
    )
    return polls.groupBy("status").count()


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the warehouse to the database named by the spark.skyledger.jdbc.* settings."""
    return publishing.publish(
        Warehouse(spark, args.warehouse), get_configured_database(spark)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.save) if args.save else result


_COMMANDS: dict[Command, tuple[str, ...]] = {
    archive: ("landing", "output"),
    clean: ("landing", "output", "--latest"),
    load: ("cleaned", "warehouse"),
    load_exports: ("exports", "warehouse", "--latest"),
    pack: ("exports", "output"),
    merge: ("staged", "warehouse"),
    ingest: ("landing", "warehouse", "checkpoint", "--every"),
    rebuild: ("landing", "warehouse", "output"),
    load_registry: ("extract", "warehouse"),
    reports: ("warehouse", "output"),
    dashboard: ("warehouse", "output"),
    enrich: ("warehouse", "output"),
    check: ("warehouse", "staged", "output"),
    compact: ("warehouse", "output"),
    expire: ("warehouse", "output", "--keep"),
    reconcile: ("landing", "warehouse", "output"),
    publish: ("warehouse",),
    query: ("name", "data", "--save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Fleet utilization analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        with temporary_tables():
            result = args.command(
                SparkSession.getActiveSession() or start_session(), args
            )
            if result is not None:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _read_staged_states(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(STAGED_STATE_SCHEMA)
        .parquet(path)
        .select(STAGED_STATE_SCHEMA.names)
    )
