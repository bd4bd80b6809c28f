"""Load food inspections into a star schema, refresh its risk marts, and generate reports."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.grammars import DELIMITED, TAGGED
from platewatch.jobs import (
    direct_route,
    downloads,
    extraction,
    loading,
    maintenance,
    marts,
    staged_route,
)
from platewatch.operators import management, pages
from platewatch.plans.catalog import discover_queries
from platewatch.schemas import (
    FEED_PAGES,
    INSPECTION_FEED,
    STAGING_TABLES,
    STAR_TABLES,
    VOIDED_INSPECTIONS,
    WAREHOUSE_TABLES,
)
from platewatch.session import build_session
from platewatch.sources.download import Paging, http_transport
from platewatch.sources.inbox import Inbox
from platewatch.sources.jdbc import Database
from platewatch.sources.landing import read_exported_arrays
from platewatch.sources.layout import FLAT_LAYOUT, PARTITIONED, Layout
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.establishments import ChronicAlertsJob, EstablishmentRiskJob
from platewatch.streaming.hotspots import ZipHotspotsJob
from platewatch.streaming.monthly import MonthlyFailuresJob
from platewatch.streaming.pages import PageIngestJob
from platewatch.streaming.star import InboxLoadJob, StarLoadJob

SHOWN_ROWS = 60
GRAMMARS = {"tagged": TAGGED, "delimited": DELIMITED}
LAYOUTS = {"partitioned": PARTITIONED, "flat": FLAT_LAYOUT}
TABLE_SETS = {"all": WAREHOUSE_TABLES, "staging": STAGING_TABLES, "star": STAR_TABLES}
# Streaming job factories by name. Each takes the source and output warehouses.
STREAMS = {
    "pages": lambda source, output: PageIngestJob(output),
    "star": lambda source, output: StarLoadJob(output),
    "downloads": lambda source, output: InboxLoadJob(
        Inbox(source.spark, source.location), output
    ),
    "months": lambda source, output: MonthlyFailuresJob(output),
    "profiles": lambda source, output: EstablishmentRiskJob(source.star(), output),
    "alerts": lambda source, output: ChronicAlertsJob(source.star(), output),
    "hotspots": lambda source, output: ZipHotspotsJob(source.star(), output),
}
ARGUMENTS = {
    "pages": {"help": "the feed's URL, or a folder with feed_pages.parquet"},
    "feed": {
        "help": "the feed's URL, exported *.json files, or a folder with inspection_feed.parquet"
    },
    "source": {"help": "the folder of tables to read"},
    "inbox": {"help": "the landing folder"},
    "download": {"type": int, "help": "the download's batch_no"},
    "records": {"type": int, "help": "how many records the whole download has"},
    "staging": {"help": "the folder of the staging tables"},
    "warehouse": {"help": "the folder of the star tables"},
    "target": {"help": "the folder to write to"},
    "statement": {"help": "a Spark SQL query"},
    "url": {"help": "a JDBC URL"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day up to which waits are counted (default: today)",
    },
    "--limit": {
        "type": int,
        "help": "download only this many of the newest records (default: all)",
    },
    "--grammar": {
        "choices": GRAMMARS,
        "default": "tagged",
        "help": "how to read violations (default: %(default)s)",
    },
    "--tables": {
        "choices": TABLE_SETS,
        "default": "all",
        "help": "which tables to copy (default: %(default)s)",
    },
    "--every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
    "--max-files": {
        "type": int,
        "help": "take at most this many files per micro-batch (not for star)",
    },
    "--file-rows": {
        "type": int,
        "default": maintenance.ROWS_PER_FILE,
        "help": "rows per file (default: %(default)s)",
    },
    "--database": {
        "help": "also declare the tables, mart and views in this database of the catalog"
    },
    "--layout": {
        "choices": LAYOUTS,
        "help": "whether inspections and citations get a folder per block of ids",
    },
    "--buckets": {
        "type": int,
        "help": "also hash inspections and citations into this many buckets by their id",
    },
    "--whole": {
        "action": "store_true",
        "help": "the source has all records of its downloads, so finish them too",
    },
    "--from-start": {
        "action": "store_true",
        "help": "read all of staging again, not only what it has gained",
    },
    "--requests": {
        "help": "the folder with voided_inspections.parquet (default: the warehouse)"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing staging and star schema tables, partitioned by default."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create(WAREHOUSE_TABLES, _layout(args) or PARTITIONED)
    if args.database:
        marts.publish_catalog(warehouse, args.database)


def direct(spark: SparkSession, args: Namespace) -> None:
    """Run the direct route: build the raw copy, star schema, risk mart and reports from feed pages."""
    warehouse = Warehouse(spark, args.warehouse)
    responses_df = _read_responses(args.pages, warehouse, args.limit)
    result = direct_route.run_direct_route(
        responses_df, warehouse, args.as_of, grammar=GRAMMARS[args.grammar]
    )
    print(
        f"Extracted {result.extracted} records; {result.rejected} were rejected and {result.superseded} superseded."
    )
    _show_reports(result.reports)


def load(spark: SparkSession, args: Namespace) -> None:
    """Insert a feed's new rows into the star schema as a single batch."""
    warehouse = Warehouse(spark, args.warehouse)
    loading.load_feed(
        _read_feed(args.feed, warehouse, args.limit),
        warehouse,
        grammar=GRAMMARS[args.grammar],
    )


def load_downloads(spark: SparkSession, args: Namespace) -> None:
    """Load a complete feed one download at a time, resuming where the previous run stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    downloads.load_downloads(
        Warehouse(spark, args.source).read(INSPECTION_FEED), warehouse
    )
    _show_reports(
        {
            "load history": downloads.get_load_history(warehouse).orderBy(
                "batch_no", "table_name", ascending=False
            )
        }
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Write the source's feed records to a landing directory as parts of their downloads."""
    inbox = Inbox(spark, args.inbox)
    feed_df = Warehouse(spark, args.source).read(INSPECTION_FEED)
    (inbox.deliver if args.whole else inbox.land)(feed_df)


def finish(spark: SparkSession, args: Namespace) -> None:
    """Mark a download as complete, provided that all its records have landed."""
    Inbox(spark, args.inbox).finish({args.download: args.records})


def load_finished(spark: SparkSession, args: Namespace) -> None:
    """Load completed downloads that are not yet in the star schema, and show the status of every download."""
    inbox = Inbox(spark, args.inbox)
    warehouse = Warehouse(spark, args.warehouse)
    downloads.load_finished(inbox, warehouse)
    _show_reports(
        {
            "downloads": downloads.get_download_states(inbox, warehouse).orderBy(
                "batch_no", ascending=False
            )
        }
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Run step 1 of the staged route: append a feed's new inspections to the staging tables."""
    staging = Warehouse(spark, args.staging)
    staged_route.stage_feed(_read_feed(args.feed, staging, args.limit), staging)


def build_star(spark: SparkSession, args: Namespace) -> None:
    """Run step 2 of the staged route: insert new staging rows into the star schema."""
    staging = Warehouse(spark, args.staging)
    warehouse = Warehouse(spark, args.warehouse)
    staged_route.build_star(staging, warehouse, from_start=args.from_start)


def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the risk mart and show its summary reports."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_reports(marts.refresh_marts(warehouse, args.as_of).reports)
    if args.database:
        marts.publish_catalog(warehouse, args.database, args.as_of)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the five-part management report."""
    _show_reports(
        management.build_management_report(Warehouse(spark, args.warehouse).star())
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query against the warehouse tables, the materialized mart and the seven reporting views."""
    marts.publish_warehouse(Warehouse(spark, args.warehouse), args.as_of)
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries."""
    query_fn = discover_queries()[args.name]
    as_of_kwargs = (
        {"as_of": args.as_of}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    _write_or_show(query_fn(spark, args.source, **as_of_kwargs), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    source = Warehouse(spark, args.source)
    job = STREAMS[args.job](source, Warehouse(spark, args.target))
    job.follow(source, args.every, args.max_files).awaitTermination()


def export_database(spark: SparkSession, args: Namespace) -> None:
    """Export warehouse tables to a relational database, appending only the missing rows."""
    warehouse = Warehouse(spark, args.warehouse)
    Database(spark, args.url).export(
        warehouse, filter(warehouse.has, TABLE_SETS[args.tables])
    )


def export_mart(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the risk mart in a relational database, for use by dashboards."""
    marts.export_mart(Warehouse(spark, args.warehouse), Database(spark, args.url))


def import_database(spark: SparkSession, args: Namespace) -> None:
    """Import staging or star schema tables from a relational database, appending only the missing rows."""
    Database(spark, args.url).copy_into(
        Warehouse(spark, args.warehouse), TABLE_SETS[args.tables]
    )


def upsert_establishments(spark: SparkSession, args: Namespace) -> None:
    """Upsert a feed into the establishment dimension and write the result to the target."""
    target = Warehouse(spark, args.target)
    maintenance.upsert_establishments(
        _read_feed(args.feed, target, args.limit),
        Warehouse(spark, args.warehouse),
        target,
    )


def apply_corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply a feed's corrections to existing inspections and replace their citations."""
    warehouse = Warehouse(spark, args.warehouse)
    corrected_df = maintenance.apply_corrections(
        _read_feed(args.feed, warehouse, args.limit), warehouse
    )
    print(f"Corrected {corrected_df.count()} inspections.")


def delete_voided(spark: SparkSession, args: Namespace) -> None:
    """Delete voided inspections and their citations, rewriting only the affected files."""
    requests_df = Warehouse(spark, args.requests or args.warehouse).read(
        VOIDED_INSPECTIONS
    )
    result = maintenance.delete_inspections(
        requests_df, Warehouse(spark, args.warehouse)
    )
    print(f"Deleted {result.inspections} inspections from {result.files} files.")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the two history columns of the inspection fact table and write the result to the target."""
    maintenance.backfill_history(
        Warehouse(spark, args.warehouse), Warehouse(spark, args.target)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables into large files sorted by key, optionally changing the layout, and retire old mart versions."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact(
        warehouse,
        filter(warehouse.has, TABLE_SETS[args.tables]),
        args.file_rows,
        _layout(args),
    )
    marts.stored_mart(warehouse).retire()


COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    init: ("warehouse", "--database", "--layout", "--buckets"),
    direct: ("pages", "warehouse", "--as-of", "--limit", "--grammar"),
    load: ("feed", "warehouse", "--limit", "--grammar"),
    load_downloads: ("source", "warehouse"),
    land: ("source", "inbox", "--whole"),
    finish: ("inbox", "download", "records"),
    load_finished: ("inbox", "warehouse"),
    stage: ("feed", "staging", "--limit"),
    build_star: ("staging", "warehouse", "--from-start"),
    refresh_marts: ("warehouse", "--as-of", "--database"),
    report: ("warehouse",),
    sql: ("warehouse", "statement", "--as-of", "--output"),
    query: ("name", "source", "--as-of", "--output"),
    stream: ("job", "source", "target", "--every", "--max-files"),
    export_database: ("warehouse", "url", "--tables"),
    export_mart: ("warehouse", "url"),
    import_database: ("url", "warehouse", "--tables"),
    upsert_establishments: ("feed", "warehouse", "target", "--limit"),
    apply_corrections: ("feed", "warehouse", "--limit"),
    delete_voided: ("warehouse", "--requests"),
    backfill: ("warehouse", "target"),
    compact: ("warehouse", "--tables", "--file-rows", "--layout", "--buckets"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process's command-line arguments) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="platewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    args.run(build_session(), args)


def _layout(args: Namespace) -> Layout | None:
    if not args.layout and not args.buckets:
        return None
    return replace(LAYOUTS.get(args.layout, PARTITIONED), buckets=args.buckets)


def _is_url(source: str) -> bool:
    return source.startswith(("http://", "https://"))


def _read_responses(source: str, warehouse: Warehouse, limit: int | None) -> DataFrame:
    if _is_url(source):
        return extraction.download_feed(
            http_transport(source), warehouse, Paging(record_limit=limit)
        )
    return Warehouse(warehouse.spark, source).read(FEED_PAGES)


def _read_feed(source: str, warehouse: Warehouse, limit: int | None) -> DataFrame:
    if _is_url(source):
        records_df, _ = extraction.extract_feed(
            _read_responses(source, warehouse, limit), warehouse
        )
        return pages.to_feed(records_df)
    if source.endswith(".json"):
        return read_exported_arrays(warehouse.spark, source)
    return Warehouse(warehouse.spark, source).read(INSPECTION_FEED)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(SHOWN_ROWS, truncate=False)


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for title, df in reports.items():
        print(title.replace("_", " ").capitalize())
        df.show(SHOWN_ROWS, truncate=management.LABEL_WIDTH)
