"""Build, update, query and publish a lake of invoice data."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tillhouse import schemas
from tillhouse.errors import (
    IncompleteDatasetError,
    SchemaMismatchError,
    StaleDatasetError,
    VerificationError,
)
from tillhouse.functions.json_fields import DOCUMENT_FORMAT
from tillhouse.jobs import lookups, publish, quarantine, refresh, stages
from tillhouse.jobs.history import read_silver_version
from tillhouse.jobs.lake import LAYER_SCHEMAS, Lake
from tillhouse.jobs.mart_collections import MartCollections
from tillhouse.jobs.marts import MARTS
from tillhouse.jobs.monthly import MonthlyLoad
from tillhouse.jobs.publication import Publication
from tillhouse.jobs.residence import CountryHistory
from tillhouse.plans import dashboard, gold, load_history, profiling, search, silver
from tillhouse.queries.catalog import all_queries
from tillhouse.session import build_session
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_export_lines
from tillhouse.sources.documents import DocumentStore, FolderStore
from tillhouse.sources.mongodb import MongoStore
from tillhouse.streaming.base import Stream
from tillhouse.streaming.corrections import CorrectionStream
from tillhouse.streaming.ingest import BronzeStream, SilverStream
from tillhouse.streaming.lateness import LateLinesStream
from tillhouse.streaming.monitor import StreamMonitor
from tillhouse.streaming.summaries import (
    CustomerStream,
    DailyRevenueStream,
    InvoiceStream,
    TrendingStream,
)

logger = logging.getLogger(__name__)

# The connection string contains a password, so it is read from the environment instead of a CLI argument.
MONGO_URI_ENV_VAR = "MONGODB_URI"

STREAMS: dict[str, type[Stream]] = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "invoices": InvoiceStream,
    "customers": CustomerStream,
    "daily-revenue": DailyRevenueStream,
    "trending": TrendingStream,
    "late-lines": LateLinesStream,
    "corrections": CorrectionStream,
}

_HANDLED_ERRORS = (
    FileExistsError,
    IncompleteDatasetError,
    SchemaMismatchError,
    StaleDatasetError,
    VerificationError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if a job rejects its input or fails verification."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.command(args)
    except _HANDLED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Process CSV exports through Bronze, Silver and Gold into the marts, and optionally publish them."""
    lake = _open_lake(args)
    store = _store(lake, args) if args.publish or args.mongo_database else None
    stages.run_stages(
        lake.spark,
        lake.base,
        args.csv,
        args.stage,
        _resolve_max_quantity(lake, args),
        args.date_format,
        store,
    )


def _audit(args: argparse.Namespace) -> None:
    """Profile Bronze, and quarantine rejected rows and malformed CSV lines."""
    lake = _open_lake(args)
    bronze_df = lake.read("bronze")
    for profile in (
        profiling.layer_profile,
        profiling.quality_assessment,
        profiling.quantity_summary,
    ):
        _print_row(profile(bronze_df))
    output_dir = lake.path("quarantine", f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
    quarantine.quarantine_rejected_rows(
        bronze_df, f"{output_dir}/rejected", _resolve_max_quantity(lake, args)
    )
    if args.csv:
        quarantine.quarantine_malformed_lines(
            read_export_lines(lake.spark, args.csv), f"{output_dir}/faulty"
        )


def _deliver(args: argparse.Namespace) -> None:
    """Merge new and late-arriving lines into Silver and the marts, and optionally publish the changes."""
    lake = _open_lake(args)
    refresh.apply_deliveries(lake, _read_feed(lake, args))
    if args.publish or args.mongo_database:
        Publication(lake, _store(lake, args)).run()


def _refresh(args: argparse.Namespace) -> None:
    """Refresh the marts and document store from Silver and any unprocessed deliveries. Intended for scheduled runs."""
    lake = _open_lake(args)
    if args.feed:
        refresh.apply_new_deliveries(lake, _read_feed(lake, args))
    else:
        refresh.refresh_marts(lake)
    Publication(lake, _store(lake, args)).run()


def _countries(args: argparse.Namespace) -> None:
    """Build each customer's country history from Silver, or update it from a feed."""
    lake = _open_lake(args)
    history = CountryHistory(lake.spark, lake.path("customer_countries"))
    if args.feed:
        history.revise(
            silver.valid_rows(_read_feed(lake, args), _resolve_max_quantity(lake, args))
        )
    else:
        history.rebuild(lake.read("silver"))
    _write_or_show(history.read(), args)


def _monthly(args: argparse.Namespace) -> None:
    """Load Bronze data in monthly batches, resuming from the previous run."""
    lake = _open_lake(args)
    store = _store(lake, args) if args.mongo_database else None
    job = MonthlyLoad(
        lake.spark,
        lake.path("monthly"),
        max_quantity=_resolve_max_quantity(lake, args),
        store=store,
    )
    job.run(lake.read("bronze"), args.max_batches)
    _print_row(job.summary())


def _alerts(args: argparse.Namespace) -> None:
    """List the failed, inconsistent and unusually slow batches of past monthly loads."""
    lake = _open_lake(args)
    attempts_df = MonthlyLoad(lake.spark, lake.path("monthly")).attempts()
    _write_or_show(load_history.alerts(attempts_df, retried_by_later_runs=True), args)


def _report(args: argparse.Namespace) -> None:
    """Write the business reports as CSV and the dashboard snapshot as JSON."""
    lake = _open_lake(args)
    gold_df, *mart_dfs = map(
        lake.current, ("gold", "fact_invoices", "dim_customers", "dim_products")
    )
    publish.write_business_reports(gold_df, lake.path("reports")).show(truncate=False)
    publish.write_mart_reports(*mart_dfs, lake.path("reports"))
    publish.write_dashboard_snapshot(*mart_dfs, lake.path("reports", "dashboard"))


def _publish(args: argparse.Namespace) -> None:
    """Publish the marts to MongoDB with indexes, or as JSON folders with sorted Parquet copies."""
    lake = _open_lake(args)
    Publication(lake, _store(lake, args)).run(args.full)


def _dashboard(args: argparse.Namespace) -> None:
    """Build the dashboard snapshot from the published documents and print it as JSON."""
    _print_row(
        dashboard.build_snapshot(
            *map(MartCollections(_store(_open_lake(args), args)).summaries, MARTS)
        )
    )


def _lookup(args: argparse.Namespace) -> None:
    """Run a point or range lookup by customer, date or revenue against the sorted Parquet copies."""
    lake = _open_lake(args)
    path = lookups.PATHS[args.path]
    data_type = MARTS[path.mart].schema[path.column].dataType
    value = lit(args.value).cast(data_type)
    upper_bound = lit(args.below).cast(data_type)
    if args.below:
        _write_or_show(
            lookups.records_between(lake, path.name, value, upper_bound), args
        )
    else:
        _write_or_show(
            lookups.records_with(
                lake, path.name, lake.spark.range(1).select(value.alias(path.column))
            ),
            args,
        )


def _find(args: argparse.Namespace) -> None:
    """Print one customer or invoice as JSON, or null if there is no match."""
    lake = _open_lake(args)
    mart_name, find_by_id, key = {
        "customer": (
            "dim_customers",
            search.find_customer,
            search.parse_numeric_id(lit(args.text)),
        ),
        "invoice": ("fact_invoices", search.find_invoice, lit(args.text)),
    }[args.kind]
    (key_column,) = MARTS[mart_name].keys
    published_marts = (
        MartCollections(_store(lake, args))
        if args.published or args.mongo_database
        else None
    )
    if args.contains:
        mart_df = (
            published_marts.read(mart_name)
            if published_marts
            else lake.current(mart_name)
        )
        _print_row(search.find_containing(mart_df, key_column, args.text))
    elif published_marts:
        _print_row(
            published_marts.fetch(
                mart_name, lake.spark.range(1).select(key.alias(key_column))
            )
        )
    else:
        _print_row(find_by_id(lake.current(mart_name), args.text))


def _stream(args: argparse.Namespace) -> None:
    """Run a stream over a landing folder, logging its batches and failures."""
    lake = _open_lake(args)
    stream_dir = lake.path("streams", args.name)
    options = {"layer": lake.path(args.name)} if args.name in LAYER_SCHEMAS else {}
    if args.name != "bronze":
        options["max_quantity"] = _resolve_max_quantity(lake, args)
    if args.name == "silver":
        files.require_complete(lake.spark, options["layer"])
    if args.name == "daily-revenue":
        options["regions"] = lake.spark.read.parquet(args.regions)
    stream = STREAMS[args.name](lake.spark, args.landing, stream_dir, **options)
    StreamMonitor(lake.spark, f"{stream_dir}/events").watch(stream.start(args.interval))


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL with Gold registered as the `transactions` view and each mart under its own name."""
    lake = _open_lake(args)
    gold_df = (
        gold.with_legacy_names(lake.current("gold"))
        if args.legacy_names
        else lake.current("gold")
    )
    gold_df.createOrReplaceTempView(publish.GOLD_VIEW)
    for mart in map(lake.mart, MARTS):
        if mart.exists():
            lake.current(mart.name).createOrReplaceTempView(mart.name)
    _write_or_show(lake.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _write_or_show(
        all_queries()[args.name](build_session(args.master), args.data), args
    )


def _queries(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(args.master), args.base)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _store(lake: Lake, args: argparse.Namespace) -> DocumentStore:
    if args.mongo_database:
        return MongoStore(os.environ[MONGO_URI_ENV_VAR], args.mongo_database)
    return FolderStore(lake.spark, lake.path("documents"), compression="gzip")


def _read_feed(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return schemas.conform_to_schema(lake.spark.read.parquet(args.feed), schemas.FEED)


def _resolve_max_quantity(lake: Lake, args: argparse.Namespace) -> int:
    """Return `--max-quantity` if set, falling back to the limit Silver was built with, then the default."""
    if getattr(args, "max_quantity", None) is not None:
        return args.max_quantity
    version = read_silver_version(lake.spark, lake.path("silver"))
    return version.max_quantity if version else silver.MAX_QUANTITY


def _print_row(df: DataFrame) -> None:
    row = df.select(to_json(struct("*"), DOCUMENT_FORMAT)).first()
    print(row[0] if row else "null")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _run and args.stage in ("bronze", "all") and not args.csv:
        parser.error("the bronze stage needs --csv")
    if args.command is _stream and args.name == "daily-revenue" and not args.regions:
        parser.error("the daily-revenue stream needs --regions")
    if getattr(args, "mongo_database", None) and not os.environ.get(MONGO_URI_ENV_VAR):
        parser.error(
            f"--mongo-database needs the connection string in {MONGO_URI_ENV_VAR}"
        )
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    lake_args = argparse.ArgumentParser(add_help=False)
    output_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument("--base", required=True, help="folder that holds the lake")
    output_args.add_argument(
        "--out", help="new folder to write the whole result to, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to print without --out"
    )

    def add_command(
        name: str,
        command: Callable[[argparse.Namespace], None],
        parents: Sequence[argparse.ArgumentParser] = (lake_args,),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        subparser.set_defaults(command=command)
        return subparser

    cleaning_args = argparse.ArgumentParser(add_help=False)
    cleaning_args.add_argument("--csv", help="a CSV export, or a folder of them")
    cleaning_args.add_argument(
        "--max-quantity",
        type=int,
        help="more units are an outlier; the lake remembers this",
    )
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--mongo-database",
        help="the MongoDB database to use instead of the lake's JSON folders",
    )

    add_command("audit", _audit, [lake_args, cleaning_args])
    run = add_command("run", _run, [lake_args, cleaning_args, store_args])
    run.add_argument(
        "--publish", action="store_true", help="end by publishing the marts"
    )
    run.add_argument("--stage", choices=[*stages.STAGES, "all"], default="all")
    run.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further Spark datetime pattern to accept",
    )

    deliver = add_command("deliver", _deliver, [lake_args, store_args])
    deliver.add_argument(
        "--feed", required=True, help="Parquet file or folder of deliveries"
    )
    deliver.add_argument(
        "--publish",
        action="store_true",
        help="end by sending the changed records to the store",
    )
    add_command("refresh", _refresh, [lake_args, store_args]).add_argument(
        "--feed", help="growing Parquet folder of deliveries"
    )
    add_command("countries", _countries, [lake_args, output_args]).add_argument(
        "--feed", help="deliveries to revise it by"
    )

    monthly = add_command("monthly", _monthly)
    monthly.add_argument("--max-batches", type=int, help="stop after this many months")
    monthly.add_argument(
        "--mongo-database", help="also load the summaries into this MongoDB database"
    )

    add_command("alerts", _alerts, [lake_args, output_args])
    add_command("report", _report)
    add_command("publish", _publish, [lake_args, store_args]).add_argument(
        "--full", action="store_true", help="send all records"
    )
    add_command("dashboard", _dashboard, [lake_args, store_args])

    lookup = add_command("lookup", _lookup, [lake_args, output_args])
    lookup.add_argument("path", choices=lookups.PATHS)
    lookup.add_argument("value", help="the value to find, or the lowest of a range")
    lookup.add_argument("--below", help="where the range ends")

    find = add_command("find", _find, [lake_args, store_args])
    find.add_argument(
        "--published", action="store_true", help="ask the store instead of the mart"
    )
    find.add_argument("kind", choices=["customer", "invoice"])
    find.add_argument("text", help="the id")
    find.add_argument(
        "--contains",
        action="store_true",
        help="take the first id that contains the text",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--interval", help="for example '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--regions", help="Parquet list of countries and their sales regions"
    )

    sql = add_command("sql", _sql, [lake_args, output_args])
    sql.add_argument("statement")
    sql.add_argument(
        "--legacy-names",
        action="store_true",
        help="spell Gold's columns StockCode, IsReturn and so on",
    )

    query = add_command("query", _query, [output_args])
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    add_command("queries", _queries, [])
    return parser
