"""Build, stream and query the airline warehouse."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.revenue.staging import stage_clients
from fareloom.plans.build import build_warehouse, open_warehouse
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.plans.catalog_tiers import CatalogTiers
from fareloom.plans.intake import RejectedRecordsError
from fareloom.plans.models import SUBJECT_AREAS
from fareloom.plans.tenant_export import export_tenant_data
from fareloom.queries import bookings, catalog, predictions, revenue, streams, warehouse
from fareloom.session import build_session
from fareloom.sources.feeds import (
    ALL_FEEDS,
    BOOKING_FEEDS,
    CATALOGS,
    FX_QUOTES,
    POLLS_SCHEMA,
    RENEWALS,
    TENANTS,
)
from fareloom.sources.landing import LandingZone
from fareloom.sources.registry import register_sources
from fareloom.sources.store import LandingStore
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming import payments, staging

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (warehouse, bookings, revenue, catalog, streams, predictions)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Each streaming job and the feeds that it starts on.
STREAMS = {
    "events": (staging.EventStaging, [RENEWALS]),
    "bookings": (staging.BookingStaging, BOOKING_FEEDS),
    "catalogs": (staging.CatalogStaging, [CATALOGS]),
    "first_arrivals": (staging.EventDeduplication, [RENEWALS]),
    "monthly_revenue": (payments.MonthlyRevenue, [RENEWALS, FX_QUOTES]),
    "failure_rates": (payments.FailureRates, [RENEWALS]),
    "retry_matches": (payments.RetryMatches, [RENEWALS]),
    "standing": (payments.SubscriptionStanding, [RENEWALS]),
}


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all feeds of a landing store out as files."""
    LandingZone(spark, args.landing).land_from(
        LandingStore(spark, args.store), ALL_FEEDS
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the warehouse from landed files."""
    build = build_warehouse(
        spark,
        args.landing,
        args.output,
        subjects=[
            subject for subject in SUBJECT_AREAS if subject.name in args.subjects
        ],
        strict=args.strict,
        file_pattern=args.file_pattern,
        database_prefix=args.database_prefix,
    )
    build.summary().orderBy("layer", "model").show(len(build.models), truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the models of a warehouse. Each stream's table is named live_<job>."""
    if args.landing:
        zone = LandingZone(spark, args.landing)
        register_sources(zone)
        zone.inventory().createOrReplaceTempView("landing_inventory")
    open_warehouse(spark, args.output, args.landing)
    for name, (job_type, _) in STREAMS.items():
        table = job_type(Warehouse(spark, args.output)).table
        if table.exists():
            table.read().createOrReplaceTempView(f"live_{name}")
    _output_result(spark.sql(args.statement), args)


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the new catalog versions in a Parquet log of polls, as one named batch or as its files arrive."""
    archive = CatalogArchive(spark, args.landing)
    if args.batch:
        archive.capture(spark.read.schema(POLLS_SCHEMA).parquet(args.polls), args.batch)
    else:
        job = staging.CatalogCapture(
            Warehouse(spark, f"{args.landing}/_capture"), archive
        )
        job.start(
            spark.readStream.schema(POLLS_SCHEMA).parquet(args.polls), args.every
        ).awaitTermination()
    print(f"the archive holds {archive.versions().count()} versions")


def _cool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move all but each hub's two latest catalog versions to cold storage."""
    tiers = CatalogTiers(spark, args.landing)
    tiers.cool()
    print(
        f"the hot archive is now {tiers.hot_zone().root}",
        *(f"superseded: {path}" for path in tiers.superseded()),
        sep="\n",
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver each tenant its own rows of a warehouse whose revenue and catalog subjects are built."""
    models = open_warehouse(spark, args.output).models
    needed = (
        "stg_subscription_events",
        "stg_clients",
        "stg_fx_rates_monthly",
        "stg_catalog_prices",
    )
    export_tenant_data(args.deliveries, *(models[name] for name in needed)).groupBy(
        "dataset"
    ).sum("row_count").show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the landing folders."""
    zone = LandingZone(spark, args.landing)
    job_type, feeds = STREAMS[args.job]
    sources = [
        zone.stream(feed, maxBytesPerTrigger=str(args.batch_bytes)) for feed in feeds
    ]
    if job_type is payments.MonthlyRevenue:
        sources.append(stage_clients(zone.read(TENANTS)))
    job_type(Warehouse(spark, args.output)).start(
        *sources, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named query on a landing store."""
    _output_result(QUERIES[args.name](spark, args.store), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    command(_land, "store", "landing")

    build = command(_build, "landing", "output")
    subjects = [subject.name for subject in SUBJECT_AREAS]
    build.add_argument("--subjects", nargs="+", choices=subjects, default=subjects)
    build.add_argument(
        "--strict", action="store_true", help="fail on a rejected record"
    )
    build.add_argument(
        "--file-pattern", help="read only files whose names match this glob"
    )
    build.add_argument(
        "--database-prefix",
        help="also publish sources, tables and views as PREFIX_<layer>.<name>",
    )

    capture = command(_capture, "polls", "landing").add_mutually_exclusive_group()
    capture.add_argument(
        "--batch",
        help="a name for this set of polls; without it, only files not seen before are read",
    )
    capture.add_argument(
        "--every", help="keep running at this interval, like '1 minute'"
    )

    command(_cool, "landing")
    command(_export, "output", "deliveries")

    stream = command(_stream, "landing", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, like '1 minute'; else catch up and end",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=64 * 2**30,
        help="the most to read per feed and batch",
    )

    sql = command(_sql, "output")
    query = command(_query, "store")
    sql.add_argument("statement")
    sql.add_argument(
        "--landing",
        metavar="PATH",
        help="also publish the landed feeds and the raw views",
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    for subparser in (sql, query):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            *(f"{name:30}{query.__doc__}" for name, query in QUERIES.items()), sep="\n"
        )
        return 0
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        args.run(spark, args)
    except (RejectedRecordsError, AnalysisException) as error:
        print(f"fareloom: {error}", file=sys.stderr)
        return 1
    return 0
