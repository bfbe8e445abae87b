"""Streaming jobs run on a replay of the landing store. Each returns its output table after processing all input."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.functions.dates import epoch, seconds_between
from fareloom.operators.catalog.versions import price_listing
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.plans.models import STORAGE_COLUMNS
from fareloom.queries import inputs
from fareloom.sources.feeds import BOOKING_FEEDS, CATALOGS, FX_QUOTES, RENEWALS, Feed
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.store import LandingStore
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming import payments, staging
from fareloom.streaming.inbox import DocumentInbox
from fareloom.streaming.replay import replay


def _replay_feeds(
    spark: SparkSession, store: str, start: Callable[..., StreamingQuery], *feeds: Feed
) -> None:
    source = LandingStore(spark, store)
    replay(
        [source.read(feed) for feed in feeds],
        seconds_between(epoch(), F.col("landed_at")),
        start,
    )


def stream_events_staging(spark: SparkSession, store: str) -> DataFrame:
    """Stage renewal events as their files arrive."""
    job = staging.EventStaging(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, RENEWALS)
    return job.table.read().drop(*STORAGE_COLUMNS)


def stream_bookings_staging(spark: SparkSession, store: str) -> DataFrame:
    """Ingest all three booking feeds into the unified booking table as their files arrive."""
    job = staging.BookingStaging(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, *BOOKING_FEEDS)
    return job.table.read().drop(*STORAGE_COLUMNS)


def stream_events_dedupe(spark: SparkSession, store: str) -> DataFrame:
    """Deduplicate the event stream so that each event ID is written once."""
    job = staging.EventDeduplication(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, RENEWALS)
    return job.table.read()


def stream_catalog_capture(spark: SparkSession, store: str) -> DataFrame:
    """Archive new catalog versions as poll results arrive."""
    archive = CatalogArchive(spark, new_scratch_path(spark, "landing"))
    job = staging.CatalogCapture(Warehouse.temporary(spark), archive)
    replay([LandingStore(spark, store).polls()], F.col("poll_id"), job.start)
    return archive.versions()


def stream_catalog_staging(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Stage catalog versions, items and prices as archive files arrive, and list each price with its version."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    job = staging.CatalogStaging(Warehouse.temporary(spark))
    inbox = DocumentInbox(zone, CATALOGS, new_scratch_path(spark, "inbox"))
    for in_batch in (inputs.landed_before(cutoff), ~inputs.landed_before(cutoff)):
        zone.land_from(LandingStore(spark, store), [CATALOGS], in_batch)
        inbox.pick_up()
        job.start(inbox.stream()).awaitTermination()
    return price_listing(*(table.read() for table in job.tables.values()))


def stream_mrr_monthly(spark: SparkSession, store: str) -> DataFrame:
    """Incrementally update each tenant's monthly revenue in euros as events and exchange rates arrive."""
    job = payments.MonthlyRevenue(Warehouse.temporary(spark))
    _replay_feeds(
        spark,
        store,
        partial(job.start, clients=inputs.clients(spark, store)),
        RENEWALS,
        FX_QUOTES,
    )
    return job.table.read()


def stream_failure_rates(spark: SparkSession, store: str) -> DataFrame:
    """Calculate each tenant's payment failure rate over a seven-day sliding window."""
    job = payments.FailureRates(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, RENEWALS)
    return job.table.read()


def stream_retry_matches(spark: SparkSession, store: str) -> DataFrame:
    """Emit recovered payments by matching failed attempts to a successful attempt on the same invoice."""
    job = payments.RetryMatches(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, RENEWALS)
    return job.table.read()


def stream_subscription_state(spark: SparkSession, store: str) -> DataFrame:
    """Update each subscription's payment status as events arrive."""
    job = payments.SubscriptionStanding(Warehouse.temporary(spark))
    _replay_feeds(spark, store, job.start, RENEWALS)
    return job.table.read()
