"""Validate and stage each feed, and quarantine rejected records."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from fareloom.operators import screening
from fareloom.operators.bookings import staging as bookings
from fareloom.operators.catalog import staging as catalog
from fareloom.operators.frames import union_all
from fareloom.operators.revenue import staging as revenue
from fareloom.session import run_concurrently
from fareloom.sources import feeds
from fareloom.sources.feeds import Feed, FeedSource
from fareloom.sources.warehouse import QUARANTINE, Warehouse

# Maps each feed to its (validation function, staging transform) pair.
_STAGING_STEPS = {
    feeds.AMADEUS: (bookings.screen_amadeus, screening.accepted),
    feeds.SABRE: (bookings.screen_sabre, screening.accepted),
    feeds.VUELING: (bookings.screen_vueling, bookings.vueling_rows),
    feeds.RENEWALS: (revenue.screen_events, screening.accepted),
    feeds.TENANTS: (revenue.screen_clients, screening.accepted),
    feeds.FX_QUOTES: (revenue.screen_fx_rates, revenue.dated_rates),
    feeds.CATALOGS: (catalog.screen_catalogs, catalog.versioned_documents),
}

SOURCE_SYSTEMS = dict(zip(feeds.BOOKING_FEEDS, bookings.SOURCE_SYSTEMS))


class RejectedRecordsError(ValueError):
    """Raised when a record fails validation during a strict build."""


def screen(feed: Feed, records: DataFrame) -> DataFrame:
    """Parse and validate a feed, returning one row per landed record with its typed values and validation result."""
    return _STAGING_STEPS[feed][0](records)


def staged_rows(feed: Feed, screened: DataFrame) -> DataFrame:
    """Transform a feed's validated records into staged rows for the warehouse."""
    return _STAGING_STEPS[feed][1](screened)


def stage_feed(source: FeedSource, feed: Feed) -> DataFrame:
    """Read a feed from ``source``, validate it and return its staged rows."""
    return staged_rows(feed, screen(feed, source.read(feed)))


def booking_records(
    source: FeedSource, booking_feeds: Iterable[Feed] = feeds.BOOKING_FEEDS
) -> DataFrame:
    """Union the staged booking feeds in their common schema, including landing timestamps."""
    return union_all(
        bookings.booking_records(stage_feed(source, feed), SOURCE_SYSTEMS[feed])
        for feed in booking_feeds
    )


def write_quarantine(
    warehouse: Warehouse, screened: Mapping[Feed, DataFrame], strict: bool = False
) -> DataFrame:
    """Overwrite each feed's quarantine table and publish their union as ``feed_quarantine``.

    With ``strict``, raise ``RejectedRecordsError`` after writing the tables if any record was rejected.
    """
    write_tasks = [
        partial(
            warehouse.table(QUARANTINE, feed.name).replace,
            screening.rejected_records(df, feed.name),
        )
        for feed, df in screened.items()
    ]
    quarantine = warehouse.publish_view(
        "feed_quarantine", union_all(run_concurrently(warehouse.spark, write_tasks))
    )
    if strict and (example := quarantine.select("feed", "file_path", "reason").first()):
        raise RejectedRecordsError(
            f"{quarantine.count()} records were rejected, such as one in {example.file_path} ({example.reason})"
        )
    return quarantine
