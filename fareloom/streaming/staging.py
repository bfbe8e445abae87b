"""Streaming staging jobs that share their parsing and quarantine logic with the full batch builds."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareloom.operators.catalog.polls import LOG_ORDER
from fareloom.operators.catalog.staging import (
    catalog_items,
    catalog_prices,
    catalog_versions,
)
from fareloom.operators.grouping import first_per_key
from fareloom.operators.revenue.staging import (
    EVENT_COLUMNS,
    screen_events,
    stage_events,
)
from fareloom.operators.screening import accepted, rejected_records
from fareloom.plans import intake, models
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.session import run_concurrently
from fareloom.sources.feeds import BOOKING_FEEDS, CATALOGS, RENEWALS
from fareloom.sources.landing import disambiguate_stored_row_ids
from fareloom.sources.tables import StoredTable
from fareloom.sources.warehouse import LIVE, Warehouse
from fareloom.streaming.channels import multiplex_streams, demultiplex_stream
from fareloom.streaming.novelty import deduplicate_keys
from fareloom.streaming.sinks import start_stream


def _append_to_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[StoredTable, DataFrame], batch_name: str
) -> None:
    run_concurrently(
        warehouse.spark,
        [partial(table.add, df, batch_name) for table, df in dfs_by_table.items()],
    )


class EventStaging:
    """Appends renewal events to ``stg_subscription_events`` and quarantines invalid lines."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = warehouse.table(LIVE, "stg_subscription_events")
        self.quarantine = warehouse.table(LIVE, f"quarantine_{RENEWALS.name}")

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the staging query on a stream of raw renewal lines."""
        return start_stream(
            screen_events(lines), self._warehouse, "event_staging", self._write, every
        )

    def _write(self, validated: DataFrame, batch_name: str) -> None:
        validated = disambiguate_stored_row_ids(validated)
        events = models.event_table(accepted(validated))
        rejected = rejected_records(validated, RENEWALS.name)
        _append_to_tables(
            self._warehouse, {self.table: events, self.quarantine: rejected}, batch_name
        )


class BookingStaging:
    """Appends all three booking feeds to ``stg_bookings`` and quarantines invalid records."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = warehouse.table(LIVE, "stg_bookings")
        self.quarantines = {
            feed: warehouse.table(LIVE, f"quarantine_{feed.name}")
            for feed in BOOKING_FEEDS
        }

    def start(
        self,
        amadeus: DataFrame,
        sabre: DataFrame,
        vueling: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the staging query on the three raw booking streams. An idle feed does not block the others."""
        streams = zip(BOOKING_FEEDS, (amadeus, sabre, vueling))
        validated = multiplex_streams(
            {feed.name: intake.screen(feed, records) for feed, records in streams}
        )
        return start_stream(
            validated, self._warehouse, "booking_staging", self._write, every
        )

    def _write(self, batch_df: DataFrame, batch_name: str) -> None:
        validated = {
            feed: disambiguate_stored_row_ids(demultiplex_stream(batch_df, feed.name))
            for feed in BOOKING_FEEDS
        }
        bookings = models.booking_table(
            {feed: intake.staged_rows(feed, validated[feed]) for feed in BOOKING_FEEDS}
        )
        rejected = {
            self.quarantines[feed]: rejected_records(validated[feed], feed.name)
            for feed in BOOKING_FEEDS
        }
        _append_to_tables(
            self._warehouse, {self.table: bookings, **rejected}, batch_name
        )


class EventDeduplication:
    """Deduplicates events by event ID, appending the first arrival to ``stg_events_first_arrival``.

    The state store holds only IDs, and each is emitted when first seen, so a micro-batch never
    reads the target table. The earliest record for each new ID is selected within the micro-batch.
    IDs are retained indefinitely unless ``forget_after`` sets a state TTL.
    """

    def __init__(self, warehouse: Warehouse, forget_after: str | None = None):
        self._warehouse = warehouse
        self._forget_after = forget_after
        self.table = warehouse.table(LIVE, "stg_events_first_arrival")

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the deduplication query on a stream of raw renewal lines."""
        events = stage_events(lines)
        multiplexed = multiplex_streams(
            {
                "events": events,
                "new_ids": deduplicate_keys(events, ["event_id"], self._forget_after),
            }
        )
        return start_stream(
            multiplexed, self._warehouse, "event_dedupe", self._write, every, "update"
        )

    def _write(self, batch_df: DataFrame, batch_name: str) -> None:
        events = disambiguate_stored_row_ids(
            demultiplex_stream(batch_df, "events").select(*EVENT_COLUMNS, "landed_at")
        )
        first_arrivals = first_per_key(
            events.dropna(subset="event_id"),
            ["event_id"],
            F.struct("landed_at", "row_id"),
        )
        new_events = first_arrivals.join(
            demultiplex_stream(batch_df, "new_ids"), "event_id", "left_semi"
        )
        null_id_events = events.filter(F.col("event_id").isNull())
        self.table.add(
            null_id_events.unionByName(new_events).drop("landed_at"), batch_name
        )


class CatalogCapture:
    """Archives each catalog version from the first poll that contains it."""

    def __init__(self, warehouse: Warehouse, archive: CatalogArchive):
        self._warehouse = warehouse
        self._archive = archive

    def start(self, polls: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the capture query on a stream of polls, which are assumed to arrive in ID order."""
        capture = partial(self._archive.capture, order=LOG_ORDER)
        return start_stream(polls, self._warehouse, "catalog_capture", capture, every)


class CatalogStaging:
    """Appends incoming archive files to the version, item and price tables, and quarantines invalid files.

    The session views ``catalog_current`` and ``catalog_diff`` are refreshed after every micro-batch.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.tables = {
            name: warehouse.table(LIVE, name) for name in models.CATALOG.table_layers
        }
        self.table = self.tables["stg_catalog_versions"]
        self.quarantine = warehouse.table(LIVE, f"quarantine_{CATALOGS.name}")

    def start(
        self, archive_files: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start staging a stream of archive files. Tables and views are created up front, even if no file arrives."""
        if not self.table.exists():
            empty_df = archive_files.sparkSession.createDataFrame(
                [], archive_files.schema
            ).limit(0)
            self._write(intake.screen(CATALOGS, empty_df), "created")
        self._publish()
        validated = intake.screen(CATALOGS, archive_files)
        return start_stream(
            validated, self._warehouse, "catalog_staging", self._write, every
        )

    def _write(self, validated: DataFrame, batch_name: str) -> None:
        """Write a micro-batch, appending versions last so readers never see one without its items and prices."""
        documents = intake.staged_rows(CATALOGS, validated)
        dfs_by_table = {
            self.tables["stg_catalog_items"]: catalog_items(documents),
            self.tables["stg_catalog_prices"]: catalog_prices(catalog_items(documents)),
            self.quarantine: rejected_records(validated, CATALOGS.name),
        }
        _append_to_tables(
            self._warehouse,
            {table: df.hint("rebalance") for table, df in dfs_by_table.items()},
            batch_name,
        )
        self.table.add(catalog_versions(documents).hint("rebalance"), batch_name)
        self._publish()

    def _publish(self) -> None:
        for name, df in models.CATALOG.views(
            {name: table.read() for name, table in self.tables.items()}
        ).items():
            self._warehouse.publish_view(name, df)
