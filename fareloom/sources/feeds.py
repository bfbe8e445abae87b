"""Warehouse feed definitions: landing folders, file layouts and declared schemas."""

from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame


class Layout(Enum):
    """The record layout of a feed's files."""

    CSV_LINES = "one header line, then one record per line, optionally quoted whole"
    JSON_LINES = "one JSON object per line"
    DOCUMENTS = "one JSON value per file, on any number of lines"


@dataclass(frozen=True)
class Feed:
    """A source of raw text records. ``origin_column`` names the column that identifies the sender, if known."""

    name: str
    folder: str
    layout: Layout
    origin_column: str | None = None

    @property
    def text_column(self) -> str:
        """The name of the column that holds the unparsed record."""
        return "c1" if self.layout is Layout.CSV_LINES else "payload"

    @property
    def schema(self) -> str:
        """The schema of a landed record, as a DDL string."""
        string_fields = ", ".join(
            f"{name} string" for name in (self.origin_column, self.text_column) if name
        )
        return (
            f"row_id bigint, file_path string, landed_at timestamp_ntz, {string_fields}"
        )


class FeedSource(Protocol):
    """Interface for reading a feed's landed records."""

    def read(self, feed: Feed) -> DataFrame:
        """Return all records of the feed in its declared schema."""


AMADEUS = Feed("amadeus_lines", "csv/amadeus", Layout.CSV_LINES)
SABRE = Feed("sabre_lines", "csv/sabre", Layout.CSV_LINES)
VUELING = Feed("vueling_files", "json/vueling", Layout.DOCUMENTS)
RENEWALS = Feed(
    "renewal_lines", "json/mrr/events", Layout.JSON_LINES, origin_column="sender"
)
TENANTS = Feed("tenant_lines", "json/mrr/clients", Layout.JSON_LINES)
FX_QUOTES = Feed("fx_lines", "json/mrr/fx", Layout.JSON_LINES)
CATALOGS = Feed("catalog_files", "catalog", Layout.DOCUMENTS, origin_column="hub")

BOOKING_FEEDS = (AMADEUS, SABRE, VUELING)
REVENUE_FEEDS = (RENEWALS, TENANTS, FX_QUOTES)
WAREHOUSE_FEEDS = BOOKING_FEEDS + REVENUE_FEEDS
ALL_FEEDS = (*WAREHOUSE_FEEDS, CATALOGS)

# Catalog polls are a fetch log, not landed files.
POLLS_TABLE = "catalog_polls"
POLLS_SCHEMA = "poll_id bigint, hub string, fetched_at timestamp_ntz, payload string"

# The schedule is already typed. Flights depart ``departure_minute`` minutes after midnight UTC on each valid day.
SCHEDULE_TABLE = "flight_schedule"
SCHEDULE_SCHEMA = (
    "row_id bigint, landed_at timestamp_ntz, flight_number string, origin string, destination string, "
    "valid_from date, valid_to date, departure_minute int, duration_minutes int"
)
