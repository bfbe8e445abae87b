"""Temporary views for querying landing directories in place with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.text import is_blank
from fareloom.operators.frames import union_all
from fareloom.sources import files
from fareloom.sources.feeds import WAREHOUSE_FEEDS, Feed
from fareloom.sources.landing import LandingZone


def _select_feeds(name: str | None) -> list[Feed]:
    feeds = [feed for feed in WAREHOUSE_FEEDS if name in (None, feed.name)]
    if not feeds:
        raise ValueError(
            f"unknown source {name!r}; choose from {[feed.name for feed in WAREHOUSE_FEEDS]}"
        )
    return feeds


def register_sources(zone: LandingZone, name: str | None = None) -> None:
    """Create or replace a temporary view of non-blank records for the named source, or for all sources.

    A view includes only the files that existed when it was registered or last refreshed.
    """
    for feed in _select_feeds(name):
        files.make_folder(zone.spark, zone.folder(feed))
        zone.read(feed).filter(
            ~is_blank(F.col(feed.text_column))
        ).createOrReplaceTempView(feed.name)


def refresh_sources(spark: SparkSession, name: str | None = None) -> None:
    """Refresh the file listing of the named source, or of all sources, to discover new files."""
    for feed in _select_feeds(name):
        spark.catalog.refreshTable(feed.name)


def source_row_counts(spark: SparkSession) -> DataFrame:
    """Return the row count of each registered source."""
    return union_all(
        spark.table(feed.name).agg(
            F.lit(feed.name).alias("source_name"), F.count("*").alias("row_count")
        )
        for feed in WAREHOUSE_FEEDS
    )
