"""Landing store: one Parquet table of raw records per feed, with their arrival history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.feeds import (
    POLLS_SCHEMA,
    POLLS_TABLE,
    SCHEDULE_SCHEMA,
    SCHEDULE_TABLE,
    Feed,
)


@dataclass(frozen=True)
class LandingStore:
    """A root directory with one ``<feed name>.parquet`` file or subdirectory per feed."""

    spark: SparkSession
    root: str

    def read(self, feed: Feed) -> DataFrame:
        """Read all landed records of a feed."""
        return self._table(feed.name, feed.schema)

    def polls(self) -> DataFrame:
        """Read the catalog polling log."""
        return self._table(POLLS_TABLE, POLLS_SCHEMA)

    def schedule(self) -> DataFrame:
        """Read all published schedule periods."""
        return self._table(SCHEDULE_TABLE, SCHEDULE_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
