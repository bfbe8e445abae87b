"""Catalog archive that stores one file per distinct version of each hub's catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.text import percent_encode
from fareloom.operators.catalog.polls import (
    CAPTURE_COLUMNS,
    CONTENT_KEY,
    FETCH_ORDER,
    detect_new_versions,
    distinct_snapshots,
    fingerprint,
    with_payload,
)
from fareloom.operators.catalog.staging import parse_detection_time
from fareloom.operators.screening import accepted
from fareloom.session import run_concurrently
from fareloom.sources import files
from fareloom.sources.feeds import CATALOGS
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import materialize
from fareloom.sources.tables import StoredTable

_EXPORTED_MARKER = "_EXPORTED"


def _archive_path() -> Column:
    """Build a version's archive path. Colons are escaped because HDFS does not allow them in path components."""
    escaped_ts = F.replace(
        F.translate(F.col("detected_ts").cast("string"), " ", "T"),
        F.lit(":"),
        F.lit("%3A"),
    )
    return F.format_string(
        f"{CATALOGS.folder}/hub=%s/effective_date=%s/ts=%sZ/%s.json",
        percent_encode(F.col("hub")),
        F.coalesce(F.col("effective_date").cast("string"), F.lit("unknown")),
        escaped_ts,
        "content_hash",
    )


class CatalogArchive:
    """Manages a landing root's ``catalog`` folder, which ``build_catalog`` reads, and its version index.

    New versions are committed to the index before they are exported as files. This lets the next capture
    finish an interrupted one, and lets deduplication run without reading the archived documents.
    """

    def __init__(self, spark: SparkSession, landing_root: str):
        self._spark = spark
        self._zone = LandingZone(spark, landing_root)
        self._index = StoredTable(spark, f"{landing_root}/_capture/versions")
        self._rejects = StoredTable(spark, f"{landing_root}/_capture/rejected_polls")

    def capture(
        self, polls: DataFrame, batch_id: str, order: Sequence[str] = FETCH_ORDER
    ) -> None:
        """Archive the first poll of each new catalog version and quarantine invalid polls.

        ``batch_id`` identifies this set of polls. Retrying a batch is idempotent and only completes unfinished work.
        """
        if not self._index.exists():
            self.reindex()
        self._export()
        snapshots = materialize(distinct_snapshots(polls, order))
        invalid_polls = snapshots.dropna(subset="reason").select(
            "poll_id", "hub", "fetched_at", "polls", "reason"
        )
        new_versions = detect_new_versions(
            snapshots, self._index.read().select(*CONTENT_KEY)
        )
        run_concurrently(
            self._spark,
            [
                lambda: self._rejects.add(
                    with_payload(invalid_polls, polls).withColumnRenamed(
                        "payload", "record"
                    ),
                    batch_id,
                ),
                lambda: self._index.add(with_payload(new_versions, polls), batch_id),
            ],
        )
        self._export()

    def reindex(self) -> None:
        """Rebuild the index from the archived files to pick up manually added documents."""
        self._export()
        files.make_folder(self._spark, self._zone.folder(CATALOGS))
        index_df = accepted(fingerprint(self.documents())).withColumns(
            {
                "poll_id": F.lit(None).cast("bigint"),
                "detected_ts": parse_detection_time(F.col("file_path")),
                "effective_date": F.col("effective_date").cast("date"),
                "payload": F.lit(None).cast("string"),
            }
        )
        self._index.replace(index_df.select(*CAPTURE_COLUMNS, "payload"))

    def versions(self) -> DataFrame:
        """Return the archived versions, each with its source poll if known."""
        return self._index.read().select(*CAPTURE_COLUMNS)

    def documents(self) -> DataFrame:
        """Read the archived catalog documents."""
        return self._zone.read(CATALOGS)

    def rejected_polls(self) -> DataFrame:
        """Return each batch's invalid payloads with their rejection reason, first poll and poll count (``polls``)."""
        return self._rejects.read()

    def _export(self) -> None:
        """Export the latest batch as files if it is still pending. Earlier batches are always already exported."""
        for commit in self._index.commits()[-1:]:
            marker_path = f"{commit.path}/{_EXPORTED_MARKER}"
            if commit.batch and not files.exists(self._spark, marker_path):
                documents = self._index.read_batch(commit.batch).withColumn(
                    "file_path", _archive_path()
                )
                files.write_documents(documents, self._zone.root)
                files.touch(self._spark, marker_path)
