"""Detect new versions and build the activation history from polled snapshots of the live catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.documents import canonical_json
from fareloom.operators.catalog.staging import screen_catalogs
from fareloom.operators.grouping import OrderedRows, first_per_key, with_key_aggregates
from fareloom.operators.screening import accepted
from fareloom.sources.scratch import materialize

CONTENT_KEY = ["hub", "content_hash"]
CAPTURE_COLUMNS = ("poll_id", "hub", "detected_ts", "effective_date", "content_hash")

# Sort orders for selecting the first poll: by fetch time or by log position.
FETCH_ORDER = ("fetched_at", "poll_id")
LOG_ORDER = ("poll_id",)


def fingerprint(records: DataFrame) -> DataFrame:
    """Validate polls or archive files and replace each document with the SHA-256 of its canonical JSON."""
    validated = screen_catalogs(records)
    return validated.withColumn(
        "content_hash", F.sha2(canonical_json(F.col("document")), 256)
    ).drop("document")


def distinct_snapshots(
    polls: DataFrame, order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Deduplicate by hub and content hash, keeping the first poll and adding a ``polls`` count.

    Invalid payloads are hashed as raw text. Hashing happens during the scan, so only a few narrow
    columns are shuffled.
    """
    hashed = fingerprint(polls).withColumn(
        "content_hash", F.coalesce(F.sha2("record", 256), "content_hash")
    )
    projected = hashed.select(
        "poll_id", "fetched_at", "effective_date", "reason", *CONTENT_KEY
    )
    return first_per_key(projected, CONTENT_KEY, F.struct(*order), polls=F.count("*"))


def with_payload(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """Join payloads to a small set of snapshots, materialized first so Spark has an accurate size estimate."""
    joined = materialize(snapshots).join(polls.select("poll_id", "payload"), "poll_id")
    return joined.dropDuplicates(["poll_id"])


def detect_new_versions(snapshots: DataFrame, known_versions: DataFrame) -> DataFrame:
    """Return the valid ``distinct_snapshots`` whose hub and content hash are not in ``known_versions``.

    A rollback to earlier content therefore does not count as a new version.
    """
    return (
        accepted(snapshots)
        .join(known_versions, CONTENT_KEY, "left_anti")
        .withColumns(
            {
                "detected_ts": F.col("fetched_at"),
                "effective_date": F.col("effective_date").cast("date"),
            }
        )
        .select(*CAPTURE_COLUMNS)
    )


def catalog_activation_log(polls: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Group each hub's consecutive polls with identical content, flagging rollbacks and archive status."""
    content_hash = F.col("content_hash")
    valid_polls = accepted(fingerprint(polls)).select(
        "poll_id", "fetched_at", *CONTENT_KEY
    )
    activations = materialize(
        OrderedRows.of(valid_polls, ["hub"], F.struct(*FETCH_ORDER))
        .with_previous("content_before", content_hash)
        .with_running_count(
            "activation", ~content_hash.eqNullSafe(F.col("content_before"))
        )
        .rows.groupBy(*CONTENT_KEY, F.col("activation").cast("int").alias("activation"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("polls"),
        )
    )
    archived = materialize(
        accepted(fingerprint(archive_files)).select(*CONTENT_KEY).distinct()
    )
    aggregates = {
        "debut": F.min("activation"),
        "is_archived": F.bool_or(F.col("activation").isNull()),
    }
    combined = activations.unionByName(archived, allowMissingColumns=True)
    return (
        with_key_aggregates(combined, CONTENT_KEY, aggregates, F.col("activation"))
        .dropna(subset="activation")
        .withColumn("is_revert", F.col("activation") > F.col("debut"))
        .select(
            "hub",
            "activation",
            "first_seen",
            "last_seen",
            "polls",
            "is_revert",
            "is_archived",
        )
    )
