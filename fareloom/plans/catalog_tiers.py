"""Hot and cold storage for the catalog archive: recent versions as files, history in a compressed table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.catalog.staging import catalog_documents
from fareloom.operators.catalog.versions import latest_versions
from fareloom.operators.frames import union_all
from fareloom.session import default_settings
from fareloom.sources import files
from fareloom.sources.feeds import CATALOGS
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import materialize
from fareloom.sources.tables import StoredTable

HOT, COLD = "HOT", "COLD"

# The current view needs each hub's latest version, and the price diff also needs the previous one.
_HOT_VERSIONS = 2

_FILE_KEY = ["file_path", "sha256"]


def _with_digest(contents: DataFrame) -> DataFrame:
    return contents.select(
        "file_path", F.sha2("content", 256).alias("sha256"), "content"
    )


class CatalogTiers:
    """Manages the archive's hot and cold tiers under the landing root's hidden ``_tiers`` folder.

    Tiering never deletes files. It copies hot files to a new hot archive and the rest to cold storage.
    Once both pass checksum verification, a single manifest write commits the switch. The old archive stays
    active until then, so an interrupted run loses no data. Do not land new files while tiering is running.
    """

    def __init__(self, spark: SparkSession, landing_root: str):
        self._spark = spark
        self._root = landing_root
        self._cold = StoredTable(spark, f"{landing_root}/_tiers/cold")
        self._manifests = StoredTable(spark, f"{landing_root}/_tiers/manifest")

    def hot_zone(self) -> LandingZone:
        """Return the active hot archive, where builds read catalogs and new catalogs land."""
        return LandingZone(self._spark, self._hot_roots()[-1])

    def superseded(self) -> list[str]:
        """Return the catalog folders of previous hot archives, which a retention job may delete."""
        return [f"{root}/{CATALOGS.folder}" for root in self._hot_roots()[:-1]]

    def cool(self, file_registry: DataFrame | None = None) -> None:
        """Keep each hub's latest two valid versions hot and move the rest, including invalid files, to cold storage.

        ``file_registry`` supplies a ``hub`` and ``row_id`` per ``file_path``, replacing the values derived from paths.
        """
        zone = self.hot_zone()
        archive_name = f"hot-{uuid.uuid4().hex}"
        file_metadata = (
            zone.read(CATALOGS).select("file_path", "hub", "row_id")
            if file_registry is None
            else file_registry
        )
        source_files = materialize(
            self._hot_files(zone).join(file_metadata, "file_path", "left")
        )
        versions = catalog_documents(
            source_files.withColumn("payload", F.col("content").cast("string"))
        )
        hot_versions = latest_versions(versions, _HOT_VERSIONS).select(
            F.col("filename").alias("file_path"), F.lit(HOT).alias("tier")
        )
        tiered_files = source_files.join(
            materialize(hot_versions), "file_path", "left"
        ).fillna({"tier": COLD})

        cold_files = tiered_files.filter(F.col("tier") == COLD).select(
            *_FILE_KEY, "content"
        )
        new_cold_files = (
            cold_files.join(self._cold.read(), _FILE_KEY, "left_anti")
            if self._cold.exists()
            else cold_files
        )
        with default_settings(
            self._spark, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            self._cold.add(
                new_cold_files.sortWithinPartitions("file_path"), archive_name
            )
        new_zone = LandingZone(self._spark, f"{self._root}/_tiers/{archive_name}")
        files.write_documents(
            tiered_files.filter(F.col("tier") == HOT).withColumnRenamed(
                "content", "payload"
            ),
            new_zone.root,
        )

        manifest = tiered_files.select(*_FILE_KEY, "hub", "tier")
        if failed_copy := manifest.join(
            self._read_back(new_zone, manifest), _FILE_KEY, "left_anti"
        ).first():
            raise OSError(
                f"the copy of {failed_copy.file_path} does not read back intact; the hot archive stays as it is"
            )
        if self._manifests.exists():
            previous_cold_entries = self._manifests.read().filter(F.col("tier") == COLD)
            manifest = manifest.union(
                previous_cold_entries.join(manifest, "file_path", "left_anti")
            )
        self._manifests.replace(
            manifest.withMetadata("tier", {"hot_archive": archive_name})
        )

    def restore(self, root: str, paths: DataFrame | None = None) -> None:
        """Restore cold documents to their original paths under ``root``, optionally filtered by ``paths.file_path``."""
        cold_entries = self._manifests.read().filter(F.col("tier") == COLD)
        cold_entries = (
            cold_entries
            if paths is None
            else cold_entries.join(paths, "file_path", "left_semi")
        )
        files.write_documents(
            self._cold.read()
            .join(cold_entries, _FILE_KEY, "left_semi")
            .withColumnRenamed("content", "payload"),
            root,
        )

    def audit(self) -> DataFrame:
        """Return the files in the manifest that pass checksum verification, with their tier, size and digest."""
        manifest = self._manifests.read()
        verified_files = manifest.join(
            self._read_back(self.hot_zone(), manifest), _FILE_KEY
        )
        return verified_files.select(
            F.col("file_path").alias("filename"), "hub", "tier", "size_bytes", "sha256"
        )

    def _hot_roots(self) -> list[str]:
        """List hot roots, oldest first. Each manifest names its root in ``tier`` metadata so one write commits both."""
        schemas = (
            self._spark.read.parquet(commit.path).schema
            for commit in self._manifests.commits()
        )
        return [
            self._root,
            *(
                f"{self._root}/_tiers/{schema['tier'].metadata['hot_archive']}"
                for schema in schemas
            ),
        ]

    def _hot_files(self, zone: LandingZone) -> DataFrame:
        files.make_folder(self._spark, zone.folder(CATALOGS))
        return _with_digest(zone.contents(zone.folder(CATALOGS)))

    def _read_back(self, zone: LandingZone, manifest: DataFrame) -> DataFrame:
        cold_files = self._cold.read().join(
            manifest.filter(F.col("tier") == COLD), _FILE_KEY, "left_semi"
        )
        stored_files = union_all([self._hot_files(zone), _with_digest(cold_files)])
        return stored_files.select(
            *_FILE_KEY, F.length("content").cast("bigint").alias("size_bytes")
        )
