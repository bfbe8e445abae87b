"""Tests for streaming documents through an inbox table. All files are synthetic; some are deliberately malformed."""

import gzip

import pytest

from fareloom.queries import streams
from fareloom.sources.feeds import CATALOGS
from fareloom.sources.landing import LandingZone
from fareloom.streaming.inbox import DocumentInbox
from tests.support.compare import assert_table_matches_sql, assert_same_rows
from tests.support.feeds import write_file


@pytest.mark.parametrize("pattern, count", [(None, 5), ("*.{json,gz}", 4)])
def test_inbox_ingests_each_document_once_and_matches_direct_read(
    spark, tmp_path, pattern, count
):
    root = tmp_path / "landing zone ts=1+é"
    inbox = DocumentInbox(
        LandingZone(spark, str(root), pattern), CATALOGS, str(tmp_path / "inbox")
    )
    for name in (
        "hub=A%2F1/ts=09:30 +1/7~é.json",
        "_k=v/b.json",
        "c.txt",
        "_SUCCESS",
        ".x/d.json",
        "e._COPYING_",
    ):
        write_file(root, f"catalog/{name}", '{"é":\r\n')
    write_file(root, "catalog/empty.json", "")
    inbox.pick_up()
    write_file(root, "catalog/hub=A%2F1/late.json", "{}")
    (root / "catalog/packed.json.gz").write_bytes(gzip.compress(b"[]"))
    inbox.pick_up()
    ingested_rows = spark.read.parquet(inbox.path).collect()
    assert len(ingested_rows) == count
    assert_same_rows(ingested_rows, inbox.zone.read(CATALOGS).collect())


def test_catalog_stream_does_not_track_individual_archive_files(
    spark, awkward_store, monkeypatch
):
    monkeypatch.delattr(LandingZone, "stream")
    assert_table_matches_sql(
        streams.stream_catalog_staging(spark, awkward_store),
        awkward_store,
        "stream_catalog_staging",
    )
