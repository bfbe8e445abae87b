"""Fault injection helpers that simulate a job crash at a given table write."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from fareloom.sources.tables import StoredTable


@contextmanager
def _inject_write_failure(table_name, after_write):
    original_write = StoredTable._write

    def failing_write(table, *args):
        if not table.path.endswith(f"/{table_name}"):
            return original_write(table, *args)
        if after_write:
            original_write(table, *args)
        raise InterruptedError("stopped for the test")

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped for the test"
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(StoredTable, "_write", failing_write)
        yield


def fail_before_write(table_name):
    """Return a context manager that injects and expects a failure just before the table is written."""
    return _inject_write_failure(table_name, after_write=False)


def fail_after_write(table_name):
    """Return a context manager that injects and expects a failure just after the table is written."""
    return _inject_write_failure(table_name, after_write=True)
