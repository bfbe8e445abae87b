"""Incremental merges of newly landed records into booking tables, without a full rebuild.

Each batch needs a unique name. Batches may arrive in any order, and a batch whose name is already
recorded in the table is skipped, so an interrupted job can be safely rerun.
"""

from pyspark.sql import DataFrame

from fareloom.operators.bookings.dimensions import (
    booking_activity,
    combine_booking_activity,
)
from fareloom.operators.bookings.segments import current_segments
from fareloom.operators.bookings.staging import standardize_bookings
from fareloom.sources.tables import StoredTable
from fareloom.sources.warehouse import ANALYTICS, Warehouse


def merge_segments(warehouse: Warehouse, records: DataFrame, batch: str) -> StoredTable:
    """Merge booking records into ``current_segments``. An older record never replaces a newer one."""
    table = warehouse.table(ANALYTICS, "current_segments", combine=current_segments)
    table.add(current_segments(standardize_bookings(records)), batch)
    return table


def merge_booking_dimension(
    warehouse: Warehouse, records: DataFrame, batch: str
) -> StoredTable:
    """Upsert bookings into ``dim_booking_activity``."""
    table = warehouse.table(
        ANALYTICS, "dim_booking_activity", combine=combine_booking_activity
    )
    table.add(booking_activity(records), batch)
    return table
