"""Record validation: each landed record is either staged or quarantined with a rejection reason.

Every feed has a ``screen_*`` function that returns one row per landed record, with its typed values
and a ``reason`` that is null for valid records. Other input columns pass through.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.expressions import evaluate_once, alias_columns
from fareloom.functions.text import is_blank

EMPTY = "EMPTY"
BAD_JSON = "BAD_JSON"
BAD_VALUE = "BAD_VALUE"


class RecordValidator:
    """Parse and validate one type of record.

    Each of the ``steps`` adds columns available to later steps, ``values``, ``bad_json`` and ``bad_values``.
    For invalid records, ``reason`` holds the first matching rejection reason and ``record`` the raw text.
    """

    def __init__(
        self,
        text_column: str,
        steps: Sequence[Mapping[str, Column]],
        values: Mapping[str, Column],
        bad_json: Column,
        bad_values: Sequence[Column],
    ):
        text = F.col(text_column)
        is_invalid = reduce(or_, bad_values, bad_json)
        reason = (
            F.when(is_blank(text), EMPTY).when(bad_json, BAD_JSON).otherwise(BAD_VALUE)
        )
        self._text_column = text_column
        self._steps = [evaluate_once(step) for step in steps if step]
        self._outputs = alias_columns(
            {
                **values,
                "reason": F.when(is_invalid, reason),
                "record": F.when(is_invalid, text),
            }
        )

    def apply(self, records: DataFrame) -> DataFrame:
        """Validate a batch or streaming DataFrame of landed records."""
        parsed = reduce(lambda df, step: df.select("*", step), self._steps, records)
        return parsed.select(
            *(name for name in records.columns if name != self._text_column),
            *self._outputs
        )


def accepted(screened: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return screened.filter("reason IS NULL").drop("reason", "record")


def rejected_records(screened: DataFrame, feed: str) -> DataFrame:
    """Return invalid records with the metadata needed to locate, fix and resend them."""
    invalid_records = screened.filter("reason IS NOT NULL")
    return invalid_records.select(
        F.lit(feed).alias("feed"),
        "row_id",
        "reason",
        "file_path",
        "landed_at",
        "record",
    )
