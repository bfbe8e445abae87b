"""Booking cancellation model, using only features from each booking's initial state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import timestamp_ntz_lit
from fareloom.functions.expressions import alias_columns
from fareloom.operators.bookings.dimensions import BOOKING_KEY_COLUMNS
from fareloom.operators.bookings.segments import CANCELLED, WAITLISTED
from fareloom.operators.grouping import first_per_key
from fareloom.predictions.fitting import fit_classifier, indicator
from fareloom.sources.scratch import materialize

_NUMERIC_FEATURES = ("lead_time", "is_waitlisted", "unticketed_share")
_CATEGORICAL_FEATURES = ("fare_family", "cabin")


def initial_booking_states(standardized: DataFrame) -> DataFrame:
    """Return each booking's initial state and when its first cancellation landed, excluding those that arrived cancelled."""
    lead_days = F.datediff(
        F.min("departure_date"), F.min("booking_created_at").cast("date")
    )
    features = {
        "lead_time": F.log1p(F.greatest(lead_days, F.lit(0)) / 100),
        "is_waitlisted": F.max(indicator(F.col("status") == WAITLISTED)),
        "unticketed_share": F.avg(indicator(F.col("ticket_number").isNull())),
        # A fare basis starts with the booking class; the following letters encode the fare conditions.
        "fare_family": F.regexp_extract(F.min("fare_basis"), r"\A.(\p{L}*)", 1),
        "cabin": F.min("class"),
    }
    booking_versions = (
        standardized.dropna(subset="booking_id")
        .groupBy(*BOOKING_KEY_COLUMNS, "landed_at")
        .agg(
            *alias_columns(features),
            (F.count_if(F.col("status") == CANCELLED) > 0).alias("cancels")
        )
    )
    cancelled_at = F.min(F.when(F.col("cancels"), F.col("landed_at")))
    return first_per_key(
        booking_versions,
        BOOKING_KEY_COLUMNS,
        F.col("landed_at"),
        cancelled_at=cancelled_at,
    ).filter(~F.col("cancels"))


def score_bookings(standardized: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on records landed before the cutoff and predict the cancellation probability of each later booking."""
    bookings = materialize(initial_booking_states(standardized))
    is_before_cutoff = F.col("landed_at") < timestamp_ntz_lit(cutoff)
    train_df = bookings.filter(is_before_cutoff).withColumn(
        "known_cancelled", indicator(F.col("cancelled_at") < timestamp_ntz_lit(cutoff))
    )
    model = fit_classifier(
        train_df,
        "known_cancelled",
        _NUMERIC_FEATURES,
        model_path,
        _CATEGORICAL_FEATURES,
    )
    return model.transform(bookings.filter(~is_before_cutoff)).select(
        "source_system",
        "booking_id",
        F.col("cancelled_at").isNotNull().alias("cancelled"),
        F.col("prediction").alias("cancel_probability"),
    )
