"""Look up scheduled times for booked flights in the published timetable and detect missed connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import seconds_between
from fareloom.functions.text import clean_text
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS
from fareloom.operators.grouping import last_per_key
from fareloom.sources.scratch import materialize

_SERVICE_KEY_COLUMNS = ("flight_number", *ROUTE_KEY_COLUMNS)
_DEPARTURE_KEY_COLUMNS = (*_SERVICE_KEY_COLUMNS, "departure_date")


def timetable_periods(schedule: DataFrame) -> DataFrame:
    """Return valid periods with normalized codes, keeping the latest record per service and date range."""
    cleaned = schedule.withColumns(
        {name: clean_text(F.col(name)) for name in _SERVICE_KEY_COLUMNS}
    ).dropna()
    valid_periods = cleaned.filter(
        "valid_from <= valid_to AND departure_minute BETWEEN 0 AND 1439 AND duration_minutes > 0"
    )
    return last_per_key(
        valid_periods,
        [*_SERVICE_KEY_COLUMNS, "valid_from", "valid_to"],
        F.struct("landed_at", "row_id"),
    )


def flight_times(flights: DataFrame, periods: DataFrame) -> DataFrame:
    """Return distinct departures with ``departs_at`` and ``arrives_at`` in UTC, null if no period matches.

    When periods overlap, such as a retiming within a seasonal schedule, the latest to land takes precedence.
    """
    departures = flights.select(*_DEPARTURE_KEY_COLUMNS).distinct()
    period_structs = periods.select(F.struct("*").alias("period"))
    period = F.col("period")
    in_period = [
        F.col("departure_date").between(period["valid_from"], period["valid_to"])
    ]
    matched = departures.join(
        period_structs,
        in_period + [F.col(name) == period[name] for name in _SERVICE_KEY_COLUMNS],
        "left",
    )
    latest = last_per_key(
        matched, _DEPARTURE_KEY_COLUMNS, F.struct(period["landed_at"], period["row_id"])
    )
    minute = F.expr("INTERVAL 1 MINUTE")
    departs_at = (
        F.col("departure_date").cast("timestamp_ntz")
        + period["departure_minute"] * minute
    )
    arrives_at = departs_at + period["duration_minutes"] * minute
    return latest.select(
        *_DEPARTURE_KEY_COLUMNS,
        departs_at.alias("departs_at"),
        arrives_at.alias("arrives_at"),
    )


def missed_connections(
    connections: DataFrame, periods: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Return the ``booked_connections`` with a layover under ``min_minutes``, along with their passengers.

    A negative ``layover_minutes`` means the onward flight departs before the inbound flight arrives.
    """
    connections = materialize(connections)
    times = materialize(
        flight_times(
            connections.select(F.inline(F.array("inbound", "onward"))), periods
        )
    )
    for side in ("inbound", "onward"):
        leg_times = times.select(F.struct("*").alias(f"{side}_times"))
        connections = connections.join(
            leg_times,
            [
                F.col(side)[name] == F.col(f"{side}_times")[name]
                for name in _DEPARTURE_KEY_COLUMNS
            ],
        )
    arrives_at = F.col("inbound_times.arrives_at")
    departs_at = F.col("onward_times.departs_at")
    return connections.select(
        F.col("onward.origin").alias("airport"),
        F.col("inbound.origin").alias("origin"),
        F.col("inbound.flight_number").alias("inbound_flight"),
        arrives_at,
        F.col("onward.destination").alias("destination"),
        F.col("onward.flight_number").alias("onward_flight"),
        departs_at,
        (seconds_between(arrives_at, departs_at) / 60)
        .cast("bigint")
        .alias("layover_minutes"),
        "passengers",
    ).filter(F.col("layover_minutes") < min_minutes)
