"""Monthly seat demand forecast per route, using the pickup method from airline revenue management.

A month's final seat count is the seats already booked plus the expected pickup. Pickup is too noisy to
estimate per route, so it is estimated for the network and allocated by each route's share of recent sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import month_index
from fareloom.functions.expressions import alias_columns
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS, departure_month
from fareloom.sources.scratch import materialize

# Lookback windows for sales growth, route share, and the fallback used when prior-year history is insufficient.
_GROWTH_MONTHS = 6
_SHARE_MONTHS = 12
_FALLBACK_MONTHS = 3


def forecast_route_demand(
    known_segments: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return ``forecast_seats`` per route and ``departure_month``, given segments as of the start of ``first_month``.

    Network pickup is the pickup of the same month a year earlier, scaled by year-over-year sales growth.
    With insufficient history, it falls back to the average pickup of recent months at the same lead time.
    """
    first_month_index = month_index(F.lit(first_month))
    months_ahead = F.col("ahead")
    departure_offset = F.col("departs")
    booking_offset = F.col("booked")
    sales = (
        known_segments.filter("is_live")
        .groupBy(
            *ROUTE_KEY_COLUMNS,
            (month_index("departure_date") - first_month_index).alias("departs"),
            (month_index("booking_created_at") - first_month_index).alias("booked"),
        )
        .count()
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1))))
    )

    def sum_seats_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    measures = {
        "held": sum_seats_if(departure_offset == months_ahead),
        "sold": sum_seats_if(booking_offset.between(-_SHARE_MONTHS, -1)),
        "sold_lately": sum_seats_if(booking_offset.between(-_GROWTH_MONTHS, -1)),
        "sold_a_year_ago": sum_seats_if(
            (booking_offset + 12).between(-_GROWTH_MONTHS, -1)
        ),
        "sold_even_earlier": sum_seats_if(booking_offset + 12 < -_GROWTH_MONTHS),
        "pickup_last_year": sum_seats_if(
            (departure_offset + 12 == months_ahead) & (booking_offset >= -12)
        ),
        "pickup_lately": sum_seats_if(
            departure_offset.between(-_FALLBACK_MONTHS, -1)
            & (departure_offset - booking_offset <= months_ahead)
        ),
    }
    route_totals = materialize(
        sales.groupBy(*ROUTE_KEY_COLUMNS, "ahead").agg(*alias_columns(measures))
    )
    network_totals = materialize(
        route_totals.groupBy("ahead").agg(
            F.struct(*(F.sum(name).alias(name) for name in measures)).alias("network")
        )
    )
    get_network_total = F.col("network").getField

    growth = F.when(
        get_network_total("sold_even_earlier") > 0,
        F.try_divide(
            get_network_total("sold_lately"), get_network_total("sold_a_year_ago")
        ),
    )
    pickup = F.coalesce(
        get_network_total("pickup_last_year") * growth,
        get_network_total("pickup_lately") / _FALLBACK_MONTHS,
    )
    route_share = F.coalesce(
        F.try_divide("sold", get_network_total("sold")), F.lit(0.0)
    )
    return route_totals.join(network_totals, "ahead").select(
        *ROUTE_KEY_COLUMNS,
        F.add_months(F.lit(first_month), months_ahead).alias("departure_month"),
        (F.col("held") + pickup * route_share).alias("forecast_seats"),
    )


def with_actual_seats(forecast: DataFrame, final_segments: DataFrame) -> DataFrame:
    """Join the final count of live seats per route and departure month to the forecast."""
    join_keys = [*ROUTE_KEY_COLUMNS, "departure_month"]
    actuals = (
        final_segments.filter("is_live")
        .groupBy(*ROUTE_KEY_COLUMNS, departure_month())
        .count()
    )
    joined_df = forecast.join(actuals, join_keys, "left")
    return joined_df.select(
        *join_keys,
        F.coalesce("count", F.lit(0)).alias("actual_seats"),
        "forecast_seats",
    )
