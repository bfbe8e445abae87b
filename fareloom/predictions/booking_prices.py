"""Booking price model, trained on the only feed with prices and applied to all three feeds.

The log price per seat is modelled as a ridge regression on season, lead time and passenger mix, plus
the mean effect of the booking's routes. Route effects are stored in a table with one row per priced route.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.expressions import alias_columns
from fareloom.operators.bookings.dimensions import BOOKING_KEY_COLUMNS
from fareloom.operators.bookings.pricing import PRICED_SYSTEM, booking_revenue
from fareloom.operators.bookings.segments import SEGMENT_KEY_COLUMNS
from fareloom.operators.bookings.traffic import ROUTE_KEY_COLUMNS
from fareloom.predictions.fitting import (
    fit_and_save,
    indicator,
    with_pseudo_observations,
)
from fareloom.sources.scratch import materialize

# The columns of standardized bookings that the model reads.
INPUT_COLUMNS = (
    *SEGMENT_KEY_COLUMNS,
    "row_id",
    "landed_at",
    "booking_created_at",
    "passenger_type",
    "currency",
    "price_total",
)

_TYPICAL_LEAD_DAYS = 30

# Regularization strength: the booking count at which a route's own prices and the global baseline have equal weight.
_RIDGE_WEIGHT = 0.2

# Backfitting iterations: the regression and the route effects are fitted alternately, each on the other's residuals.
_FIT_ITERATIONS = 3


def booking_features(standardized: DataFrame) -> DataFrame:
    """Build per-booking features: the distinct ``seats`` count, undirected ``routes`` and seat-level aggregates."""
    seats = (
        standardized.dropna(subset="booking_id")
        .groupBy(*SEGMENT_KEY_COLUMNS)
        .agg(
            F.min(F.col("booking_created_at").cast("date")).alias("booked_on"),
            F.max(indicator(F.col("passenger_type") == "CHILD")).alias("is_child"),
            F.max(indicator(F.col("passenger_type") == "INFANT")).alias("is_infant"),
        )
    )
    lead_days = F.greatest(
        F.coalesce(
            F.datediff("departure_date", "booked_on"), F.lit(_TYPICAL_LEAD_DAYS)
        ),
        F.lit(0),
    )
    features = {
        "child_share": F.avg("is_child"),
        "infant_share": F.avg("is_infant"),
        "last_week_urgency": F.avg(F.exp(-lead_days / 7)),
        "last_month_urgency": F.avg(F.exp(-lead_days / 30)),
        "first_flight_urgency": F.max(F.exp(-lead_days / 30)),
        **{
            f"month_{month}_share": F.avg(indicator(F.month("departure_date") == month))
            for month in range(1, 13)
        },
    }
    routes = F.collect_set(
        F.concat_ws("-", F.least(*ROUTE_KEY_COLUMNS), F.greatest(*ROUTE_KEY_COLUMNS))
    )
    return seats.groupBy(*BOOKING_KEY_COLUMNS).agg(
        F.count("*").alias("seats"), routes.alias("routes"), *alias_columns(features)
    )


def _with_route_effect(bookings: DataFrame, route_effects: DataFrame) -> DataFrame:
    """Set ``route_level`` to the mean effect of each booking's routes. Unseen routes default to the baseline, 0."""
    booking_routes = bookings.select(
        *BOOKING_KEY_COLUMNS, F.explode("routes").alias("route")
    ).join(route_effects, "route", "left")
    mean_effects = booking_routes.groupBy(*BOOKING_KEY_COLUMNS).agg(
        F.avg(F.coalesce("level", F.lit(0.0))).alias("route_level")
    )
    return bookings.drop("route_level").join(mean_effects, list(BOOKING_KEY_COLUMNS))


def _refit_route_effects(predictions: DataFrame, route_effects: DataFrame) -> DataFrame:
    """Update each route's effect by its mean residual, shrinking towards 0 for routes with few bookings."""
    weight = 1 / F.size("routes")
    residual = F.col("label") - F.col("prediction")
    booking_routes = predictions.select(
        F.explode("routes").alias("route"),
        weight.alias("share"),
        (weight * residual).alias("error"),
    )
    route_residuals = booking_routes.groupBy("route").agg(
        F.sum("share").alias("bookings"), F.sum("error").alias("error")
    )
    updated_effect = (
        F.col("bookings") * F.coalesce("level", F.lit(0.0)) + F.col("error")
    ) / (F.col("bookings") + _RIDGE_WEIGHT)
    return route_residuals.join(route_effects, "route", "left").select(
        "route", updated_effect.alias("level")
    )


def _fit(
    train_df: DataFrame, numeric_columns: list[str], model_path: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the regression and the route effects table, and return the saved copies."""
    spark = train_df.sparkSession
    row_count = train_df.count()
    stages = [
        VectorAssembler(inputCols=numeric_columns, outputCol="features"),
        LinearRegression(
            solver="normal",
            regParam=_RIDGE_WEIGHT / (row_count + 1),
            standardization=False,
        ),
    ]
    log_price = F.log(F.col("actual_eur").cast("double") / F.col("seats"))
    route_effects = spark.createDataFrame([], "route string, level double")
    labelled_df = train_df.withColumn("label", log_price)
    for _ in range(_FIT_ITERATIONS if row_count else 0):
        route_effects = materialize(
            _refit_route_effects(
                Pipeline(stages=stages).fit(labelled_df).transform(labelled_df),
                route_effects,
            )
        )
        labelled_df = materialize(
            _with_route_effect(train_df, route_effects).withColumn(
                "label", log_price - F.col("route_level")
            )
        )
    route_effects.write.parquet(f"{model_path}/route_levels")
    regression = fit_and_save(
        stages,
        labelled_df if row_count else with_pseudo_observations(labelled_df, [0.0]),
        f"{model_path}/regression",
    )
    return regression, spark.read.parquet(f"{model_path}/route_levels")


def estimate_prices(
    standardized: DataFrame, monthly_rates: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Estimate every booking's price with a model trained on priced bookings made before the cutoff.

    ``data_split`` is TRAIN for those bookings, TEST for later priced ones and UNPRICED for the rest.
    ``standardized`` is read twice, so pass a materialized DataFrame.
    """
    features = booking_features(standardized)
    actuals = booking_revenue(standardized, monthly_rates).select(
        "booking_id",
        F.lit(PRICED_SYSTEM).alias("source_system"),
        "booking_month",
        F.col("total_eur").alias("actual_eur"),
    )
    is_priced = F.col("actual_eur") > 0
    data_split = (
        F.when(is_priced & (F.col("booking_month") < cutoff), "TRAIN")
        .when(is_priced, "TEST")
        .otherwise("UNPRICED")
    )
    bookings = materialize(
        features.join(actuals, list(BOOKING_KEY_COLUMNS), "left").withColumn(
            "data_split", data_split
        )
    )

    numeric_columns = features.drop(*BOOKING_KEY_COLUMNS, "seats", "routes").columns
    regression, route_effects = _fit(
        bookings.filter(F.col("data_split") == "TRAIN"), numeric_columns, model_path
    )
    price_per_seat = F.exp(F.col("prediction") + F.col("route_level"))
    return regression.transform(_with_route_effect(bookings, route_effects)).select(
        "source_system",
        "booking_id",
        "data_split",
        "actual_eur",
        (price_per_seat * F.col("seats")).alias("estimated_eur"),
    )
