"""Tests for model accuracy on held-out months and for data leakage from after the cutoff."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fareloom.functions.dates import timestamp_ntz_lit
from fareloom.operators.bookings.segments import current_segments
from fareloom.predictions import (
    booking_prices,
    cancellations,
    churn,
    demand,
    payment_failures,
    price_response,
)
from fareloom.queries import expected, inputs, predictions
from fareloom.sources.scratch import materialize
from tests.support import compare
from tests.support.feeds import make_bookings_df, make_df, values


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert scores.between(0, 1).all()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_payment_failure_model_meets_auc_and_calibration_thresholds(
    spark, sample_store
):
    scored_pdf = table(predictions.renewal_failure_model(spark, sample_store))
    events = compare.connect(sample_store).sql(expected.sql("events_deduplicated"))
    attempts = events.filter(
        "is_success IS NOT NULL AND event_ts_utc >= '2025-07-01'"
    ).select("row_id, NOT is_success")
    assert sorted(zip(scored_pdf.row_id, scored_pdf.failed)) == sorted(
        attempts.fetchall()
    )
    assert area_under_roc(scored_pdf.failed, scored_pdf.failure_probability) >= 0.68
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        scored_pdf.failed.mean(), abs=0.05
    )


def test_attempt_features_do_not_leak_current_or_future_outcomes(spark, awkward_store):
    events_df = materialize(inputs.events(spark, awkward_store))
    event_ts = F.col("event_ts_utc")
    is_success = F.col("is_success")
    second_year_df = payment_failures.attempt_features(events_df).where(
        F.year(event_ts) == 2025
    )
    cutoff = timestamp_ntz_lit(
        second_year_df.select(F.mode(event_ts, deterministic=True)).first()[0]
    )
    flipped_df = events_df.withColumn(
        "is_success", F.when(event_ts >= cutoff, ~is_success).otherwise(is_success)
    )
    feature_dfs = [
        payment_failures.attempt_features(df).where(event_ts <= cutoff).drop("failed")
        for df in (events_df, flipped_df)
    ]
    assert feature_dfs[0].where(event_ts == cutoff).count() > 1
    compare.assert_same_rows(feature_dfs[0].collect(), feature_dfs[1].collect())


def test_churn_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, sample_store, tmp_path
):
    scored_pdf = table(predictions.churn_model(spark, sample_store))
    months = compare.connect(sample_store).sql(expected.sql("subscription_months"))
    subscriptions = months.aggregate(
        "client_code, subscription_id, list(mrr_month::VARCHAR)"
    ).fetchall()
    labels = [
        (tenant, sub_id, "2025-12-01" not in paid_months)
        for tenant, sub_id, paid_months in subscriptions
        if "2025-09-01" in paid_months
    ]
    assert sorted(
        zip(scored_pdf.client_code, scored_pdf.subscription_id, scored_pdf.churned)
    ) == sorted(labels)
    assert area_under_roc(scored_pdf.churned, scored_pdf.churn_probability) >= 0.65
    assert scored_pdf.churn_probability.mean() == pytest.approx(
        scored_pdf.churned.mean(), abs=0.08
    )

    pre_cutoff_events_df = materialize(
        inputs.events(spark, sample_store).where(
            F.col("event_ts_utc") < timestamp_ntz_lit(date(2025, 10, 1))
        )
    )
    pre_cutoff_scores_df = churn.score_subscriptions(
        pre_cutoff_events_df,
        inputs.clients(spark, sample_store),
        date(2025, 9, 1),
        str(tmp_path / "model"),
    )
    merged_pdf = scored_pdf.merge(
        table(pre_cutoff_scores_df), on=["client_code", "subscription_id"]
    )
    assert len(merged_pdf) > 500
    assert list(merged_pdf.churn_probability_x) == pytest.approx(
        list(merged_pdf.churn_probability_y), abs=1e-9
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_cancellation_model_meets_auc_threshold(spark, sample_store):
    scored_pdf = table(predictions.cancellation_model(spark, sample_store))
    assert len(scored_pdf) > 500
    assert area_under_roc(scored_pdf.cancelled, scored_pdf.cancel_probability) >= 0.58


def test_initial_booking_states_use_first_delivery_and_exclude_already_cancelled(spark):
    cancelled_at = datetime(2025, 9, 1)
    bookings_df = make_bookings_df(
        spark,
        {"status": "HL"},
        {"status": "XX", "ticket_number": "1", "landed_at": cancelled_at},
        {"booking_id": "dead on arrival", "status": "XX"},
    )
    initial_states_df = cancellations.initial_booking_states(bookings_df)
    assert values(
        initial_states_df,
        "booking_id",
        "is_waitlisted",
        "unticketed_share",
        "cancelled_at",
    ) == [("B1", 1, 1, cancelled_at)]


def test_most_held_out_prices_are_estimated_within_25_percent(spark, sample_store):
    estimates_pdf = table(predictions.booking_price_model(spark, sample_store))
    held_out_pdf = estimates_pdf[estimates_pdf.data_split == "TEST"]
    assert (estimates_pdf.estimated_eur > 0).all() and len(held_out_pdf) >= 250
    assert set(estimates_pdf[estimates_pdf.source_system != "Vueling"].data_split) == {
        "UNPRICED"
    }
    assert (
        abs(held_out_pdf.estimated_eur / held_out_pdf.actual_eur.astype(float) - 1)
        <= 0.25
    ).mean() >= 0.5


def test_price_model_learns_rare_route_despite_high_cardinality(spark, tmp_path):
    base_booking = {
        "source_system": "Vueling",
        "booking_created_at": datetime(2025, 3, 1),
        "currency": "EUR",
    }
    fares = [(f"D{route}", 50.0) for route in range(4500)] * 2 + [("RARE", 800.0)]
    bookings_df = make_bookings_df(
        spark,
        *(
            base_booking
            | {"booking_id": f"{n}", "destination": destination, "price_total": fare}
            for n, (destination, fare) in enumerate(fares)
        ),
    )
    rates_df = make_df(
        spark,
        "currency string, fx_month date, eur_per_unit bigint",
        [("EUR", date(2025, 3, 1), 1)],
    )
    estimates_df = booking_prices.estimate_prices(
        materialize(bookings_df), rates_df, date(2025, 7, 1), str(tmp_path / "model")
    )
    *common_rows, rare_row = values(estimates_df, "actual_eur", "estimated_eur")
    assert 400 < rare_row[1] < 800 and all(
        abs(estimate - 50) < 1 for _, estimate in common_rows
    )


def test_price_features_ignore_duplicate_rows_and_target_price(spark, awkward_store):
    bookings_df = materialize(inputs.standardized_bookings(spark, awkward_store))
    modified_df = bookings_df.union(bookings_df).withColumn("price_total", F.lit(1.0))
    feature_dfs = [
        booking_prices.booking_features(df).withColumn("routes", F.sort_array("routes"))
        for df in (bookings_df, modified_df)
    ]
    compare.assert_same_rows(feature_dfs[0].collect(), feature_dfs[1].collect())


def test_demand_forecast_outperforms_naive_baseline(spark, sample_store):
    forecast_pdf = table(predictions.route_demand_forecast(spark, sample_store))
    segments_df = current_segments(
        inputs.standardized_bookings(spark, sample_store).where(
            inputs.landed_before(date(2025, 10, 1))
        )
    )
    september_seats = F.count_if(
        F.trunc("departure_date", "month") == date(2025, 9, 1)
    ).alias("naive")
    merged_pdf = forecast_pdf.merge(
        table(
            segments_df.where("is_live")
            .groupBy("origin", "destination")
            .agg(september_seats)
        ),
        how="outer",
    )
    assert merged_pdf.notna().all(axis=None) and (merged_pdf.forecast_seats >= 0).all()
    assert (
        abs(merged_pdf.forecast_seats - merged_pdf.actual_seats).sum()
        <= 0.9 * abs(merged_pdf.naive - merged_pdf.actual_seats).sum()
    )


def test_pickup_falls_back_to_recent_months_without_full_year_of_history(spark):
    past_bookings = [
        {
            "departure_date": date(2025, month, 20),
            "booking_created_at": datetime(2025, month, 1),
        }
        for month in (7, 8, 9)
    ]
    advance_booking = {
        "departure_date": date(2025, 11, 2),
        "booking_created_at": datetime(2025, 9, 1),
    }
    segments_df = make_bookings_df(spark, *past_bookings, advance_booking).withColumn(
        "is_live", F.lit(True)
    )
    forecast_df = demand.forecast_route_demand(segments_df, date(2025, 10, 1))
    assert [
        seats for _, seats in values(forecast_df, "departure_month", "forecast_seats")
    ] == [1, 2, 1]


def test_price_response_recovers_known_effect_and_applies_it_to_untested_plan(spark):
    """Hub H1 raises its price by 20% for February's bill. Churn after that bill is 30% in H1 and 10% elsewhere."""
    january_df = spark.range(6000).selectExpr(
        "id",
        "'AA' client_code",
        "string(id) subscription_id",
        "if(id < 2000, 'H1', 'H2') hub",
        "if(id < 4000, 'A', 'B') base_product",
        "'USD' currency_native",
        "'MONTHLY' billing_period",
        "10 amount_native",
        "DATE '2025-01-01' recognition_month",
    )
    retained_df = january_df.where("id % 10 >= if(hub = 'H1', 3, 1)").withColumn(
        "recognition_month", F.lit(date(2025, 3, 1))
    )
    bills_df = january_df.union(
        january_df.withColumn("recognition_month", F.lit(date(2025, 2, 1)))
    ).union(retained_df)
    charges_df = bills_df.withColumn(
        "event_ts_utc", F.col("recognition_month").cast("timestamp_ntz")
    )
    start_ts = datetime(2024, 1, 1)
    increase_ts = datetime(2025, 1, 20)
    price_history_df = make_df(
        spark,
        "hub string, item_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, list_price bigint",
        [
            ("H1", "A", start_ts, increase_ts, 10),
            ("H1", "A", increase_ts, None, 12),
            ("H2", "A", start_ts, None, 10),
            ("H2", "B", start_ts, None, 10),
        ],
    ).selectExpr("*", "'USD' currency", "'MONTHLY' billing_period")

    decisions_df = price_response.renewal_decisions(charges_df, price_history_df)
    tested, untested = (
        price_response.price_response(decisions_df).sort("base_product").collect()
    )
    assert (tested.steady_bills, tested.raised_bills, untested.raised_bills) == (
        2000,
        2000,
        0,
    )
    assert (
        tested.baseline_churn,
        tested.churn_uplift,
        untested.churn_uplift,
    ) == pytest.approx((0.1, 0.1, 0.1))
    assert tested.revenue_effect == pytest.approx(1.1 * 0.8 / 0.9 - 1)
