"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

from fareloom.operators.bookings import traffic
from fareloom.operators.revenue import estimates
from fareloom.queries import bookings, expected, revenue
from tests.support import compare
from tests.support.feeds import values


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def assert_quantiles_within_tolerance(row, amounts):
    amounts = sorted(amounts)
    assert row.fact_rows == len(amounts)
    for percentile in (10, 50, 90, 99):
        min_rank = bisect_left(amounts, row[f"p{percentile}"]) + 1
        max_rank = bisect_right(amounts, row[f"p{percentile}"])
        rank_tolerance = len(amounts) / 100 + 1
        assert min_rank <= max_rank, "the estimate is not a value that occurs"
        assert (
            min_rank - rank_tolerance
            <= percentile * len(amounts) / 100
            <= max_rank + rank_tolerance
        )


def test_route_estimates_count_empty_strings_and_skip_nulls(spark, awkward_store):
    exact_counts = {
        row[:3]: row[3:]
        for row in compare.connect(awkward_store)
        .sql(expected.sql("bookings_build"))
        .fetchall()
    }
    routes = bookings.route_summary_approx(spark, awkward_store).collect()
    assert {row[:3]: row.segments for row in routes} == {
        route: counts[0] for route, counts in exact_counts.items()
    }
    for row in routes:
        assert_close(row.bookings, exact_counts[row[:3]][1])
        assert_close(row.passengers, exact_counts[row[:3]][2])


def test_high_cardinality_route_estimates_are_unaffected_by_duplicates_or_partitioning(
    spark,
):
    column_exprs = [
        "'S' source_system",
        "'A' origin",
        "'B' destination",
        "string(id) booking_id",
        "string(id % 9000) passenger_name",
    ]
    bookings_df = spark.range(200_000, numPartitions=1).selectExpr(*column_exprs)
    baseline = traffic.route_summary_approx(bookings_df).first()
    duplicated = traffic.route_summary_approx(
        bookings_df.union(bookings_df).repartition(50)
    ).first()
    assert_close(baseline.bookings, 200_000)
    assert_close(baseline.passengers, 9000)
    assert (duplicated.segments, duplicated.bookings, duplicated.passengers) == (
        400_000,
        baseline.bookings,
        baseline.passengers,
    )


def test_estimates_paying_subscriptions_per_month_and_trailing_year(
    spark, sample_store
):
    renewals = compare.connect(sample_store).sql(expected.sql("renewal_recognition"))
    monthly_subscriptions = {}
    for tenant, month, subscription_id in renewals.select(
        "client_code, recognition_month, subscription_id"
    ).fetchall():
        if None not in (tenant, month, subscription_id):
            monthly_subscriptions.setdefault(
                (tenant, month.year * 12 + month.month), []
            ).append(subscription_id)

    rows = revenue.paying_subscriptions_approx(spark, sample_store).collect()
    assert len(rows) == len(monthly_subscriptions)
    for tenant, month, renewal_count, month_estimate, year_estimate in rows:
        trailing_months = [
            monthly_subscriptions.get(
                (tenant, month.year * 12 + month.month - offset), []
            )
            for offset in range(12)
        ]
        assert renewal_count == len(trailing_months[0])
        assert_close(month_estimate, len(set(trailing_months[0])))
        assert_close(year_estimate, len(set().union(*trailing_months)))


def test_estimates_quantiles_per_tenant_and_billing_period(spark, awkward_store):
    fact_table = (
        compare.connect(awkward_store)
        .sql(expected.sql("fct_mrr_alloc"))
        .filter("mrr_eur IS NOT NULL")
    )
    amounts_by_group = {
        row[:2]: row[2]
        for row in fact_table.aggregate(
            "client_code, billing_period, list(mrr_eur)"
        ).fetchall()
    }
    rows = revenue.charge_quantiles_approx(spark, awkward_store).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        assert_quantiles_within_tolerance(row, amounts_by_group[row[:2]])


def test_quantiles_preserve_decimal_values_beyond_double_precision(spark):
    amount_expr = "CAST(CAST(hash(id) AS DECIMAL(10, 0)) * 1.000000000007 AS DECIMAL(38, 12)) mrr_eur"
    fact_df = spark.range(30_000).selectExpr(
        "string(NULL) client_code", "'MONTHLY' billing_period", amount_expr
    )
    assert_quantiles_within_tolerance(
        estimates.charge_quantiles(fact_df).first(), values(fact_df, "mrr_eur")
    )
