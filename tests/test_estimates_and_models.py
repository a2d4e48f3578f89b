"""Test approximate aggregations against their error bounds, and model accuracy on held-out data."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from salesmart.analytics.estimates import order_value_quantiles
from salesmart.analytics.jobs import (
    approx_distinct_customers,
    approx_order_value_quantiles,
)
from salesmart.learning import late_shipments, segments
from salesmart.learning.demand import forecast_orders
from salesmart.learning.jobs import (
    customer_segments,
    late_shipment_model,
    territory_order_forecast,
)
from salesmart.sources.extracts import ExtractSource
from salesmart.sql import prepend_ctes
from tests.support import run_duckdb, rows


@pytest.fixture(params=["small_extracts", "medium_extracts", "awkward_extracts"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_exact_results(folder, query):
    return run_duckdb(folder, prepend_ctes(query)).fetchall()


def test_approx_distinct_customers_are_within_five_percent(spark, folder):
    query = """SELECT label, count(*), count(DISTINCT customerid)
               FROM (SELECT *, unnest([strftime(orderdate, '%Y-%m'), strftime(orderdate, '%Y'), 'all']) AS label
                     FROM current_headers) GROUP BY 1 ORDER BY 1"""
    for estimate, exact in zip(
        rows(approx_distinct_customers(spark, folder)),
        fetch_exact_results(folder, query),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert abs(estimate[2] - exact[2]) <= max(2, 0.05 * exact[2])


def test_quantiles_are_order_values_within_one_percent_rank_error(spark, folder):
    query = """SELECT territoryid, year(orderdate), count(*), list(totaldue) FROM current_headers
               WHERE territoryid IS NOT NULL AND totaldue IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    estimates = rows(approx_order_value_quantiles(spark, folder))
    for estimate, (*group, totals) in zip(
        estimates, fetch_exact_results(folder, query), strict=True
    ):
        assert list(estimate[:3]) == group
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in totals
            assert sum(total <= value for total in totals) >= (quantile - 0.01) * len(
                totals
            )
            assert sum(total < value for total in totals) <= (quantile + 0.01) * len(
                totals
            )


def test_quantiles_preserve_decimal_precision_for_large_orders(table):
    totals = [Decimal("12345678901234.5678"), Decimal("999999999999999.9999")]
    orders = [
        (territory, datetime(2024, 1, 1), total)
        for territory, total in enumerate(totals)
    ]
    headers = table(
        "territoryid bigint, orderdate timestamp_ntz, totaldue decimal(19,4)", *orders
    )
    assert rows(order_value_quantiles(lambda _: headers), "p50", "p90", "p99") == [
        (total,) * 3 for total in totals
    ]


def test_segments_explain_half_the_variance_and_converge(spark, folder):
    query = """SELECT customerid, DATE '2025-01-01' - max(orderdate)::DATE, count(*), coalesce(sum(totaldue), 0)
               FROM current_headers GROUP BY 1 ORDER BY 1"""
    result = rows(customer_segments(spark, folder))
    assert [row[:4] for row in result] == fetch_exact_results(folder, query)

    _, recency, order_counts, spend, labels = np.array(result, dtype=float).T
    features = np.column_stack([recency, np.log(order_counts), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


@pytest.mark.parametrize("customers", [0, 1, 4])
def test_segmentation_handles_identical_customer_profiles(table, store, customers):
    schema = "customerid bigint, recency_days int, order_count bigint, total_spent decimal(38,4)"
    profiles = table(
        schema, *[(customer_id, 3, 3, -5) for customer_id in range(customers)]
    )
    segments.fit_segments(profiles, store)
    assert (
        rows(segments.assign_segments(profiles, store), "segment") == [(0,)] * customers
    )


def test_late_shipment_brier_score_meets_ship_method_baseline(spark, folder):
    query = """WITH shipped AS (
                   SELECT *, shipdate::DATE > duedate::DATE AS late, orderdate < DATE '2024-07-01' AS past
                   FROM current_headers WHERE shipdate IS NOT NULL)
               SELECT salesorderid, late, coalesce(avg(late::INT) FILTER (past) OVER (PARTITION BY shipmethodid),
                                                   avg(late::INT) FILTER (past) OVER ())
               FROM shipped QUALIFY NOT past ORDER BY 1"""
    scored = rows(late_shipment_model(spark, folder))
    baseline = fetch_exact_results(folder, query)
    assert [row[:2] for row in scored] == [row[:2] for row in baseline]
    assert all(0 <= probability <= 1 for _, _, probability in scored)
    brier, baseline_brier = (
        np.mean([(prob - late) ** 2 for _, late, prob in result])
        for result in (scored, baseline)
    )
    assert brier <= baseline_brier + (0.05 if len(scored) < 500 else 0)


def test_scoring_avoids_target_leakage_and_handles_unseen_values(shop, tmp_path):
    shop.order(1)
    shop.order(2, shipmethodid=99, territoryid=None, onlineorderflag=None, subtotal=-1)
    shop.order(
        3,
        shipmethodid=99,
        territoryid=None,
        onlineorderflag=None,
        subtotal=-1,
        shipdate=datetime(2025, 1, 1),
    )
    orders = late_shipments.add_late_label(shop.extracts().current("salesorderheader"))
    late_shipments.train(orders.filter("salesorderid = 1"), str(tmp_path / "model"))
    _, on_time, late = rows(
        late_shipments.score(orders, str(tmp_path / "model")),
        "salesorderid",
        "late_probability",
    )
    assert 0 < on_time[1] == late[1] < 1


@pytest.mark.parametrize("extracts", ["small_extracts", "medium_extracts"])
def test_forecast_beats_trailing_twelve_month_mean(spark, request, extracts):
    forecast = rows(territory_order_forecast(spark, request.getfixturevalue(extracts)))
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() <= abs(baseline - actual).sum()


def assert_near_baseline(forecast):
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert abs(predicted - actual).sum() <= 1.25 * abs(baseline - actual).sum() + len(
        forecast
    )


def test_forecast_actual_and_baseline_orders_match_sql(spark, folder):
    query = """SELECT territoryid, month_start, count(*) FILTER (date_trunc('month', orderdate) = month_start),
                      count(*) FILTER (orderdate >= DATE '2023-10-01' AND orderdate < DATE '2024-10-01') / 12
               FROM current_headers, (SELECT make_date(2024, n, 1) AS month_start FROM range(10, 13) t(n))
               WHERE territoryid IS NOT NULL GROUP BY 1, 2 HAVING min(orderdate) < DATE '2024-10-01' ORDER BY 1, 2"""
    forecast = rows(territory_order_forecast(spark, folder))
    assert [row[:4] for row in forecast] == fetch_exact_results(folder, query)
    assert_near_baseline(forecast)


@pytest.mark.parametrize(
    "stray",
    [
        datetime(2019, 12, 31),
        datetime(2018, 1, 15),
        datetime(1970, 10, 1),
        datetime.min,
    ],
)
def test_forecast_is_robust_to_an_old_outlier_order(
    spark, table, medium_extracts, stray
):
    headers = (
        ExtractSource(spark, medium_extracts)
        .current("salesorderheader")
        .select("territoryid", "orderdate")
    )
    headers = headers.union(
        table("territoryid bigint, orderdate timestamp_ntz", (1, stray))
    )
    assert_near_baseline(rows(forecast_orders(headers, date(2024, 10, 1))))


def test_forecast_fits_trend_and_seasonality_and_ignores_spikes_and_future_data(table):
    def demand(year, month):
        return round(
            500 * 1.02 ** (12 * (year - 2021) + month) * (2 if month == 12 else 1)
        )

    years = range(2021, 2025)
    order_counts = [
        (1, datetime(year, month, 5), demand(year, month))
        for year in years
        for month in range(1, 13)
    ]
    order_counts += [
        (1, datetime(2024, 8, 9), 5000),
        (2, datetime(2024, 11, 1), 9),
        (None, datetime(2024, 1, 1), 9),
    ]
    headers = table("territoryid bigint, orderdate timestamp_ntz, n int", *order_counts)
    headers = headers.withColumn("n", explode(sequence(lit(1), "n")))

    forecast = rows(
        forecast_orders(headers, date(2024, 10, 1)), "month_start", "forecast_orders"
    )
    expected = [demand(2024, month) for month in (10, 11, 12)]
    assert [orders for _, orders in forecast] == pytest.approx(expected, rel=0.03)
    history_only_forecast = forecast_orders(
        headers.filter("orderdate < '2024-10-01'"), date(2024, 10, 1)
    )
    assert rows(history_only_forecast, "month_start", "forecast_orders") == forecast
