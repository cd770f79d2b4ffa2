"""Backtests of forecasts and scores against actual outcomes after the cutoff."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, now, when

from tallymill.functions.times import DAY, Period, instant, utc
from tallymill.models import churn, forecasts, segments, trends, void_risk
from tallymill.plans.data_folder import DataFolder
from tallymill.plans.estimates import queries
from tallymill.plans.registry import build_sql_statement
from tallymill.schemas import INVOICES, TENANTS, USAGE_EVENTS, WINDOW_TOTALS
from tests.support import make_dataframe, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(margins).mean() + 1) / 2


def test_usage_forecast_beats_zero_and_seasonal_naive_baselines(spark, data_dir):
    daily_rows = fetch_sql_rows(
        data_dir,
        """SELECT tenant_id, event_type, window_start::DATE, total_quantity FROM usage_aggregates
        WHERE window_duration = '1 day' AND abs(total_quantity) < 1e19""",
    )
    actual_by_key = {row[:3]: row[3] for row in daily_rows}
    cutoff = date(2024, 1, 8)
    active_series = {row[:2] for row in daily_rows if 1 <= (cutoff - row[2]).days <= 28}
    forecast = collect_sorted_rows(queries.forecast_daily_usage(spark, data_dir))
    assert [row[:3] for row in forecast] == sorted(
        (*series, cutoff + n * DAY) for series in active_series for n in range(14)
    )
    predicted = np.array([row[3] for row in forecast])
    actual = np.array([actual_by_key.get(row[:3], 0) for row in forecast])
    last_date_by_weekday = {
        day.weekday(): day for day in (cutoff - n * DAY for n in range(1, 8))
    }
    seasonal_naive = np.array(
        [
            actual_by_key.get((*row[:2], last_date_by_weekday[row[2].weekday()]), 0)
            for row in forecast
        ]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    squared_errors = [
        ((estimate - actual) ** 2).sum() for estimate in (predicted, 0, seasonal_naive)
    ]
    assert squared_errors[0] <= 0.95 * min(squared_errors[1:])


def test_bill_forecast_beats_run_rate_baseline_with_calibrated_interval(
    spark, data_dir
):
    bills = fetch_sql_rows(
        data_dir,
        f"""SELECT tenant_id,
            sum(if(day BETWEEN '2023-12-01' AND '2023-12-14', total_cents, 0))::BIGINT,
            sum(if(day BETWEEN '2023-12-01' AND '2023-12-31', total_cents, 0))::BIGINT
        FROM (SELECT *, window_start::DATE AS day FROM ({build_sql_statement("price_usage")}))
        GROUP BY 1 HAVING bool_or(day BETWEEN '2023-11-01' AND '2023-12-14') ORDER BY 1""",
    )
    forecast = collect_sorted_rows(queries.forecast_month_end_spend(spark, data_dir))
    assert [row[:2] for row in forecast] == [row[:2] for row in bills]
    spent, predicted, lower, upper = np.array([row[1:] for row in forecast]).T
    actual = np.array([row[2] for row in bills])
    assert ((lower <= predicted) & (predicted <= upper)).all()
    assert abs(predicted - actual).sum() <= abs(spent * 31 / 14 - actual).sum()
    assert 0.70 <= ((lower <= actual) & (actual <= upper)).mean() <= 0.92


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    tenants = fetch_sql_rows(
        data_dir,
        """SELECT tenant_id, count(DISTINCT day) FILTER (day BETWEEN -28 AND -1) AS active_days,
            NOT bool_or(day BETWEEN 0 AND 27)
        FROM (SELECT *, window_start::DATE - DATE '2023-12-25' AS day FROM usage_aggregates)
        WHERE window_duration = '1 day' GROUP BY 1 HAVING active_days > 0 ORDER BY 1""",
    )
    predictions = collect_sorted_rows(queries.predict_tenant_churn(spark, data_dir))
    assert [row[:2] for row in predictions] == [row[:2] for row in tenants]
    scores = [row[2] for row in predictions]
    churned = [row[2] for row in tenants]
    assert area_under_roc(scores, churned) >= 0.8
    assert abs(np.mean(scores) - np.mean(churned)) <= 0.05


def test_void_scores_meet_auc_threshold(spark, data_dir):
    holdout_rows = fetch_sql_rows(
        data_dir, "SELECT id, status FROM invoices WHERE period_start >= '2023-11-01'"
    )
    statuses = dict(holdout_rows)
    scores = dict(
        collect_sorted_rows(
            queries.predict_void_invoices(spark, data_dir), "id", "void_probability"
        )
    )
    assert scores.keys() == statuses.keys()
    labeled_ids = [
        invoice_id
        for invoice_id, status in statuses.items()
        if status in ("void", "finalized")
    ]
    voided = [statuses[invoice_id] == "void" for invoice_id in labeled_ids]
    assert (
        area_under_roc([scores[invoice_id] for invoice_id in labeled_ids], voided)
        >= 0.7
    )


def make_daily_aggregate(tenant, day, quantity=1.0):
    return (tenant, "api", "1 day", day, day + DAY, quantity, 1)


def test_usage_forecast_handles_constant_outlier_negative_and_invalid_series(spark):
    cutoff = utc(2024, 1, 8)
    quantities_by_tenant = {
        "steady": [10.0] * 56,
        "spiky": [1e9] + [10.0] * 55,
        "refunded": [-5.0] * 56,
        "": [math.nan, 1.8e19],
    }
    rows = [
        make_daily_aggregate(tenant, cutoff - days_ago * DAY, quantity)
        for tenant, quantities in quantities_by_tenant.items()
        for days_ago, quantity in enumerate(quantities, 1)
    ]
    forecast_df = forecasts.forecast_usage(
        make_dataframe(spark, WINDOW_TOTALS, rows), cutoff, horizon_days=1
    )
    assert dict(
        collect_sorted_rows(forecast_df, "tenant_id", "predicted_quantity")
    ) == {
        "steady": pytest.approx(10),
        "spiky": pytest.approx(10, abs=1),
        "refunded": 0,
    }


def test_bill_forecast_extrapolates_constant_charges_and_credits(spark):
    cutoff = utc(2023, 12, 15)
    daily_cents = {"": 0, "paying": 100, "refunded": -7}
    rows = [
        (t, cutoff - days_ago * DAY, cents)
        for t, cents in daily_cents.items()
        for days_ago in range(1, 90)
    ]
    priced_df = make_dataframe(
        spark, "tenant_id string, window_start timestamp, total_cents bigint", rows
    )
    forecast_df = forecasts.forecast_bills(priced_df, cutoff)
    expected = [
        (tenant, 14 * cents, 31 * cents) for tenant, cents in daily_cents.items()
    ]
    assert (
        collect_sorted_rows(forecast_df, "tenant_id", "spent_cents", "predicted_cents")
        == expected
    )


def test_churn_model_learns_from_permanently_inactive_tenants(spark):
    cutoff = utc(2023, 12, 25)
    inactive_days_by_tenant = {f"staying {n}": 0 for n in range(30)} | {
        f"gone {n}": n for n in range(10, 80)
    }
    rows = [
        make_daily_aggregate(tenant, cutoff - days_ago * DAY, math.nan)
        for tenant, inactive_days in inactive_days_by_tenant.items()
        for days_ago in range(inactive_days + 1, 90)
    ]
    predictions = collect_sorted_rows(
        churn.churn_scores(make_dataframe(spark, WINDOW_TOTALS, rows), cutoff)
    )
    assert (
        area_under_roc(
            [row[2] for row in predictions], ["gone" in row[0] for row in predictions]
        )
        == 1
    )


def test_void_risk_model_learns_from_malformed_line_items(spark):
    def make_invoice(invoice_id):
        start = utc(2023, 9 + invoice_id // 50)
        is_malformed = invoice_id % 5 == 0
        line_items, status = (
            ('{"no": "array"}', "void") if is_malformed else ("[]", "finalized")
        )
        return (
            invoice_id,
            f"t{invoice_id % 7}",
            start,
            start + DAY,
            0,
            line_items,
            status,
            start,
        )

    invoices_df = make_dataframe(
        spark, INVOICES, [make_invoice(invoice_id) for invoice_id in range(200)]
    )
    predictions = collect_sorted_rows(
        void_risk.score_void_risk(
            invoices_df, make_dataframe(spark, TENANTS, []), utc(2023, 11)
        )
    )
    assert (
        area_under_roc(
            [row[2] for row in predictions], [row[0] % 5 == 0 for row in predictions]
        )
        == 1
    )


def best_kmeans_cost(points, k, runs):
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segment_quality_is_close_to_reference_kmeans(spark, data_dir):
    tenants = fetch_sql_rows(
        data_dir,
        "SELECT tenant_id, list(hour(occurred_at)) FROM usage_events GROUP BY 1 "
        "HAVING count(*) >= 50 ORDER BY 1",
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in tenants]
    )
    result = collect_sorted_rows(queries.segment_tenants(spark, data_dir))
    assert [row[:2] for row in result] == [
        (tenant, len(hours)) for tenant, hours in tenants
    ]
    labels = np.array([row[2] for row in result])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels - 1]
    assert np.allclose(
        assigned_distances, [row[3] for row in result], rtol=0, atol=1e-10
    )
    assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.25 * best_kmeans_cost(
        profiles, 4, runs=10
    )


@pytest.mark.parametrize("profiles", [0, 1, 4])
def test_segmentation_handles_few_distinct_profiles(spark, profiles):
    event_times = [
        (str(tenant), utc(2024, 1, 1, tenant % profiles))
        for tenant in range(3 * profiles)
    ]
    rows = [
        {"tenant_id": tenant, "occurred_at": occurred_at}
        for tenant, occurred_at in event_times
    ]
    events_df = make_dataframe(spark, USAGE_EVENTS, rows)
    result = collect_sorted_rows(
        segments.segment_tenants(events_df, min_events=1), "segment", "distance"
    )
    assert result == [(i + 1, 0.0) for i in range(profiles) for _ in range(3)]


@pytest.mark.parametrize(
    "model", [forecasts.forecast_usage, forecasts.forecast_bills, churn.churn_scores]
)
def test_model_is_independent_of_future_data_and_row_order(spark, awkward_dir, model):
    data = DataFolder(spark, awkward_dir)
    cutoff = utc(2023, 12, 15)
    usage_df = (
        data.priced()
        if model is forecasts.forecast_bills
        else data.read("usage_aggregates")
    )
    history_df = usage_df.where(col("window_start") < instant(cutoff)).repartition(5)
    result = collect_sorted_rows(model(usage_df, cutoff))
    assert result and all(math.isfinite(row[-1]) for row in result)
    assert result == collect_sorted_rows(model(history_df, cutoff))


def test_void_score_is_independent_of_label_and_other_holdout_invoices(
    spark, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    cutoff = utc(2023, 11)
    invoices_df = data.read("invoices")
    is_holdout = col("period_start") >= instant(cutoff)
    masked_df = invoices_df.where(~is_holdout | (col("id") > 400)).withColumns(
        {
            "status": when(is_holdout, "draft").otherwise(col("status")),
            "created_at": now(),
        }
    )
    full_scores = collect_sorted_rows(
        void_risk.score_void_risk(invoices_df, data.read("tenants"), cutoff)
    )
    masked_scores = collect_sorted_rows(
        void_risk.score_void_risk(masked_df, data.read("tenants"), cutoff)
    )
    assert masked_scores and set(masked_scores) < set(full_scores)
    assert all(0 <= row[-1] <= 1 for row in full_scores)


def test_usage_trends_fit_constant_and_linear_series(spark):
    days = [utc(2024, 1) + timedelta(days=n) for n in range(10)]
    rows = [("flat", "api", "1 day", day, day + DAY, 9e18, 1) for day in days]
    rows += [
        ("rising", "api", "1 day", day, day + DAY, 0.5 * day.day, 1) for day in days
    ]
    trends_df = trends.usage_trends(
        make_dataframe(spark, WINDOW_TOTALS, rows), Period(days[0], days[-1] + DAY)
    )
    assert collect_sorted_rows(
        trends_df, "tenant_id", "slope_per_day", "fitted_last"
    ) == [
        ("flat", 0.0, pytest.approx(9e18)),
        ("rising", 0.5, 5.0),
    ]
