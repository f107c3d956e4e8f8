"""Tests for the models against exact solutions, injected patterns and held-out data."""

import collections
import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models import demand, fulfillment_days, low_stock_risk, segments
from orderloom.models.evaluation import ERRORS, PREDICTIONS
from orderloom.models.load_anomalies import score_load_anomalies
from orderloom.models.reorder_levels import recommend_reorder_levels
from orderloom.operators.validation import check_rows
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.tables import flag_extra_cells, fact_orders
from tests.support import (
    NOON,
    assert_same_rows,
    cells,
    day,
    order,
    create_orders_df,
    collect_sorted_rows,
    table,
)

TRAINING_CUTOFF = datetime.date(2025, 10, 1)
FORECAST_START = datetime.date(2025, 12, 1)


@pytest.fixture
def orders(spark, sample_data):
    return fact_orders(spark, sample_data)


def test_fulfillment_model_beats_mean_baseline_and_scores_holdout(
    spark, orders, location
):
    snapshot = fulfillment_days.train(orders, TRAINING_CUTOFF, location)
    predictions_pdf = snapshot.read(PREDICTIONS).toPandas()
    metrics = snapshot.read(ERRORS).first()

    is_training = F.col("order_date") < TRAINING_CUTOFF
    training_mean = orders.where(is_training).agg(F.avg("fulfillment_days")).first()[0]
    assert metrics.scored_rows == orders.where(~is_training).count()
    assert metrics.baseline_error == pytest.approx(
        ((predictions_pdf.actual_days - training_mean) ** 2).mean()
    )
    assert metrics.model_error == pytest.approx(
        ((predictions_pdf.actual_days - predictions_pdf.predicted_days) ** 2).mean()
    )
    assert metrics.model_error < 0.9 * metrics.baseline_error

    loaded_model = fulfillment_days.load(Snapshot(spark, location))
    rescored_df = fulfillment_days.predict(
        loaded_model, orders.where(~is_training).drop("fulfillment_days")
    )
    columns = ("order_id", "predicted_days")
    assert_same_rows(
        collect_sorted_rows(rescored_df, *columns),
        collect_sorted_rows(snapshot.read(PREDICTIONS), *columns),
    )


@pytest.mark.parametrize("earlier_days, expected", [([], 0.0), ([2, 6], 4.0)])
def test_fulfillment_model_does_not_leak_holdout_labels(
    spark, location, earlier_days, expected
):
    training_orders = [
        order(f"A{days}", fulfillment_days=days) for days in earlier_days
    ]
    unseen_values = {"store_id": "new", "product_id": "new", "category": "new"}
    holdout_order = order(
        "B", order_date=TRAINING_CUTOFF, fulfillment_days=90, **unseen_values
    )
    snapshot = fulfillment_days.train(
        create_orders_df(spark, *training_orders, holdout_order),
        TRAINING_CUTOFF,
        location,
    )
    assert collect_sorted_rows(snapshot.read(PREDICTIONS)) == [("B", 90, expected)]


def test_risk_model_beats_base_rate_without_data_leakage(spark, orders, location):
    snapshot = low_stock_risk.train(orders, TRAINING_CUTOFF, location)
    predictions_df = snapshot.read(PREDICTIONS)
    metrics = snapshot.read(ERRORS).first()

    key_columns = ["store_id", "product_id", "order_date"]
    readings_pdf = (
        orders.toPandas()
        .sort_values([*key_columns, "order_id"])
        .groupby(key_columns)
        .tail(1)
    )
    readings_pdf["low"] = (
        readings_pdf.inventory_on_hand <= readings_pdf.reorder_level
    ).astype(float)
    readings_pdf[["label", "known_on"]] = readings_pdf.groupby(key_columns[:2])[
        ["low", "order_date"]
    ].shift(-1)
    scored_pdf = readings_pdf[readings_pdf.order_date >= TRAINING_CUTOFF].merge(
        predictions_df.toPandas(), "outer", key_columns
    )
    assert scored_pdf.label.equals(scored_pdf.next_low.astype(float))
    base_rate = readings_pdf.dropna().query("known_on < @TRAINING_CUTOFF").label.mean()
    assert metrics.scored_rows == scored_pdf.label.count() > 1000
    assert metrics.model_error == pytest.approx(
        ((scored_pdf.risk - scored_pdf.label) ** 2).mean()
    )
    assert metrics.baseline_error == pytest.approx(
        ((base_rate - scored_pdf.label) ** 2).mean()
    )
    assert metrics.model_error < 0.85 * metrics.baseline_error
    assert all(
        0 <= risk <= 1 for (risk,) in collect_sorted_rows(predictions_df, "risk")
    )

    as_of_filter = F.col("order_date") <= TRAINING_CUTOFF + datetime.timedelta(days=20)
    loaded_model = low_stock_risk.load(Snapshot(spark, location))
    point_in_time_df = low_stock_risk.predict(loaded_model, orders.where(as_of_filter))
    assert_same_rows(
        point_in_time_df.where(F.col("order_date") >= TRAINING_CUTOFF)
        .drop("next_low")
        .collect(),
        predictions_df.where(as_of_filter).drop("next_low").collect(),
    )


def test_forecast_beats_long_run_mean_without_data_leakage(spark, large_data, location):
    orders_df = fact_orders(spark, large_data)
    weekly_units = collections.Counter()
    snapshot = demand.backtest(
        orders_df, FORECAST_START, location, weeks=4, baseline_weeks=100
    )

    daily_units_pdf = (
        orders_df.groupBy("product_id", "order_date").sum("quantity").toPandas()
    )
    for product, date, units in daily_units_pdf.itertuples(index=False):
        weekly_units[product, (date - FORECAST_START).days // 7] += units
    model_error = baseline_error = 0
    for product, week_start, actual, forecast in snapshot.read(PREDICTIONS).collect():
        assert actual == weekly_units[product, (week_start - FORECAST_START).days // 7]
        model_error += abs(forecast - actual)
        baseline_error += abs(
            sum(weekly_units[product, week] for week in range(-100, 0)) / 100 - actual
        )
    assert model_error < 0.9 * baseline_error
    metrics = snapshot.read(ERRORS).first()
    assert metrics.model_error / metrics.baseline_error == pytest.approx(
        model_error / baseline_error
    )

    history_df = orders_df.where(F.col("order_date") < FORECAST_START)
    history_only_forecast = demand.forecast(history_df, FORECAST_START, 4).collect()
    assert (
        len(history_only_forecast)
        == 4 * history_df.select("product_id").distinct().count()
    )
    assert_same_rows(
        history_only_forecast, snapshot.read(PREDICTIONS).drop("actual_units").collect()
    )


def test_forecast_handles_seasonality_and_short_history(spark):
    def forecast_units(history_weeks, units_at_lag):
        dates = {
            lag: FORECAST_START - datetime.timedelta(weeks=lag)
            for lag in range(1, history_weeks)
        }
        history = [
            order(f"A{lag}", order_date=date, quantity=units_at_lag(lag))
            for lag, date in dates.items()
        ]
        forecast_df = demand.forecast(
            create_orders_df(spark, *history), FORECAST_START, 2
        )
        return [row[-1] for row in collect_sorted_rows(forecast_df)]

    assert forecast_units(13, lambda _: 10) == pytest.approx([10, 10])
    seasonal_forecast = forecast_units(
        105, lambda lag: 30_000 if lag % 52 == 0 else 10_000
    )
    assert seasonal_forecast == pytest.approx([30_000, 10_000], rel=0.02)


def test_segments_are_converged_k_means_clusters_with_low_inertia(orders, location):
    counts_pdf = orders.groupBy("store_id", "category").count().toPandas()
    features_pdf = counts_pdf.pivot(
        index="store_id", columns="category", values="count"
    ).fillna(0)
    features_pdf = features_pdf.div(features_pdf.sum(axis=1), axis=0)

    snapshot = segments.segment_stores(orders, 5, location)

    stores_pdf = (
        snapshot.read(segments.SEGMENTS)
        .toPandas()
        .set_index("store_id")
        .loc[features_pdf.index]
    )
    centroids_pdf = features_pdf.groupby(stores_pdf.segment).mean()
    distances = np.linalg.norm(
        features_pdf.values[:, None] - centroids_pdf.values, axis=2
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]
    assert stores_pdf.distance.values == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (stores_pdf.distance**2).sum() < 0.6 * (
        (features_pdf - features_pdf.mean()) ** 2
    ).values.sum()
    for segment, category, share in snapshot.read(segments.CENTROIDS).collect():
        assert share == pytest.approx(centroids_pdf.loc[segment, category])


@pytest.mark.parametrize(
    "mixes, sizes", [(["ab", "aabb", "a", "aab"], [1, 1, 2]), (["a", "aa"], [2])]
)
def test_one_segment_per_category_mix_when_k_exceeds_distinct_mixes(
    spark, location, mixes, sizes
):
    rows = [
        order(f"{mix}{i}", store_id=mix, category=category)
        for mix in mixes
        for i, category in enumerate(mix)
    ]
    stores_df = segments.segment_stores(
        create_orders_df(spark, *rows), 5, location
    ).read(segments.SEGMENTS)
    segment_sizes = collections.Counter(
        collect_sorted_rows(stores_df, "segment", "distance")
    )
    assert sorted(segment_sizes) == [(segment, 0.0) for segment in range(len(sizes))]
    assert sorted(segment_sizes.values()) == sizes


def test_flags_only_loads_with_injected_anomalies(spark):
    rng, loads, rows = random.Random(6), [], []

    def add_load(sender, approx_rows, invalid_rate=0.03, price_factor=1):
        load_id = len(loads)
        loads.append(
            {"load_id": load_id, "batch_id": "b", "sender": sender, "received_at": NOON}
        )
        for line_no in range(int(approx_rows * rng.uniform(0.8, 1.2))):
            product = rng.randint(1, 9)
            row = cells(
                f"A{line_no}",
                product_id=str(product),
                unit_price=f"{product**2 * price_factor * rng.uniform(0.9, 1.1):.2f}",
                quantity="?" if rng.random() < invalid_rate else "1",
            )
            rows.append(row | {"load_id": load_id, "line_no": line_no})
        return load_id

    for _ in range(15):
        add_load("small and careful", 20)
        add_load("large and sloppy", 200, invalid_rate=0.4)
    add_load(None, 60)
    expected_anomalies = {
        add_load("small and careful", 200): "volume",
        add_load("large and sloppy", 0): "volume",
        add_load("small and careful", 20, invalid_rate=0.8): "invalid",
        add_load("small and careful", 20, price_factor=100): "price",
    }

    checked_df = check_rows(flag_extra_cells(table(spark, "order_rows", rows)))
    scores = score_load_anomalies(
        table(spark, "order_loads", loads), checked_df, 4.0
    ).collect()

    assert len(scores) == len(loads)
    assert {
        row.load_id: row.main_signal for row in scores if row.is_anomaly
    } == expected_anomalies


def test_reorder_model_estimates_lead_time_from_sparse_readings(spark):
    rng = random.Random(9)
    lead_times = {"near": 6, "far": 25}
    rows = []
    for store, lead_time in lead_times.items():
        for product in range(1500):
            gap_days = rng.randint(8, 90)
            key_fields = {"store_id": store, "product_id": str(product)}
            is_restocked = rng.random() > (1 - 1 / lead_time) ** gap_days
            for day_number, stock in (
                (1, 2),
                (1 + gap_days, 30 if is_restocked else 1),
            ):
                reading = {"order_date": day(day_number), "inventory_on_hand": stock}
                rows.append(order(f"A{len(rows)}", **key_fields, **reading))
    recommendations_df = recommend_reorder_levels(
        create_orders_df(spark, *rows), day(100), 100, 0.95
    )
    estimated_lead_times = dict(
        collect_sorted_rows(
            recommendations_df.groupBy("store_id").avg("replenishment_days")
        )
    )
    assert estimated_lead_times == pytest.approx(lead_times, rel=0.25)


def test_reorder_model_estimates_store_lead_times_and_meets_service_level(spark):
    rng = np.random.default_rng(8)
    lead_times = {"near": 2, "far": 8}
    demand_rates = {"slow": 1, "fast": 6}
    rows = []
    for store, lead_time in lead_times.items():
        for product, rate in demand_rates.items():
            stock = 20
            for day_number in range(1, 701):
                units_sold = int(rng.poisson(rate))
                stock = (
                    20
                    if stock <= 10 and rng.random() < 1 / lead_time
                    else max(stock - units_sold, 0)
                )
                reading = {
                    "quantity": units_sold,
                    "inventory_on_hand": stock,
                    "reorder_level": 10,
                }
                key_fields = {
                    "store_id": store,
                    "product_id": product,
                    "order_date": day(day_number),
                }
                rows.append(order(f"A{len(rows)}", **key_fields, **reading))
    rows.append(order("ahead", order_date=day(4000)))

    recommendations = recommend_reorder_levels(
        create_orders_df(spark, *rows), day(700), 700, 0.95
    ).collect()

    assert len(recommendations) == 4
    for row in recommendations:
        lead_time = lead_times[row.store_id]
        rate = demand_rates[row.product_id]
        assert row.daily_demand == pytest.approx(rate, rel=0.1)
        assert row.replenishment_days == pytest.approx(lead_time, rel=0.25)
        assert row.level_change == row.advised_level - 10
        simulated_demand = rng.poisson(rate * rng.geometric(1 / lead_time, 5000))
        assert 0.88 < np.mean(simulated_demand <= row.advised_level) < 0.995
