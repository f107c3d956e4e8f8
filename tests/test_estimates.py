"""Test sketch estimates and samples against exact results."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from orderloom.operators import rejects, sketches
from orderloom.plans import sales
from orderloom.sources.tables import fact_orders, quality_rejects
from tests.support import order, create_orders_df, collect_sorted_rows, table


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_assortment_estimates_are_within_tolerance(spark, data_dir):
    products_by_group = collections.defaultdict(list)
    for row in fact_orders(spark, data_dir).collect():
        for period in (row.order_date.isoformat()[:7], "ALL"):
            products_by_group[row.store_id, period].append(row.product_id)

    estimates = sales.approx_assortment_counts(spark, data_dir).collect()

    assert sorted((row.store_id, row.period) for row in estimates) == sorted(
        products_by_group
    )
    for row in estimates:
        products = products_by_group[row.store_id, row.period]
        assert row.orders == len(products)
        assert row.approx_products == pytest.approx(len(set(products)), rel=0.05, abs=2)


def test_assortment_sketches_from_separate_runs_are_mergeable(spark):
    def build_sketch(start, end):
        orders_df = spark.range(start, end).selectExpr(
            "'north' AS store_id",
            "DATE '2025-01-01' AS order_date",
            "string(id) AS product_id",
        )
        return sketches.monthly_assortment_sketches(orders_df)

    counts = sketches.assortment_counts(
        build_sketch(0, 60_000).union(build_sketch(40_000, 100_000))
    ).collect()
    assert [row.approx_products for row in counts] == [
        pytest.approx(100_000, rel=0.03)
    ] * 2


def test_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    values_by_category = collections.defaultdict(list)
    for row in fact_orders(spark, data_dir).collect():
        values_by_category[row.category].append(row.quantity * row.unit_price)

    estimates = sales.approx_order_value_quantiles(spark, data_dir).collect()

    assert len(estimates) == 3 * len(values_by_category)
    for row in estimates:
        sorted_values = sorted(values_by_category[row.category])
        index = math.ceil(len(sorted_values) * row.percentile / 100) - 1
        tolerance = len(sorted_values) // 200 + 1
        assert row.orders == len(sorted_values)
        assert (
            row.approx_value
            in sorted_values[max(index - tolerance, 0) : index + tolerance + 1]
        )


def test_quantile_beyond_double_precision_is_exact(spark):
    large_order = order("A", quantity=2**31 - 1, unit_price="9999999999.99")
    estimate = sketches.order_value_quantiles(
        create_orders_df(spark, large_order), [50]
    ).first()
    assert estimate.approx_value == large_order["quantity"] * large_order["unit_price"]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 300_000
    orders_df = spark.range(total, numPartitions=12).selectExpr(
        "concat('\"s\\\\', id % 2) AS store_id",
        "string(if(id % 3 = 0, floor(sqrt(id)), -id)) AS product_id",
    )
    counts = (
        orders_df.groupBy("store_id", "product_id")
        .count()
        .filter("count > 1")
        .collect()
    )
    exact_counts = {(store, product): count for store, product, count in counts}

    estimates = {
        (s, p): count
        for s, p, count in sketches.busiest_pairs(orders_df, 1 / 2000).collect()
    }

    heavy_hitters = {
        pair for pair, count in exact_counts.items() if count >= total / 2000
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= total / 4000
        assert abs(estimate - exact_counts[pair]) <= total / 4000


def test_overlap_is_within_tolerance_for_large_month_and_exact_for_small_month(spark):
    orders_df = spark.range(0, 600_000, 3).selectExpr("string(id) AS order_id")
    large_month_df = spark.range(300_000).selectExpr(
        "string(id % 150000)", "TIMESTAMP_NTZ '2026-01-31 23:59'"
    )
    small_month_df = spark.range(30).selectExpr(
        "string(id)", "TIMESTAMP_NTZ '2026-02-01 00:00'"
    )
    updates_df = large_month_df.union(small_month_df).toDF("order_id", "received_at")

    january, february = collect_sorted_rows(
        sketches.update_overlap(orders_df, updates_df)
    )

    assert january[1:] == pytest.approx((150_000, 50_000), abs=0.015 * 150_000)
    assert february[1:] == (30, 10)
    # IDs are not sampled, so even a few matches in a large month are counted exactly.
    assert (
        collect_sorted_rows(sketches.update_overlap(orders_df.limit(7), updates_df))[0][
            2
        ]
        == 7
    )


def test_review_sample_has_expected_size_and_is_deterministic(spark, data_dir):
    rejects_df = quality_rejects(spark, data_dir)
    candidates = collections.defaultdict(collections.Counter)
    for row in rejects_df.collect():
        for reason in set(row.reasons.split(",")) - {""}:
            candidates[reason][tuple(row)] += 1

    sample = collect_sorted_rows(rejects.reject_review_sample(rejects_df, 25, seed=1))

    assert {row[0] for row in sample} == set(candidates)
    for reason, row_counts in candidates.items():
        sampled_rows = [row for row in sample if row[0] == reason]
        size = min(25, row_counts.total())
        assert [row[1:3] for row in sampled_rows] == [
            (n + 1, row_counts.total()) for n in range(size)
        ]
        assert collections.Counter(row[3:] for row in sampled_rows) <= row_counts
    assert (
        collect_sorted_rows(
            rejects.reject_review_sample(rejects_df.repartition(5), 25, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(rejects.reject_review_sample(rejects_df, 25, seed=2))
        != sample
    )


def test_duplicate_rejects_are_sampled_with_equal_probability(spark):
    reasons = ",".join(f"code{number}" for number in range(300))
    order_ids = ["copy"] * 60 + [f"single{number}" for number in range(140)]
    rows = [
        {"batch_id": "b", "order_id": order_id, "reasons": reasons}
        for order_id in order_ids
    ]
    sample_df = rejects.reject_review_sample(
        table(spark, "quality_rejects", rows), 25, seed=0
    )
    duplicate_fraction = sample_df.agg(
        F.avg((F.col("order_id") == "copy").cast("int"))
    ).first()[0]
    assert duplicate_fraction == pytest.approx(0.3, abs=0.02)
