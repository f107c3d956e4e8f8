"""Weekly demand estimates per store and product, and chain-wide demand forecasts."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import weeks_since
from orderloom.functions.measures import sum_or_zero
from orderloom.models.evaluation import (
    ERRORS,
    MEAN_ABSOLUTE,
    PREDICTIONS,
    build_error_report,
)
from orderloom.operators.joins import join_summary
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft, Snapshot

_WEEKS_PER_YEAR = 52
# Year-over-year growth is measured over the trailing half year and clamped to the limits below.
_GROWTH_WEEKS = 26
_GROWTH_LIMITS = (0.5, 2.0)
# Average a new product's sales over at least this many weeks so one early sale cannot inflate its rate.
_MIN_WEEKS = 8
# Prior strength: the sales volume at which a ratio gets the same weight as its parent-level ratio.
_GROUP_PRIOR_UNITS = 100
_PRODUCT_PRIOR_UNITS = 300


def smoothed_weekly_demand(
    orders: DataFrame, start_date: datetime.date, end_date: datetime.date, alpha: float
) -> DataFrame:
    """Estimate weekly demand per store and product using Croston's method for intermittent demand.

    Demand size and the interval between weeks with sales are exponentially smoothed separately,
    with smoothing factor `alpha`. Each collected array has at most one entry per week.
    """
    week = (weeks_since(start_date, F.col("order_date")) + 1).alias("week")
    weekly_sales = (
        orders.filter(F.col("order_date").between(start_date, end_date))
        .groupBy(*STORE_PRODUCT_KEY, week)
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("units") > 0)
    )
    sales_history = weekly_sales.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sales")
    )

    def build_state(sale: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            sale["week"].alias("week"),
            size.cast("double").alias("size"),
            interval.cast("double").alias("interval"),
        )

    def update_state(state: Column, sale: Column) -> Column:
        size = (1 - alpha) * state["size"] + alpha * sale["units"]
        interval = (1 - alpha) * state["interval"] + alpha * (
            sale["week"] - state["week"]
        )
        return build_state(sale, size, interval)

    first_sale = F.col("sales")[0]
    remaining_sales = F.slice("sales", 2, F.size("sales"))
    final_state = F.aggregate(
        remaining_sales,
        build_state(first_sale, first_sale["units"], first_sale["week"]),
        update_state,
    )
    return sales_history.withColumn("final", final_state).select(
        *STORE_PRODUCT_KEY,
        F.size("sales").cast("bigint").alias("sale_weeks"),
        F.col("final.size").alias("demand_size"),
        F.col("final.interval").alias("demand_interval"),
        (F.col("final.size") / F.col("final.interval")).alias("weekly_demand"),
    )


def forecast(orders: DataFrame, start: datetime.date, weeks: int) -> DataFrame:
    """Return weekly `forecast_units` per product from `start`, using only earlier orders.

    The forecast is the product's mean weekly sales over the last year, times chain-wide
    year-over-year growth, times a seasonal index from the same weeks a year ago. Product-level
    seasonality is noisy, so the index is shrunk toward the category index, which is in turn shrunk
    toward the chain index. With less than a year of history, the index is 1.
    """
    if not 1 <= weeks <= _WEEKS_PER_YEAR:
        raise ValueError(f"Can forecast 1 to {_WEEKS_PER_YEAR} weeks, not {weeks}")
    products = materialize(_build_product_history(orders, start, weeks))
    chain_totals = products.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("in_season", "expected", "now", "then")
        ),
        F.array(*(sum_or_zero(F.col("season")[week]) for week in range(weeks))).alias(
            "season"
        ),
    ).first()
    growth = _smoothed_ratio(
        chain_totals.now, chain_totals.then, 1.0, _GROUP_PRIOR_UNITS
    )
    growth = min(max(growth, _GROWTH_LIMITS[0]), _GROWTH_LIMITS[1])
    week_factors = [
        growth
        * _smoothed_ratio(
            units, chain_totals.in_season / weeks, 1.0, _GROUP_PRIOR_UNITS
        )
        for units in chain_totals.season
    ]

    chain_index = _smoothed_ratio(
        chain_totals.in_season, chain_totals.expected, 1.0, _GROUP_PRIOR_UNITS
    )
    category_index = _smoothed_ratio(
        F.sum("in_season"), F.sum("expected"), chain_index, _GROUP_PRIOR_UNITS
    )
    categories = products.groupBy("category").agg(
        category_index.alias("category_index")
    )
    product_index = _smoothed_ratio(
        F.col("in_season"),
        F.col("expected"),
        F.col("category_index"),
        _PRODUCT_PRIOR_UNITS,
    )
    return (
        join_summary(products, categories, ["category"])
        .select("*", F.posexplode(F.lit(week_factors)).alias("week", "factor"))
        .select(
            "product_id",
            _week_start(start, F.col("week")),
            (F.col("level") * product_index * F.col("factor")).alias("forecast_units"),
        )
    )


def backtest(
    orders: DataFrame,
    start: datetime.date,
    location: str,
    weeks: int = 4,
    baseline_weeks: int = _WEEKS_PER_YEAR,
) -> Snapshot:
    """Backtest the forecast from `start` and publish predictions, actuals and an error report.

    The baseline is each product's mean weekly sales over the preceding `baseline_weeks`.
    """
    week = weeks_since(start, F.col("order_date"))
    actuals = (
        orders.filter(F.col("order_date") >= start)
        .filter(week < weeks)
        .groupBy("product_id", _week_start(start, week))
        .agg(F.sum("quantity").alias("actual_units"))
    )
    baseline_means = (
        orders.filter(week.between(-baseline_weeks, -1))
        .groupBy("product_id")
        .agg((F.sum("quantity") / baseline_weeks).alias("mean_units"))
    )
    predictions = (
        forecast(orders, start, weeks)
        .join(actuals, ["product_id", "week_start"], "left")
        .select("product_id", "week_start", "actual_units", "forecast_units")
        .fillna(0, ["actual_units"])
    )
    with Draft(orders.sparkSession, location) as draft:
        evaluation_df = draft.write(PREDICTIONS, predictions).join(
            baseline_means, "product_id", "left"
        )
        baseline = F.coalesce("mean_units", F.lit(0.0))
        errors = build_error_report(
            evaluation_df, MEAN_ABSOLUTE, "actual_units", "forecast_units", baseline
        )
        draft.write(ERRORS, errors)
    return draft


def _build_product_history(
    orders: DataFrame, start: datetime.date, weeks: int
) -> DataFrame:
    """Return each product's most frequent category, demand level, and seasonality and growth inputs."""

    def sum_units(first_week: int, last_week: int) -> Column:
        return sum_or_zero(
            F.when(F.col("week").between(first_week, last_week), F.col("units"))
        )

    weekly_sales = (
        orders.filter(F.col("order_date") < start)
        .groupBy(
            "product_id",
            "category",
            weeks_since(start, F.col("order_date")).alias("week"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    age_weeks = -F.min("week")
    level = sum_units(-_WEEKS_PER_YEAR, -1) / F.least(
        F.greatest(age_weeks, F.lit(_MIN_WEEKS)), F.lit(_WEEKS_PER_YEAR)
    )
    # A product contributes to an estimate only if it was on sale for the entire lookback period.
    has_season_history = age_weeks >= _WEEKS_PER_YEAR
    has_growth_history = age_weeks >= _WEEKS_PER_YEAR + _GROWTH_WEEKS
    seasonal_units = F.array(
        *(
            sum_units(week - _WEEKS_PER_YEAR, week - _WEEKS_PER_YEAR)
            for week in range(weeks)
        )
    )
    return weekly_sales.groupBy("product_id").agg(
        F.mode("category", deterministic=True).alias("category"),
        level.alias("level"),
        F.when(has_season_history, seasonal_units).alias("season"),
        F.when(
            has_season_history, sum_units(-_WEEKS_PER_YEAR, weeks - 1 - _WEEKS_PER_YEAR)
        )
        .otherwise(0)
        .alias("in_season"),
        F.when(has_season_history, level * weeks).otherwise(0).alias("expected"),
        F.when(has_growth_history, sum_units(-_GROWTH_WEEKS, -1)).alias("now"),
        F.when(
            has_growth_history,
            sum_units(-_GROWTH_WEEKS - _WEEKS_PER_YEAR, -1 - _WEEKS_PER_YEAR),
        ).alias("then"),
    )


def _smoothed_ratio(
    observed: Column | float,
    expected: Column | float,
    prior: Column | float,
    prior_units: int,
) -> Column | float:
    """Return the ratio of observed to expected units, shrunk toward `prior` at low volumes."""
    return (observed + prior * prior_units) / (expected + prior_units)


def _week_start(start: datetime.date, week: Column) -> Column:
    return F.date_add(F.lit(start), week * 7).alias("week_start")
