"""Analysis of rejected rows: reject reasons, resolution status and revenue impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import received_date, seconds_between
from orderloom.functions.measures import (
    as_money,
    ratio,
    revenue,
    sum_money,
    sum_or_zero,
)
from orderloom.functions.text import split_reasons
from orderloom.operators.joins import join_summary
from orderloom.operators.ordering import with_running_minima
from orderloom.operators.upsert import find_new_orders
from orderloom.operators.validation import (
    check_rows,
    is_accepted,
    load_counts,
    rejected_rows,
)
from orderloom.schemas import ORDER_COLUMNS, QUALITY_REJECTS
from orderloom.sources.scratch import materialize


def batch_lineage(orders: DataFrame, rejects: DataFrame) -> DataFrame:
    """Summarize the currently stored orders and rejects by source batch."""
    order_stats = orders.groupBy("batch_id").agg(
        F.count("*").alias("stored_orders"),
        F.sum(revenue()).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    reject_counts = rejects.groupBy("batch_id").agg(F.count("*").alias("reject_rows"))
    return (
        order_stats.join(reject_counts, "batch_id", "full")
        .withColumn("revenue", as_money(F.col("revenue")))
        .fillna(0, ["stored_orders", "reject_rows"])
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Count rejects, affected batches and single-reason rejects for each reason code."""
    grouped = rejects.groupBy("batch_id", "reasons").count()
    exploded = grouped.withColumn("codes", split_reasons(F.col("reasons"))).withColumn(
        "reason", F.explode("codes")
    )
    counts = exploded.groupBy("reason").agg(
        F.sum("count").alias("reject_rows"),
        sum_or_zero(F.when(F.size("codes") == 1, F.col("count"))).alias(
            "sole_reason_rows"
        ),
        F.count_distinct("batch_id").alias("batches"),
    )
    total_rejects = rejects.agg(F.count("*")).scalar()
    return counts.withColumn(
        "share_of_rejects", ratio(F.col("reject_rows"), total_rejects)
    )


def unresolved_rejects(rejects: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rejected order ids missing from the order table, with all their reason codes."""
    reason_codes = split_reasons(F.array_join(F.collect_set("reasons"), ","))
    per_order = (
        rejects.filter(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reject_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.array_join(F.sort_array(reason_codes), ",").alias("reasons"),
        )
    )
    return find_new_orders(per_order, orders)


def reject_review_sample(rejects: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rejects per reason code, uniformly and without replacement.

    Each reject gets a hash-based exponential sort key and the smallest keys are selected, so the
    sample depends only on the rows and the seed. Duplicate rejects are separate candidates but are
    never fully expanded: only the smallest `size` keys per group of duplicates are generated.
    """
    columns = QUALITY_REJECTS.names
    grouped = rejects.groupBy(*columns).agg(F.count("*").alias("copies"))
    exploded = grouped.withColumn("reason", F.explode(split_reasons(F.col("reasons"))))
    keys = _exponential_order_statistics(
        F.xxhash64(F.lit(seed), "reason", *columns), F.col("copies"), size
    )
    sample_window = Window.partitionBy("reason").orderBy("time", *columns)
    sampled = (
        exploded.withColumn("time", F.explode(keys))
        .withColumn("sample_no", F.row_number().over(sample_window))
        .filter(F.col("sample_no") <= size)
    )
    totals = exploded.groupBy("reason").agg(F.sum("copies").alias("reject_rows"))
    return sampled.join(totals, "reason").select(
        "reason", "sample_no", "reject_rows", *columns
    )


def get_raw_rejects(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Return rejected rows with their sender, file, line and raw values for correction."""
    checked = check_rows(raw.withColumn("as_sent", F.struct(*ORDER_COLUMNS)))
    return (
        rejected_rows(checked)
        .join(loads, "load_id", "left")
        .select("sender", "file_name", "load_id", "line_no", "reasons", "as_sent.*")
    )


def reject_time_to_fix(checked: DataFrame, loads: DataFrame) -> DataFrame:
    """For each order rejected in `loads`, find the next load that accepts it and the time to fix."""
    statuses = materialize(
        checked.filter(F.col("order_id") != "")
        .select("load_id", "order_id", is_accepted().alias("accepted"))
        .distinct()
    )
    rejected_ids = statuses.filter(~F.col("accepted")).select("order_id").distinct()
    history = join_summary(statuses, rejected_ids, ["order_id"], "left_semi")
    attempts = materialize(
        history.join(loads.select("load_id", "received_at"), "load_id")
    )

    # In descending load order, the running minimum is the next load that accepts the order.
    accepted_load = F.when(F.col("accepted"), F.struct("load_id", "received_at"))
    load_id_desc = [F.bitwise_not("load_id")]
    with_fix = with_running_minima(
        attempts, {"fix": accepted_load}, load_id_desc, by=["order_id"]
    )
    return with_fix.filter(~F.col("accepted")).select(
        "load_id",
        "order_id",
        F.col("fix.load_id").alias("fixed_load_id"),
        seconds_between(F.col("received_at"), F.col("fix.received_at")).alias(
            "seconds_to_fix"
        ),
    )


def revenue_held_in_rejects(checked: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize never-accepted orders per store, valuing each by its latest row where possible."""
    latest_row = F.max(
        F.struct("load_id", "line_no", "store_id", "quantity", "unit_price")
    )
    never_accepted = (
        checked.filter(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(latest_row.alias("last"), F.bool_or(is_accepted()).alias("accepted"))
        .filter(~F.col("accepted"))
    )
    unresolved = find_new_orders(never_accepted, orders).select("last.*")
    return unresolved.groupBy("store_id").agg(
        F.count("*").alias("held_orders"),
        F.count(revenue()).alias("priced_orders"),
        sum_money(revenue()).alias("held_revenue"),
    )


def sender_quality_trend(loads: DataFrame, checked: DataFrame) -> DataFrame:
    """Return weekly load counts, row counts and reject rates per sender ('' if unknown)."""
    sender = F.coalesce("sender", F.lit("")).alias("sender")
    week_start = F.trunc(received_date(), "week").alias("week_start")
    return (
        loads.join(load_counts(checked), "load_id", "left")
        .groupBy(sender, week_start)
        .agg(
            F.count("*").alias("loads"),
            F.count_if(F.col("source_rows").isNull()).alias("empty_loads"),
            sum_or_zero("source_rows").alias("source_rows"),
            sum_or_zero("rejected").alias("rejected"),
        )
        .withColumn("reject_rate", ratio(F.col("rejected"), F.col("source_rows")))
    )


def _exponential_order_statistics(
    seed: Column, num_draws: Column, limit: int
) -> Column:
    """Return the smallest `limit` of `num_draws` independent exponentials derived from `seed`.

    With k values remaining, the gap to the next order statistic is exponential with rate k.
    """

    def append_next(acc: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, index), 11) + 1) / 2.0**53
        previous = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0))
        return F.array_append(acc, previous - F.log(uniform) / (num_draws - index))

    indices = F.sequence(F.lit(0), F.least(num_draws, F.lit(limit)) - 1)
    return F.aggregate(indices, F.array().cast("array<double>"), append_next)
