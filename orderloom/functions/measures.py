"""Business measures shared by all reports, defined as expressions over order columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import TOTAL_MONEY


def revenue() -> Column:
    """Return quantity times unit price, without rounding."""
    return F.col("quantity") * F.col("unit_price")


def cost() -> Column:
    """Return quantity times unit cost, without rounding."""
    return F.col("quantity") * F.col("unit_cost")


def margin() -> Column:
    """Return revenue minus cost, without rounding. Negative for sales below cost."""
    return F.col("quantity") * (F.col("unit_price") - F.col("unit_cost"))


def is_low_stock() -> Column:
    """Check whether on-hand inventory is at or below the reorder level."""
    return F.col("inventory_on_hand") <= F.col("reorder_level")


def stock_gap() -> Column:
    """Return the reorder level minus on-hand inventory. Negative values indicate a surplus."""
    return F.col("reorder_level") - F.col("inventory_on_hand")


def as_money(amount: Column) -> Column:
    """Cast an amount to the reporting type `TOTAL_MONEY`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, returning 0 for empty or all-null input."""
    return as_money(F.sum(amount))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the mean rounded to two decimal places, or 0 if there are no values.

    The double is scaled before rounding, so 201/200 (1.00499... in floating point) gives 1.0.
    """
    return F.coalesce(F.round(ratio(total, count) * 100) / 100, F.lit(0.0))


def scale_money(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` rounded half up to cents. Inputs must be >= 0.

    Decimal division would lose precision before rounding, so this uses integer arithmetic on
    cents. It divides before multiplying to avoid overflow on large totals.
    """
    cents = (amount * 100).cast("decimal(38,0)")
    multiplier = numerator.cast("decimal(19,0)")
    divisor = denominator.cast("decimal(19,0)")
    scaled_quotient = F.call_function("div", cents, divisor) * multiplier
    scaled_remainder = F.call_function(
        "div", (cents % divisor) * multiplier * 2 + divisor, divisor * 2
    )
    return as_money((scaled_quotient + scaled_remainder) / 100)
