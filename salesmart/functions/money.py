"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result's precision could exceed 38 digits. Operands are therefore downcast or
split into integer and fractional parts first, which preserves the full scale of any result that fits the type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

TOTAL_TYPE = "decimal(38,4)"
PRECISE_TOTAL_TYPE = "decimal(38,8)"
_ADDEND_TYPE = "decimal(37,8)"
_MIN_ADJUSTED_SCALE = 6


def gross_amount(quantity: str = "orderqty", price: str = "unitprice") -> Column:
    """Return quantity multiplied by unit price."""
    return (col(quantity) * col(price)).cast("decimal(24,4)")


def discount_amount() -> Column:
    """Return the discount on an order line's gross amount, to eight decimal places."""
    return _multiply_by_factor(gross_amount(), col("unitpricediscount"))


def line_amount(
    quantity: str = "orderqty",
    price: str = "unitprice",
    discount: str = "unitpricediscount",
) -> Column:
    """Return an order line's net amount after discount, to eight decimal places."""
    return _multiply_by_factor(gross_amount(quantity, price), 1 - col(discount))


def convert_currency(amount: str, rate: str) -> Column:
    """Convert an amount at the given exchange rate, to eight decimal places."""
    return _split_multiply(col(amount), col(rate))


def multiply_by_count(amount: Column, count: Column, scale: int) -> Column:
    """Multiply an amount by an integer count, preserving the given decimal scale."""
    if scale <= _MIN_ADJUSTED_SCALE:
        return (amount * count).cast(f"decimal(38,{scale})")
    fractional_part = (amount % 1).cast(f"decimal({scale},{scale})")
    addend_type = f"decimal(37,{scale})"
    integer_part = (amount.cast(addend_type) - fractional_part).cast(
        f"decimal({37 - scale},0)"
    )
    return (integer_part * count).cast(addend_type) + (fractional_part * count).cast(
        addend_type
    )


def _multiply_by_factor(gross: Column, factor: Column) -> Column:
    """Multiply a gross amount by any factor, using a single multiplication in the common case of a small factor."""
    return coalesce(
        gross * factor.try_cast("decimal(13,4)"), _split_multiply(gross, factor)
    )


def _split_multiply(amount: Column, factor: Column) -> Column:
    """Multiply by the factor's integer and fractional parts separately, since only the latter increases the scale."""
    fractional_part = (factor % 1).cast("decimal(4,4)")
    integer_part = (factor - fractional_part).cast("decimal(16,0)")
    return (amount * integer_part).cast(_ADDEND_TYPE) + (amount * fractional_part).cast(
        _ADDEND_TYPE
    )


def subtract_totals(left: Column, right: Column) -> Column:
    """Return ``left - right`` to eight decimal places."""
    return left.cast(_ADDEND_TYPE) - right.cast(_ADDEND_TYPE)


def coalesce_zero(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    return coalesce(amount, lit(0)).cast(data_type)


def total(amount: Column | str) -> Column:
    """Sum the amounts, treating nulls as zero."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if it is zero or either value is null."""
    return safe_divide(subtract_totals(current, previous), previous) * 100


def rounded_mean(amount_sum: Column, count: Column) -> Column:
    """Return ``amount_sum / count`` to two decimal places, rounding half away from zero.

    Rounding the result of ``avg`` would round twice, and could be a cent off for a large group.
    """
    cents = call_function(
        "div", F.abs(amount_sum) * 200 + count, nullif(count, lit(0)) * 2
    )
    return (
        when(amount_sum < 0, -cents).otherwise(cents).cast("decimal(20,0)") / 100
    ).cast("decimal(38,2)")
