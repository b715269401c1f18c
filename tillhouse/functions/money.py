"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on row order. Reports therefore sum integer cents
and convert back to an amount as the last step, so ties, ranks and rounding are deterministic
across runs and partition counts.

Cents are also stored as doubles, which add integers exactly up to 2^53. That covers every total a
double can represent to the cent, about 90 trillion. Larger amounts and totals are still accepted,
with the same sixteen significant digits as the output double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

WIDE_INTEGER = "decimal(38,0)"
# Below this many cents, the error from multiplying a double by 100 is well under a quarter cent.
_SAFE_CENTS = 2.0**46
_EXACT_CENTS = 2.0**53


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_oversized(amount: Column | str = "total_amount") -> Column:
    """Check whether an amount is too large to represent exactly in cents."""
    return F.abs(_to_column(amount)) >= _EXACT_CENTS / 100


def to_cents(amount: Column | str = "total_amount") -> Column:
    """Convert an amount to cents using decimal half-up rounding: 1.005 becomes 101 cents."""
    amount = _to_column(amount)
    scaled = amount * 100
    rounded = rint(scaled)
    # Decimal casts are slow, so skip them unless the value may be close to a half-cent boundary.
    is_safe_to_round = (F.abs(scaled - rounded) < 0.25) & (F.abs(scaled) < _SAFE_CENTS)
    decimal_rounded = (amount.cast("decimal(19,2)") * 100).cast("double")
    return when(is_safe_to_round | is_oversized(amount), rounded).otherwise(
        decimal_rounded
    )


def cents_to_amount(cents: Column | str) -> Column:
    """Convert cents back to an amount."""
    return _to_column(cents) / 100.0


def sum_revenue_cents() -> Column:
    """Sum order amounts in cents, aliased as ``cents``."""
    return F.sum(to_cents()).alias("cents")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide non-negative integers and round half up. Return null if the divisor is zero."""
    dividend = _to_column(dividend).cast(WIDE_INTEGER)
    divisor = _to_column(divisor).cast(WIDE_INTEGER)
    return when(divisor != 0, integer_divide(dividend * 2 + divisor, divisor * 2))


def scale_half_up(
    cents: Column | str, factor: Column | int, divisor: Column | str
) -> Column:
    """Compute ``cents * factor / divisor`` for non-negative integers, rounded half up.

    The result is exact if it, ``cents`` and ``divisor`` are at most 2^53. A zero divisor gives null.
    """
    cents = _to_column(cents)
    divisor = _to_column(divisor)
    approx = try_divide(cents, divisor.cast("double")) * factor
    product = cents.cast("bigint").cast("decimal(19,0)") * factor
    exact = divide_half_up(product, divisor.cast("bigint"))
    return when(greatest(cents, approx, divisor) <= _EXACT_CENTS, exact).otherwise(
        rint(approx)
    )


def rounded_mean(cents: Column | str, count: Column | str) -> Column:
    """Compute the mean amount, rounded half up to two decimals."""
    return cents_to_amount(scale_half_up(cents, 1, count))


def basis_points(part: Column | str, total: Column | str) -> Column:
    """Express a ratio of counts in integer basis points, rounded half up."""
    return divide_half_up(_to_column(part).cast(WIDE_INTEGER) * 10_000, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Express a ratio of counts or cents as a percentage, rounded half up to two decimals."""
    return scale_half_up(part, 10_000, total) / 100.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return the unrounded percentage, or null if ``total`` is zero."""
    return try_divide(
        _to_column(part).cast("double") * 100, _to_column(total).cast("double")
    )


def fraction_sort_key(dividend: Column | str, divisor: Column | str) -> Column:
    """Build a sort key that preserves the exact order and ties of fractions, unlike a double.

    The key holds the quotient to 36 decimal places, enough to distinguish any two fractions with
    divisors below 10^18. Dividends that overflow 64 bits fall back to the approximate quotient.
    """
    approx = _to_column(dividend) / _to_column(divisor)
    remainder = _to_column(dividend).try_cast("bigint").cast(WIDE_INTEGER)
    divisor = _to_column(divisor).cast(WIDE_INTEGER)
    integer_part = coalesce(
        integer_divide(remainder, divisor), approx.try_cast("bigint")
    )
    key_fields = [
        greatest(approx, lit(2.0**63)).alias("beyond"),
        integer_part.alias("whole"),
    ]
    for name in ("high", "low"):
        remainder = remainder % divisor * 10**18
        key_fields.append(integer_divide(remainder, divisor).alias(name))
    return struct(*key_fields)
