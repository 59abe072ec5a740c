"""Exact money arithmetic.

Prices and revenues are doubles on the way in and out, but money is never
added or divided as binary floating point:

* a line revenue is unit_price x quantity on the decimal values of the
  doubles (each double's shortest decimal form), rounded to cents half away
  from zero;
* amounts that hold whole cents are summed as 64-bit integer cents, so totals
  do not depend on the order in which partitions are combined (an overflow,
  beyond 92 million billion currency units, raises instead of wrapping);
* means, ratios and shares are rounded half away from zero with integer
  division, so there is no intermediate rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A price with up to 10 decimal places and 14 integer digits.
PRICE = DecimalType(24, 10)
QUANTITY = DecimalType(10, 0)
WHOLE = DecimalType(38, 0)
# The double product of a price, a quantity and 100 has a relative error of at
# most 3 x 2**-53, which below 10**9 cents is less than 4 x 10**-7 of a cent.
# A product further than FAST_MARGIN from a half cent therefore rounds to the
# same cent as the exact one.
FAST_LIMIT_CENTS = 1e9
FAST_MARGIN = 1e-6
# Revenue from here on doesn't fit a 64-bit number of cents.
TOO_LARGE = 9e16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_line_revenue(unit_price: Column | str = "unit_price",
                       quantity: Column | str = "quantity") -> Column:
    """unit_price x quantity on decimals, rounded to cents, as a double.

    Prices of 10^14 and more don't fit the decimal type.  Doubles of that size
    lie further apart than a cent, so their product is taken as it is.
    """
    product = _col(unit_price).try_cast(PRICE) * _col(quantity).cast(QUANTITY)
    return F.coalesce(F.round(product, 2).cast("double"),
                      _col(unit_price) * _col(quantity).cast("double"))


def line_revenue(unit_price: Column | str = "unit_price",
                 quantity: Column | str = "quantity") -> Column:
    """unit_price x quantity, exact, rounded to cents half away from zero.

    NULL when either factor is NULL, or when the result is no number, infinite
    or beyond TOO_LARGE, so that one broken price can't stop or spoil a total;
    zero and negative results are kept.  The
    double product is used when it is more than ``FAST_MARGIN`` of a cent away
    from a half cent (it then rounds to the same cent as the exact product);
    otherwise the decimal product decides.  Both give the same double.
    """
    x = _col(unit_price) * _col(quantity).cast("double") * 100.0
    frac = x - F.floor(x)
    safe = (F.abs(x) < FAST_LIMIT_CENTS) & (F.abs(frac - 0.5) > FAST_MARGIN)
    exact = exact_line_revenue(unit_price, quantity)
    return F.when(safe, F.rint(x) / 100.0).when(F.abs(x) < TOO_LARGE * 100, exact)


def cents(amount: Column | str) -> Column:
    """A double amount that holds whole cents, as an exact long of cents."""
    return F.rint(_col(amount) * 100.0).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum in cents (long) of a cents-valued double column."""
    return F.sum(cents(amount))


def from_cents(total: Column | str) -> Column:
    """Cents (long) back to a double amount (correctly rounded c / 100)."""
    return _col(total) / F.lit(100.0)


def rounded_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator of longs, rounded half away from zero, as a
    double holding a whole number; NULL when the denominator is 0 or NULL.

    (2|n| + |d|) div (2|d|) is the magnitude rounded half up, computed with
    exact integer division.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, q * F.signum(n) * F.signum(d))


def money_mean(total_cents: Column | str, count: Column | str) -> Column:
    """Mean in currency units of values summing to ``total_cents`` over
    ``count`` values, rounded half away from zero to cents; NULL for 0."""
    return rounded_div(total_cents, count) / F.lit(100.0)


def per_unit(amount: Column | str, units: Column | str) -> Column:
    """amount / units rounded half away from zero to cents (amount in whole
    cents as a double, units an integer); NULL when either is NULL or 0 units."""
    return money_mean(cents(amount), units)


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole rounded half away from zero to 2 places.

    Both are integers (cents or counts).  Computed on 38-digit decimals so the
    scaled numerator cannot overflow; meant for aggregated rows.  NULL when
    the whole is 0 or NULL.
    """
    n = _col(part).cast(WHOLE) * F.lit(10000).cast(WHOLE)
    d = _col(whole).cast(WHOLE)
    q = F.call_function("div", (F.abs(n) * 2 + F.abs(d)).cast(WHOLE), (F.abs(d) * 2).cast(WHOLE))
    return F.when(d != 0, q * F.signum(n) * F.signum(d) / F.lit(100.0))
