"""Numeric helpers: decimal rounding and exact money sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two decimals as round(x * 100) / 100.

    Spark's ``round(x, 2)`` works on the decimal expansion and rounds some
    binary fractions differently (23/40 becomes 0.58); scaling first keeps the
    result of the double quotient (0.57).
    """
    return F.round(_c(c) * F.lit(100.0), 0) / F.lit(100.0)


def exact_money_sum(c: Column | str, zero_if_empty: bool = False) -> Column:
    """Sum amounts in exact cents and return a double.

    Summing doubles splits true ties and drifts with the summation order, which
    changes ranks built on the total. Summing ``decimal(18,2)`` is exact and
    independent of partitioning.
    """
    s = F.sum(_c(c).cast("decimal(18,2)"))
    if zero_if_empty:
        s = F.coalesce(s, F.lit(0).cast("decimal(18,2)"))
    return s.cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
