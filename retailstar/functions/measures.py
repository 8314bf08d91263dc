"""Measure expressions shared by the reports: revenue, means, growth,
volatility and spike classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact to the cent; zero and negative pass
    through, and a product too large for the fact's column gives null."""
    return (_col(quantity) * _col(price)).try_cast("decimal(12,2)")


def line_mean(revenue: Column | str) -> Column:
    """Mean revenue per sales line, as a double: the exact decimal sum divided
    by the line count (an aggregate expression)."""
    r = _col(revenue)
    return F.try_divide(F.sum(r).cast("double"), F.count(r).cast("double"))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """part ÷ whole as a double, null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """part × 100 ÷ whole, null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double"))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """(current − previous) ÷ previous × 100; 0, not null, when previous is
    null or 0.  The difference is taken exactly before converting to double."""
    cur, prev = _col(current), _col(previous)
    change = (cur - prev).cast("double") / prev.cast("double") * 100.0
    return (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise(change))


def volatility_pct(std_dev: Column | str, mean: Column | str) -> Column:
    """Coefficient of variation × 100; null when the deviation is null or the
    mean is 0."""
    return F.try_divide(_col(std_dev), _col(mean)) * 100.0


def spike_status(n: Column | str, value: Column | str, total: Column | str,
                 total_sq: Column | str, k: int = 2) -> Column:
    """'High Spike' or 'Low Spike' when a value lies strictly more than k sample
    deviations above or below its group's mean, else null.

    The test is exact: with n values of sum S and sum of squares Q (all in
    whole cents), x lies outside mean ± k·sd exactly when
    (n·x − S)²·(n − 1) > k²·n·(n·Q − S²).  Floating-point rounding of the mean
    and deviation therefore never decides a borderline day.
    """
    n_, x, s, q = (_col(n).cast("decimal(38,0)"), _col(value), _col(total), _col(total_sq))
    gap = n_ * x - s
    lhs = gap * gap * (n_ - 1)
    rhs = F.lit(k * k).cast("decimal(38,0)") * n_ * (n_ * q - s * s)
    outside = lhs > rhs
    return (F.when(outside & (gap > 0), F.lit("High Spike"))
            .when(outside & (gap < 0), F.lit("Low Spike")))
