"""Exact decimal arithmetic for means and their text rendering.

Means are computed from the exact decimal sum and the count, rounded half up
(away from zero on a tie) to the requested scale.  Nothing goes through binary
floating point, so a tie such as 1.03125 always prints 1.0313.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_RATE_SCALE = 8


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Exact `total / count` rounded half up to `scale` decimals, as decimal(20, scale).

    `total` is a sum of decimal(20,8) values.  The quotient is taken in whole
    units of 10^-8: q = floor((2|u| + d) / 2d) with u the sum in those units and
    d = count * 10^(8 - scale).  Null when `count` is zero or null.  With all 8
    decimals a single value is its own mean, as most dates have it.
    """
    units = (total * F.lit(10 ** _RATE_SCALE)).cast("decimal(38,0)")
    step = (count.cast("decimal(20,0)") * F.lit(10 ** (_RATE_SCALE - scale))).cast("decimal(38,0)")
    numerator = (F.abs(units) * 2 + step).cast("decimal(38,0)")
    denominator = (step * 2).cast("decimal(38,0)")
    whole = ((numerator - numerator % denominator) / denominator).cast("decimal(28,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    scaled = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(20,{scale})")
    if scale == _RATE_SCALE:
        return F.when(count == 1, total.cast("decimal(20,8)")).when(count > 0, scaled)
    return F.when(count > 0, scaled)


def mean_text(mean: Column) -> Column:
    """Four-decimal text of a mean without grouping; a month with no value prints 'nan'."""
    return F.coalesce(mean.cast("decimal(20,4)").cast("string"), F.lit("nan"))


def plain_decimal_text(c: Column) -> Column:
    """Decimal as text without trailing zeros: 18.50000000 gives 18.5, 16.00000000 gives 16."""
    t = c.cast("string")
    return F.when(F.instr(t, ".") > 0,
                  F.regexp_replace(F.regexp_replace(t, F.lit("0+$"), F.lit("")), F.lit(r"\.$"), F.lit(""))
                  ).otherwise(t)
