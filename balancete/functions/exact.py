"""Exact rational rounding on decimals.

Spark's decimal division keeps a limited scale, so rounding its result again
can round twice. These helpers work on integers and correct the quotient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _round_half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """round_half_up(n / d) for integral n and d > 0, as ``decimal(38,0)``."""
    n = numerator.cast(_INT)
    d = denominator.cast(_INT)
    top = (F.abs(n) * F.lit(2) + d).cast(_INT)
    bottom = (d * F.lit(2)).cast(_INT)
    guess = F.floor(top / bottom).cast(_INT)
    exact = (
        F.when(guess * bottom > top, guess - F.lit(1))
        .when((guess + F.lit(1)) * bottom <= top, guess + F.lit(1))
        .otherwise(guess)
        .cast(_INT)
    )
    return F.when(n < 0, -exact).otherwise(exact)


def divide_round_half_up(
    numerator: Column, denominator: Column, scale: int, places: int, factor: int = 1
) -> Column:
    """``numerator * factor / denominator`` rounded half-up to ``places`` decimals.

    Both inputs are decimals of the given ``scale`` and the denominator is positive.
    The result is ``decimal(38, places)`` and is exact: no intermediate rounding.
    """
    unit = 10**scale
    n_int = (numerator * F.lit(unit)).cast(_INT)
    d_int = (denominator * F.lit(unit)).cast(_INT)
    scaled = (n_int * F.lit(factor * 10**places)).cast(_INT)
    quotient = _round_half_up_quotient(scaled, d_int)
    return (quotient / F.lit(10**places)).cast(f"decimal(38,{places})")
