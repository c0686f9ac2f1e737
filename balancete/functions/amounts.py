"""Money parsing.

Ledger files carry amounts as Brazilian-format text (``1.234,56``). Both rules
below are native casts, so they vectorize and need no Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.schemas import MONEY


def _dot_decimal(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def parse_brl_amount(text: Column) -> Column:
    """Brazilian money text as ``decimal(15,2)``.

    Every ``.`` is removed and every ``,`` becomes the decimal point; the rest is
    read as a signed decimal number (exponent and surrounding spaces allowed),
    rounded half-up to cents. Text that is not such a number, or has more than
    13 integer digits, counts as 0. Null stays null.
    """
    parsed = F.coalesce(_dot_decimal(text).try_cast(MONEY), F.lit(0).cast(MONEY))
    return F.when(text.isNull(), F.lit(None).cast(MONEY)).otherwise(parsed)


def brl_amount_unreadable(text: Column) -> Column:
    """True when non-null money text falls back to 0 under :func:`parse_brl_amount`."""
    return text.isNotNull() & _dot_decimal(text).try_cast(MONEY).isNull()


def coerce_amount(text: Column) -> Column:
    """Dot-decimal text as ``decimal(15,2)``; null and anything unreadable give 0."""
    return F.coalesce(text.try_cast(MONEY), F.lit(0).cast(MONEY))
