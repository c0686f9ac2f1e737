"""Brazilian display formats for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_brl_money(amount: Column) -> Column:
    """``1234.5`` as ``1.234,50``: two decimals, ``,`` decimal mark, ``.`` thousands.

    Null gives ``0,00``.
    """
    text = F.translate(F.format_number(amount, 2), ",.", ".,")
    return F.coalesce(text, F.lit("0,00"))


def format_dmy_date(day: Column) -> Column:
    """A date as ``dd/MM/yyyy`` with a 4-digit proleptic year (year 0 is ``0000``).

    Null gives ``-``.
    """
    text = F.concat(
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.year(day).cast("string"), 4, "0"),
    )
    return F.coalesce(text, F.lit("-"))
