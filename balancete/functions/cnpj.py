"""Brazilian company tax ID (CNPJ) checks as native column arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mod-11 weights of the first and the second CNPJ check digit.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def cnpj_digits(cnpj: Column) -> Column:
    """The ID with every character other than ASCII 0-9 removed (null stays null)."""
    return F.regexp_replace(cnpj, r"[^0-9]", "")


def _digit(digits: Column, position: int) -> Column:
    return F.ascii(F.substring(digits, position, 1)) - F.lit(48)


def _check_digit(digits: Column, weights) -> Column:
    weighted = None
    for position, weight in enumerate(weights, start=1):
        term = _digit(digits, position) * F.lit(weight)
        weighted = term if weighted is None else weighted + term
    remainder = weighted % F.lit(11)
    return F.when(remainder < 2, F.lit(0)).otherwise(F.lit(11) - remainder)


def cnpj_digits_valid(digits: Column) -> Column:
    """Validity of an already stripped digit string; null is invalid."""
    valid = (
        (F.length(digits) == 14)
        & (digits != F.repeat(F.substring(digits, 1, 1), 14))
        & (_digit(digits, 13) == _check_digit(digits, FIRST_CHECK_WEIGHTS))
        & (_digit(digits, 14) == _check_digit(digits, SECOND_CHECK_WEIGHTS))
    )
    return F.coalesce(valid, F.lit(False))


def cnpj_is_valid(cnpj: Column) -> Column:
    """True when the ID has 14 digits, not all equal, and both check digits hold.

    Masking does not matter (``11.222.333/0001-81`` is valid); null is invalid.
    """
    return cnpj_digits_valid(cnpj_digits(cnpj))
