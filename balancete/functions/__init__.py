"""Column builders: pure expressions that stay inside whole-stage codegen."""

from balancete.functions.amounts import coerce_amount, parse_brl_amount
from balancete.functions.cnpj import cnpj_digits, cnpj_is_valid
from balancete.functions.exact import divide_round_half_up
from balancete.functions.formatting import format_brl_money, format_dmy_date
from balancete.functions.periods import (
    lineage_quarter,
    lineage_year,
    listed_archive_quarter,
    listed_archive_year,
    quarter_start_date,
)
from balancete.functions.text import ascii_lower, contains_like, is_blank_name

__all__ = [
    "ascii_lower",
    "cnpj_digits",
    "cnpj_is_valid",
    "coerce_amount",
    "contains_like",
    "divide_round_half_up",
    "format_brl_money",
    "format_dmy_date",
    "is_blank_name",
    "lineage_quarter",
    "lineage_year",
    "listed_archive_quarter",
    "listed_archive_year",
    "parse_brl_amount",
    "quarter_start_date",
]
