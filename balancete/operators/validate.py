"""Validation of consolidated entries and the quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.cnpj import cnpj_digits, cnpj_digits_valid
from balancete.functions.text import is_blank_name
from balancete.operators.consolidate import CNPJ_VALID, NAME_BLANK

# Rejection reasons, in the order the rules are checked.
REASON_CNPJ = "CNPJ Inválido"
REASON_AMOUNT = "Valor Zerado ou Negativo"
REASON_NAME = "Razão Social Vazia"


def rejection_reason(
    cnpj_ok: Column, amount: Column, name: Column, name_blank: Column | None = None
) -> Column:
    """The first failing rule's reason, or null for a valid entry.

    ``cnpj_ok`` is the tax-ID check, computed beforehand in its own column so
    the digit arithmetic is evaluated once per row. So is ``name_blank``,
    if given, for the check of the name.
    """
    return (
        F.when(~cnpj_ok, F.lit(REASON_CNPJ))
        .when(amount.isNull() | (amount <= 0), F.lit(REASON_AMOUNT))
        .when(is_blank_name(name) if name_blank is None else name_blank, F.lit(REASON_NAME))
    )


def with_rejection_reason(consolidated: DataFrame) -> DataFrame:
    """Adds ``motivo_rejeicao`` to every entry.

    When the entries carry the tax-ID check from consolidation (column
    ``cnpj_valid``) it is used as is; otherwise the check runs on each entry.
    The same holds for the check for a blank name (``name_blank``).
    """
    if CNPJ_VALID in consolidated.columns:
        cnpj_ok = F.col(CNPJ_VALID)
    else:
        cnpj_ok = cnpj_digits_valid(cnpj_digits(F.col("CNPJ")))
    name_blank = F.col(NAME_BLANK) if NAME_BLANK in consolidated.columns else None
    return consolidated.withColumn(
        "motivo_rejeicao",
        rejection_reason(cnpj_ok, F.col("ValorDespesas"), F.col("RazaoSocial"), name_blank),
    ).drop(CNPJ_VALID, NAME_BLANK)


def valid_entries(validated: DataFrame) -> DataFrame:
    """Entries with no reason, without the reason column."""
    return validated.filter(F.col("motivo_rejeicao").isNull()).drop("motivo_rejeicao")


def rejected_entries(validated: DataFrame) -> DataFrame:
    """The quarantine: entries with a reason, reason kept."""
    return validated.filter(F.col("motivo_rejeicao").isNotNull())
