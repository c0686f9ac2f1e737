"""Consolidation: expense lines to entries with tax ID, canonical name and period.

Steps, in order: keep expense accounts, parse amounts, join the registry on the
registration number (a repeated key multiplies lines; no match gives null IDs),
give each tax ID the name of its first line, drop zero amounts, then write the
sentinel ``N/A`` for a missing ID or name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_brl_amount
from balancete.functions.cnpj import cnpj_is_valid
from balancete.functions.periods import lineage_quarter, lineage_year
from balancete.functions.text import MISSING_TEXT, is_blank_name
from balancete.operators.ledger import EXPENSE_ACCOUNT_PREFIX, expense_lines
from balancete.operators.ordering import LINE_ORDER, first_by_order, order_key
from balancete.plans.sizing import bounded_broadcast

CONSOLIDATED_COLUMNS = ("CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas")


# Column carrying the tax-ID check from the registry side of the join.
CNPJ_VALID = "cnpj_valid"

# Column telling that an operator's canonical name is blank (:func:`named_identity`).
NAME_BLANK = "name_blank"


def registry_identity(registry: DataFrame) -> DataFrame:
    """Registry columns the ledger join needs, under their consolidated names.

    The tax-ID check depends only on the ID text, and every consolidated ID
    comes from the registry (or is the ``N/A`` sentinel), so it is computed
    here once per registry row instead of once per ledger line.
    """
    return registry.select(
        F.col("registro_operadora"),
        F.col("cnpj").alias("CNPJ"),
        F.col("razao_social").alias("RazaoSocial"),
        F.col("snapshot_at"),
        cnpj_is_valid(F.col("cnpj")).alias(CNPJ_VALID),
    )


def attach_identity(
    lines: DataFrame, registry: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """Left join of lines to every registry row with the same registration number.

    The comparison is exact text; null keys never match. The registry side is
    broadcast when its row count is known to be small, which also keeps a hot
    registration number from concentrating in one shuffle partition.
    """
    return join_identity(lines, registry_identity(registry), registry_rows)


def join_identity(
    lines: DataFrame, identity: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """The join of :func:`attach_identity` to identities that are already built."""
    identity = bounded_broadcast(identity, registry_rows)
    return lines.join(
        identity, lines["reg_ans"] == identity["registro_operadora"], "left"
    ).drop("registro_operadora")


def canonical_names(joined: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Per non-null CNPJ, the name on its first joined row in line order (maybe null)."""
    named = joined.filter(F.col("CNPJ").isNotNull())
    return first_by_order(named, ["CNPJ"], ["RazaoSocial"], order).withColumnRenamed(
        "RazaoSocial", "canonical_name"
    )


def names_from_first_lines(
    lines: DataFrame, registry: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """The :func:`canonical_names` of all ``lines``, joining no more than one line per registration number.

    The first joined row of a CNPJ comes from the first line of one of its numbers.
    Lines of numbers that ``registry`` lacks name nobody and are left out first.
    """
    numbers = registry.select(F.col("registro_operadora").alias("reg_ans"))
    lines = lines.join(bounded_broadcast(numbers, registry_rows), "reg_ans", "left_semi")
    line = order_key([c for c in LINE_ORDER if c != "snapshot_at"])
    firsts = lines.groupBy("reg_ans").agg(F.min(line).alias("line")).select("reg_ans", "line.*")
    return canonical_names(attach_identity(firsts, registry, registry_rows))


def apply_canonical_names(
    joined: DataFrame, names: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """Each row takes its CNPJ's canonical name, keeping its own if that is null."""
    return (
        joined.join(bounded_broadcast(names, registry_rows), "CNPJ", "left")
        .withColumn("RazaoSocial", F.coalesce(F.col("canonical_name"), F.col("RazaoSocial")))
        .drop("canonical_name")
    )


def named_identity(
    registry: DataFrame, names: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """The :func:`registry_identity` under canonical names, with the check for a blank name.

    A name depends on the CNPJ alone, so naming the registry rows gives each ledger
    line the same name as naming the line, for far fewer rows.
    """
    named = apply_canonical_names(registry_identity(registry), names, registry_rows)
    return named.withColumn(NAME_BLANK, is_blank_name(F.col("RazaoSocial")))


def parsed_expense_lines(
    ledger: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX, carried: Sequence[str] = ()
) -> DataFrame:
    """Expense lines with parsed amount and periods, before the registry join."""
    return expense_lines(ledger, prefix).select(
        "archive",
        "member",
        "line_no",
        "loaded_at",
        "reg_ans",
        parse_brl_amount(F.col("vl_saldo_final")).alias("ValorDespesas"),
        lineage_quarter(F.col("member")).alias("Trimestre"),
        lineage_year(F.col("member")).alias("Ano"),
        *[name for name in carried if name != "reg_ans"],
    )


def identified_expense_lines(
    ledger: DataFrame,
    registry: DataFrame,
    registry_rows: int | None = None,
    prefix: str = EXPENSE_ACCOUNT_PREFIX,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Expense lines with parsed amount, periods and registry identity, before naming.

    ``carried`` names more columns of the ledger that stay with each line.
    """
    return attach_identity(parsed_expense_lines(ledger, prefix, carried), registry, registry_rows)


def finish_consolidation(named: DataFrame) -> DataFrame:
    """Drop zero amounts (null and negative stay) and fill the ``N/A`` sentinels."""
    return named.filter(~F.col("ValorDespesas").eqNullSafe(0)).withColumns(
        {
            "CNPJ": F.coalesce(F.col("CNPJ"), F.lit(MISSING_TEXT)),
            "RazaoSocial": F.coalesce(F.col("RazaoSocial"), F.lit(MISSING_TEXT)),
            CNPJ_VALID: F.coalesce(F.col(CNPJ_VALID), F.lit(False)),
        }
    )
