"""Column jobs over raw ledger lines: amounts, lineage periods, the expense ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import coerce_amount, parse_brl_amount
from balancete.functions.periods import lineage_quarter, lineage_year, quarter_start_date
from balancete.schemas import MONEY_TOTAL

# Ledger accounts whose code starts with this prefix are expenses.
EXPENSE_ACCOUNT_PREFIX = "4"

LINE_IDENTITY = ("archive", "member", "line_no", "loaded_at")


def expense_lines(ledger: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX) -> DataFrame:
    """Lines whose account code starts with ``prefix``, untrimmed; null accounts go.

    ``startswith`` is pushed down to the Parquet scan.
    """
    return ledger.filter(F.col("cd_conta_contabil").startswith(prefix))


def parsed_amounts(ledger: DataFrame) -> DataFrame:
    """Every line with its closing balance text and the Brazilian-format amount."""
    return ledger.select(
        *LINE_IDENTITY,
        F.col("vl_saldo_final").alias("amount_text"),
        parse_brl_amount(F.col("vl_saldo_final")).alias("amount"),
    )


def coerced_amounts(ledger: DataFrame) -> DataFrame:
    """Every line with its closing balance read as dot-decimal text, junk as 0."""
    return ledger.select(
        *LINE_IDENTITY,
        F.col("vl_saldo_final").alias("amount_text"),
        coerce_amount(F.col("vl_saldo_final")).alias("amount"),
    )


def member_periods(ledger: DataFrame) -> DataFrame:
    """One row per member with its lineage quarter and year and its line count."""
    return (
        ledger.groupBy("member")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "member",
            lineage_quarter(F.col("member")).alias("trimestre"),
            lineage_year(F.col("member")).alias("ano"),
            "lines",
        )
    )


def member_quarter_dates(ledger: DataFrame) -> DataFrame:
    """One row per member with its lineage year, quarter and the quarter's first day."""
    members = ledger.select("member").distinct()
    ano = lineage_year(F.col("member"))
    trimestre = lineage_quarter(F.col("member"))
    return members.select(
        "member",
        ano.alias("ano"),
        trimestre.alias("trimestre"),
        quarter_start_date(ano, trimestre).alias("data_referencia"),
    )


def expense_ledger(ledger: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX) -> DataFrame:
    """The canonical expense ledger of landed lines, lineage kept in ``arquivo_origem``."""
    return expense_lines(ledger, prefix).select(
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        parse_brl_amount(F.col("vl_saldo_final")).alias("vl_saldo_final"),
        F.col("member").alias("arquivo_origem"),
    )


def union_ledgers(*ledgers: DataFrame) -> DataFrame:
    """UNION ALL by column name; repeated rows stay and empty inputs add nothing."""
    combined = None
    for part in ledgers:
        combined = part if combined is None else combined.unionByName(
            part, allowMissingColumns=True
        )
    return combined


# DuckDB SQL stating what the column jobs return.

PARSED_AMOUNTS_SQL = """
SELECT archive, member, line_no, loaded_at, vl_saldo_final AS amount_text,
       CASE WHEN vl_saldo_final IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)),
                          CAST(0 AS DECIMAL(15,2))) END AS amount
FROM ledger_lines
"""

COERCED_AMOUNTS_SQL = """
SELECT archive, member, line_no, loaded_at, vl_saldo_final AS amount_text,
       coalesce(TRY_CAST(vl_saldo_final AS DECIMAL(15,2)), CAST(0 AS DECIMAL(15,2))) AS amount
FROM ledger_lines
"""

MEMBER_PERIODS_SQL = """
SELECT member,
       coalesce(TRY_CAST(regexp_extract(member, '([0-9])T', 1) AS INTEGER), 0) AS trimestre,
       coalesce(TRY_CAST(regexp_extract(member, '([0-9]{4})', 1) AS INTEGER), 0) AS ano,
       count(*) AS lines
FROM ledger_lines GROUP BY member
"""

MEMBER_QUARTER_DATES_SQL = """
SELECT member, ano, trimestre,
       make_date(ano, CASE WHEN trimestre BETWEEN 1 AND 4 THEN trimestre * 3 - 2 ELSE 1 END, 1) AS data_referencia
FROM (SELECT DISTINCT member,
             coalesce(TRY_CAST(regexp_extract(member, '([0-9])T', 1) AS INTEGER), 0) AS trimestre,
             coalesce(TRY_CAST(regexp_extract(member, '([0-9]{4})', 1) AS INTEGER), 0) AS ano
      FROM ledger_lines)
"""

EXPENSE_LEDGER_SQL = """
SELECT reg_ans, cd_conta_contabil, descricao,
       CASE WHEN vl_saldo_final IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)),
                          CAST(0 AS DECIMAL(15,2))) END AS vl_saldo_final,
       member AS arquivo_origem
FROM ledger_lines WHERE cd_conta_contabil LIKE '4%'
"""


def account_group_totals(
    ledger: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX, group_digits: int = 2
) -> DataFrame:
    """Expense totals per filing period and account group.

    The group is the first ``group_digits`` characters of the account code
    (``41`` holds the claims accounts); the period is the member's lineage
    year and quarter. Repeated lines count, as in consolidation; the total is
    the sum of the parsed amounts, nulls ignored, 0 if none.
    """
    lines = expense_lines(ledger, prefix).select(
        lineage_year(F.col("member")).alias("Ano"),
        lineage_quarter(F.col("member")).alias("Trimestre"),
        F.substring(F.col("cd_conta_contabil"), 1, group_digits).alias("account_group"),
        parse_brl_amount(F.col("vl_saldo_final")).alias("amount"),
        "reg_ans",
    )
    return lines.groupBy("Ano", "Trimestre", "account_group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount").cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias("total"),
        F.count_distinct("reg_ans").alias("operators"),
    )


ACCOUNT_GROUP_TOTALS_SQL = """
SELECT coalesce(TRY_CAST(regexp_extract(member, '([0-9]{4})', 1) AS INTEGER), 0) AS "Ano",
       coalesce(TRY_CAST(regexp_extract(member, '([0-9])T', 1) AS INTEGER), 0) AS "Trimestre",
       substr(cd_conta_contabil, 1, 2) AS account_group,
       count(*) AS lines,
       coalesce(CAST(sum(CASE WHEN vl_saldo_final IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)), 0) END)
            AS DECIMAL(25,2)), CAST(0 AS DECIMAL(25,2))) AS total,
       count(DISTINCT reg_ans) AS operators
FROM ledger_lines WHERE cd_conta_contabil LIKE '4%'
GROUP BY ALL
"""
