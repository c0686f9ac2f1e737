"""Registry data as it was known when each ledger line landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_brl_amount
from balancete.operators.enrich import UNKNOWN_ATTRIBUTE
from balancete.operators.ledger import LINE_IDENTITY, expense_lines
from balancete.plans.sizing import bounded_broadcast

VERSION_COLUMNS = ("snapshot_at", "cnpj", "razao_social", "modalidade", "uf")


def registry_versions(registry: DataFrame) -> DataFrame:
    """Each registration number once, with all its different rows as an array in snapshot order."""
    return registry.groupBy(F.col("registro_operadora").alias("reg_ans")).agg(
        F.array_sort(F.collect_set(F.struct(*VERSION_COLUMNS))).alias("versions")
    )


def registry_as_of(ledger: DataFrame, registry: DataFrame, registry_rows: int | None = None) -> DataFrame:
    """Expense lines with the registry row that was the latest when they landed.

    If all rows of an operator were taken later, the first of them stands in and
    ``known_then`` is false. The versions of a registration number are one row,
    so the join never multiplies lines; a newer snapshot changes no line that
    landed before it and already had a match.
    """
    lines = expense_lines(ledger).select(*LINE_IDENTITY, "reg_ans", parse_brl_amount(F.col("vl_saldo_final")).alias("amount"))
    joined = lines.join(bounded_broadcast(registry_versions(registry), registry_rows), "reg_ans", "left")
    known = F.filter("versions", lambda version: version["snapshot_at"] <= F.col("loaded_at"))
    found = F.coalesce(F.try_element_at(known, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    return joined.withColumn("found", found).select(
        *LINE_IDENTITY,
        "reg_ans",
        "amount",
        "found.cnpj",
        "found.razao_social",
        *[F.coalesce(f"found.{name}", F.lit(UNKNOWN_ATTRIBUTE)).alias(name) for name in ("modalidade", "uf")],
        "found.snapshot_at",
        (F.col("found.snapshot_at") <= F.col("loaded_at")).alias("known_then"),
    )


REGISTRY_AS_OF_SQL = """
WITH lines AS (
    SELECT row_number() OVER () AS id, *,
           CASE WHEN vl_saldo_final IS NOT NULL THEN
                coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)),
                         CAST(0 AS DECIMAL(15,2))) END AS amount
    FROM ledger_lines WHERE cd_conta_contabil LIKE '4%')
SELECT archive, member, line_no, loaded_at, reg_ans, amount, cnpj, razao_social,
       coalesce(modalidade, 'Não Informado') AS modalidade, coalesce(uf, 'Não Informado') AS uf, snapshot_at,
       snapshot_at <= loaded_at AS known_then
FROM lines LEFT JOIN (SELECT DISTINCT * FROM operator_registry) ON reg_ans = registro_operadora
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at <= loaded_at DESC,
    CASE WHEN snapshot_at <= loaded_at THEN loaded_at - snapshot_at ELSE snapshot_at - loaded_at END) = 1
"""
