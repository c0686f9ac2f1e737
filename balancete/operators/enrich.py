"""Registry reduction and enrichment of valid entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.ordering import first_by_order
from balancete.plans.sizing import bounded_broadcast

# Written where the registry has no category or state for an entry.
UNKNOWN_ATTRIBUTE = "Não Informado"

REGISTRY_BY_CNPJ_COLUMNS = (
    "cnpj",
    "registro_operadora",
    "razao_social",
    "modalidade",
    "uf",
    "snapshot_at",
)


def registry_by_cnpj(registry: DataFrame) -> DataFrame:
    """One registry row per non-null cnpj text: earliest snapshot, then smallest number."""
    values = [c for c in REGISTRY_BY_CNPJ_COLUMNS if c != "cnpj"]
    return first_by_order(
        registry.filter(F.col("cnpj").isNotNull()),
        ["cnpj"],
        values,
        ["snapshot_at", "registro_operadora"],
    )


def enrich(
    valid: DataFrame, registry: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """Adds ``Modalidade``, ``RegistroANS`` and ``UF`` from the reduced registry.

    Matching is on the exact CNPJ text, so each valid row gets at most one match
    and the row count is unchanged.
    """
    attributes = bounded_broadcast(
        registry_by_cnpj(registry).select(
            F.col("cnpj").alias("CNPJ"),
            F.col("modalidade").alias("_modalidade"),
            F.col("registro_operadora").alias("RegistroANS"),
            F.col("uf").alias("_uf"),
        ),
        registry_rows,
    )
    return (
        valid.join(attributes, "CNPJ", "left")
        .withColumn("Modalidade", F.coalesce(F.col("_modalidade"), F.lit(UNKNOWN_ATTRIBUTE)))
        .withColumn("UF", F.coalesce(F.col("_uf"), F.lit(UNKNOWN_ATTRIBUTE)))
        .drop("_modalidade", "_uf")
    )


REGISTRY_BY_CNPJ_SQL = """
SELECT cnpj, registro_operadora, razao_social, modalidade, uf, snapshot_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj ORDER BY snapshot_at, registro_operadora) AS rn
    FROM operator_registry WHERE cnpj IS NOT NULL)
WHERE rn = 1
"""
