"""The star schema: expense fact, operator dimension and their join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.periods import quarter_start_date
from balancete.operators.ordering import LINE_ORDER, first_by_order, order_key
from balancete.plans.sizing import bounded_broadcast
from balancete.schemas import MONEY_TOTAL

FACT_COLUMNS = ("cnpj", "data_referencia", "valor_despesa")
DIMENSION_COLUMNS = ("cnpj", "razao_social", "uf", "modalidade")


def build_fact(enriched: DataFrame, *more: str) -> DataFrame:
    """One fact row per enriched entry, dated on the first day of its quarter, with ``more`` of its columns."""
    return enriched.select(
        F.col("CNPJ").alias("cnpj"),
        quarter_start_date(F.col("Ano"), F.col("Trimestre")).alias("data_referencia"),
        F.col("ValorDespesas").alias("valor_despesa"),
        *more,
    )


def build_dimension(enriched: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per CNPJ with the name, state and category of its first enriched row."""
    first = first_by_order(
        enriched, ["CNPJ"], ["RazaoSocial", "UF", "Modalidade"], order
    )
    return first.select(
        F.col("CNPJ").alias("cnpj"),
        F.col("RazaoSocial").alias("razao_social"),
        F.col("UF").alias("uf"),
        F.col("Modalidade").alias("modalidade"),
    )


def star_join(
    fact: DataFrame, dimension: DataFrame, dimension_rows: int | None = None
) -> DataFrame:
    """Every fact row with its operator's name, state and category."""
    return fact.join(bounded_broadcast(dimension, dimension_rows), "cnpj", "inner").select(
        *FACT_COLUMNS, "razao_social", "uf", "modalidade"
    )


def operator_quarters(enriched: DataFrame) -> DataFrame:
    """Total and entries per CNPJ, year and quarter, with the operator's dimension columns.

    The period reports need no more than this: one row per operator quarter,
    however many entries there are.
    """
    attributes = F.struct(
        F.col("RazaoSocial").alias("razao_social"), F.col("UF").alias("uf"), F.col("Modalidade").alias("modalidade")
    )
    quarters = enriched.groupBy(
        F.col("CNPJ").alias("cnpj"), F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre")
    ).agg(
        F.sum("ValorDespesas").cast(MONEY_TOTAL).alias("total"),
        F.count(F.lit(1)).alias("entries"),
        F.min(F.struct(order_key(LINE_ORDER).alias("line"), attributes.alias("attributes"))).alias("first"),
    )
    # An operator has as many rows here as it has filed quarters, so none fills a task.
    return quarters.withColumn("first", F.min("first").over(Window.partitionBy("cnpj"))).select(
        "cnpj",
        "ano",
        "trimestre",
        quarter_start_date(F.col("ano"), F.col("trimestre")).alias("data_referencia"),
        "total",
        "entries",
        "first.attributes.*",
    )


def operators_of(quarters: DataFrame) -> DataFrame:
    """The dimension, from the table of :func:`operator_quarters`."""
    return quarters.select(*DIMENSION_COLUMNS).distinct()


def orphan_facts(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows whose CNPJ has no dimension row; empty for a consistent schema."""
    return fact.join(dimension.select("cnpj"), "cnpj", "left_anti")
