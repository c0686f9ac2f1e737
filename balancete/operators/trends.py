"""How an operator's quarterly expenses vary, shift and spread."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.worker_code import ship_by_value

ship_by_value(__name__)

# Size of the quantile sketches: with it, ranks are off by less than a third of one percent.
SKETCH_SIZE = 1000


def is_dated():
    """Whether an entry's year and quarter name a quarter."""
    return (F.col("ano") > 0) & F.col("trimestre").between(1, 4)


def expense_volatility(operator_quarters: DataFrame) -> DataFrame:
    """Each operator quarter's distance from the operator's mean quarter, in standard deviations.

    Quarters weigh the same, and those without entries don't count.
    """
    own = Window.partitionBy("cnpj")
    total = F.col("total").cast("double")
    steady = F.min("total").over(own) == F.max("total").over(own)
    deviation = F.when(steady, 0.0).otherwise(F.stddev_samp(total).over(own))
    return (
        operator_quarters.filter(is_dated())
        .withColumns({"media_trimestral": F.avg(total).over(own), "desvio_padrao": deviation})
        .select(
            F.col("cnpj").alias("CNPJ"),
            F.col("ano").alias("Ano"),
            F.col("trimestre").alias("Trimestre"),
            "total",
            "media_trimestral",
            "desvio_padrao",
            F.when(F.col("desvio_padrao") == 0, 0.0)
            .otherwise((total - F.col("media_trimestral")) / F.col("desvio_padrao"))
            .alias("desvios"),
        )
    )


def best_cut(totals: list[Decimal], least: int = 2) -> tuple[int, float, float, float]:
    """Where a series falls into two levels: (length of the first part, both means, clarity).

    The cut leaves the smallest sum of squared distances from the parts' means,
    compared as fractions; the clarity is the share of the squared distances
    from the overall mean that it explains.
    """
    values = [Fraction(total) for total in totals]

    def spread(part: list[Fraction]) -> Fraction:
        return sum(x * x for x in part) - sum(part) ** 2 / len(part)

    left, cut = min((spread(values[:k]) + spread(values[k:]), k) for k in range(least, len(values) - least + 1))
    whole = spread(values)
    means = (float(sum(part) / len(part)) for part in (values[:cut], values[cut:]))
    return cut, *means, float(1 - left / whole) if whole else 0.0


LEVELS = StructType([StructField("cut", IntegerType()), *[StructField(name, DoubleType()) for name in ("media_antes", "media_depois", "clareza")]])


@F.pandas_udf(LEVELS)
def _best_cuts(totals: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_cut(list(series)) for series in totals], columns=LEVELS.fieldNames())


def expense_level_shifts(operator_quarters: DataFrame) -> DataFrame:
    """The quarter from which each operator's totals stay at another level, and how clear that is.

    Only operators with four quarters or more; missing quarters are skipped. An
    operator's quarters are one short array.
    """
    series = operator_quarters.filter(is_dated()).groupBy("cnpj").agg(
        F.array_sort(F.collect_list(F.struct("ano", "trimestre", "total"))).alias("quarters")
    )
    found = series.filter(F.size("quarters") >= 4).withColumn("found", _best_cuts(F.col("quarters.total")))
    first = F.element_at("quarters", F.col("found.cut") + 1)
    return found.select(
        F.col("cnpj").alias("CNPJ"),
        first["ano"].alias("Ano"),
        first["trimestre"].alias("Trimestre"),
        "found.media_antes",
        "found.media_depois",
        "found.clareza",
    )


def quarter_sketches(enriched: DataFrame) -> DataFrame:
    """A mergeable quantile sketch of the entries of each quarter, and their number.

    Small enough to keep: reports over any span merge these and never read the entries again.
    """
    entries = enriched.select(F.col("Ano").alias("ano"), F.col("Trimestre").alias("trimestre"), F.col("ValorDespesas").cast("double").alias("amount"))
    return entries.filter(is_dated()).groupBy("ano", "trimestre").agg(
        F.count("*").alias("entries"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def quantiles_of_spans(sketches: DataFrame) -> DataFrame:
    """Median and 95th percentile of the entries in every span of quarters, from their sketches."""
    quarter = F.struct("ano", "trimestre")
    numbered = sketches.withColumn("quarter", quarter)
    market = numbered.agg(F.collect_set("quarter").alias("quarters")).scalar()
    spans = (
        numbered.withColumn("market", market)
        .withColumn("first", F.explode(F.filter("market", lambda q: q <= F.col("quarter"))))
        .withColumn("last", F.explode(F.filter("market", lambda q: q >= F.col("quarter"))))
        .groupBy("first", "last")
        .agg(F.sum("entries").alias("entries"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    )
    return spans.select(
        F.col("first.ano").alias("ano_inicial"),
        F.col("first.trimestre").alias("trimestre_inicial"),
        F.col("last.ano").alias("ano_final"),
        F.col("last.trimestre").alias("trimestre_final"),
        "entries",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("mediana"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95"),
    )


EXPENSE_VOLATILITY_SQL = EXPENSE_FLOW_SQL + """
, quarters AS (
    SELECT "CNPJ", "Ano", "Trimestre", CAST(sum("ValorDespesas") AS DECIMAL(25,2)) AS total
    FROM enriched WHERE "Ano" > 0 AND "Trimestre" BETWEEN 1 AND 4 GROUP BY ALL),
means AS (
    SELECT "CNPJ", avg(CAST(total AS DOUBLE)) AS media_trimestral,
           CASE WHEN count(DISTINCT total) = 1 THEN 0 ELSE stddev_samp(CAST(total AS DOUBLE)) END AS desvio_padrao
    FROM quarters GROUP BY "CNPJ")
SELECT "CNPJ", "Ano", "Trimestre", total, media_trimestral, desvio_padrao,
       CASE WHEN desvio_padrao = 0 THEN 0 ELSE (CAST(total AS DOUBLE) - media_trimestral) / desvio_padrao END AS desvios
FROM quarters JOIN means USING ("CNPJ")
"""
