"""The ledger as it now stands, and what its repeats and restatements change.

A line can land more than once: as an identical copy, or restated with a later
landing time. The settled ledger holds each filed line once, at its latest
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.plans.sizing import dealt
from balancete.schemas import MONEY_TOTAL

LINE_KEY = ("archive", "member", "line_no")


def settle_ledger(lines: DataFrame) -> DataFrame:
    """Each (archive, member, line number) once, with all columns of its latest landing.

    A version without a landing time counts as the earliest. Few lines land again,
    so they are dealt to tasks before they are grouped: grouping a large part of a
    file first would hold nearly all of it in memory and make it no smaller.
    """
    others = [name for name in lines.columns if name not in LINE_KEY]
    latest = F.max_by(F.struct(*others), F.struct("loaded_at")).alias("latest")
    settled = dealt(lines, *LINE_KEY).groupBy(*LINE_KEY).agg(latest).select(*LINE_KEY, "latest.*")
    return settled.select(*lines.columns)


def restatement_impact(published: DataFrame, settled: DataFrame) -> DataFrame:
    """Totals and entries of each operator period, from all lines and from settled ones."""

    def side(enriched: DataFrame, name: str) -> DataFrame:
        amount = F.col("ValorDespesas").cast(MONEY_TOTAL)
        return enriched.select(
            "CNPJ",
            "Ano",
            "Trimestre",
            *[F.when(F.lit(name == s), amount).alias(f"{s}_amount") for s in ("published", "settled")],
        )

    def total(name: str):
        return F.coalesce(F.sum(f"{name}_amount"), F.lit(0)).cast(MONEY_TOTAL)

    return (
        side(published, "published").union(side(settled, "settled"))
        .groupBy("CNPJ", "Ano", "Trimestre")
        .agg(
            total("published").alias("published_total"),
            total("settled").alias("settled_total"),
            F.count("published_amount").alias("published_entries"),
            F.count("settled_amount").alias("settled_entries"),
        )
        .withColumn("change", (F.col("settled_total") - F.col("published_total")).cast(MONEY_TOTAL))
    )


def operator_quarter_gaps(operator_quarters: DataFrame) -> DataFrame:
    """Quarters without expenses of an operator that had some before, where the market has some.

    Quarters are numbered through, and an
    operator's quarters are one small array, so each operator is one row until
    its gaps are listed. Entries without a year or quarter are counted apart.
    """
    dated = (F.col("ano") > 0) & F.col("trimestre").between(1, 4)
    quarter = F.when(dated, F.col("ano") * 4 + F.col("trimestre") - 1)
    numbered = operator_quarters.withColumn("quarter", quarter)
    market = numbered.agg(F.collect_set("quarter").alias("quarters")).scalar()
    operators = numbered.groupBy(F.col("cnpj").alias("CNPJ"), "razao_social").agg(
        F.collect_set("quarter").alias("own"),
        F.sum(F.when(F.col("quarter").isNull(), F.col("entries")).otherwise(0)).alias("undated_entries"),
    )
    gaps = operators.withColumn("gap", F.explode(F.array_except(market, "own"))).filter(F.col("gap") > F.array_min("own"))
    before = F.array_max(F.filter("own", lambda q: q < F.col("gap")))
    return gaps.withColumn("before", before).select(
        "CNPJ",
        F.floor(F.col("gap") / 4).cast("int").alias("Ano"),
        (F.col("gap") % 4 + 1).cast("int").alias("Trimestre"),
        "razao_social",
        F.floor(F.col("before") / 4).cast("int").alias("last_ano"),
        (F.col("before") % 4 + 1).cast("int").alias("last_trimestre"),
        (F.array_max("own") > F.col("gap")).alias("resumed"),
        "undated_entries",
    )


SETTLED_LEDGER_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM ledger_lines)
QUALIFY row_number() OVER (PARTITION BY archive, member, line_no ORDER BY loaded_at DESC NULLS LAST) = 1
"""

OPERATOR_QUARTER_GAPS_SQL = EXPENSE_FLOW_SQL + """
, dated AS (SELECT DISTINCT "CNPJ", "Ano", "Trimestre", "Ano" * 4 + "Trimestre" AS q
            FROM enriched WHERE "Ano" > 0 AND "Trimestre" BETWEEN 1 AND 4),
market AS (SELECT DISTINCT "Ano", "Trimestre", q FROM dated),
missing AS (SELECT o."CNPJ", m."Ano", m."Trimestre", m.q
            FROM (SELECT "CNPJ", min(q) AS first_q FROM dated GROUP BY 1) o JOIN market m ON m.q > o.first_q
            WHERE NOT EXISTS (FROM dated d WHERE d."CNPJ" = o."CNPJ" AND d.q = m.q))
SELECT g."CNPJ", g."Ano", g."Trimestre", any_value(n.razao_social) AS razao_social,
       CAST(arg_max(d."Ano", d.q) FILTER (d.q < g.q) AS INTEGER) AS last_ano,
       CAST(arg_max(d."Trimestre", d.q) FILTER (d.q < g.q) AS INTEGER) AS last_trimestre,
       bool_or(d.q > g.q) AS resumed,
       (SELECT count(*) FROM enriched e WHERE e."CNPJ" = g."CNPJ"
        AND NOT ("Ano" > 0 AND "Trimestre" BETWEEN 1 AND 4)) AS undated_entries
FROM missing g JOIN dated d USING ("CNPJ") JOIN dimension n ON n.cnpj = g."CNPJ"
GROUP BY g."CNPJ", g."Ano", g."Trimestre", g.q
"""
