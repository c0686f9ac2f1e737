"""Period reports over the operator quarters and the validated entries.

``quarters`` is the table of :func:`balancete.operators.star.operator_quarters`:
the total and entries of each operator quarter with the operator's attributes.
All reports are grouped aggregates (partial aggregation before the shuffle, so a
hot operator or state never lands whole in one task) followed, where the report
is a top-k, by a sort with limit that plans as ``TakeOrderedAndProject``. Every
ordering has a tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.exact import divide_round_half_up
from balancete.operators.enrich import UNKNOWN_ATTRIBUTE
from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.schemas import MONEY_TOTAL


def _zero_total() -> F.Column:
    return F.lit(0).cast(MONEY_TOTAL)


def _total() -> F.Column:
    return F.sum("total").cast(MONEY_TOTAL)


def known_states(quarters: DataFrame) -> DataFrame:
    """Operator quarters with a state: not null and not the unknown-state sentinel."""
    return quarters.filter(F.col("uf").isNotNull() & (F.col("uf") != F.lit(UNKNOWN_ATTRIBUTE)))


def summarize_by_name_and_state(enriched: DataFrame) -> DataFrame:
    """Per (name, state): total, half-up mean, sample deviation and entry count.

    Rows with a null key are left out; namesakes with different tax IDs pool.
    """
    grouped = (
        enriched.filter(F.col("RazaoSocial").isNotNull() & F.col("UF").isNotNull())
        .groupBy("RazaoSocial", "UF")
        .agg(
            F.sum("ValorDespesas").cast(MONEY_TOTAL).alias("Total_Despesas"),
            F.stddev_samp(F.col("ValorDespesas").cast("double")).alias("_sd"),
            F.count(F.lit(1)).alias("Qtd_Registros"),
        )
    )
    return grouped.select(
        "RazaoSocial",
        "UF",
        "Total_Despesas",
        F.round(F.col("Total_Despesas") / F.col("Qtd_Registros"), 2)
        .cast(MONEY_TOTAL)
        .alias("Media_Despesas"),
        F.round(F.coalesce(F.col("_sd"), F.lit(0.0)), 2).alias("Desvio_Padrao"),
        "Qtd_Registros",
    ).orderBy(F.desc("Total_Despesas"), F.asc("RazaoSocial"), F.asc("UF"))


def operator_quarter_totals(quarters: DataFrame) -> DataFrame:
    """Per (cnpj, quarter's first day): name, total and entries."""
    return (
        quarters.groupBy("cnpj", "data_referencia", "razao_social")
        .agg(_total().alias("total"), F.sum("entries").alias("entries"))
        .select("cnpj", "data_referencia", "razao_social", "total", "entries")
    )


def market_quarter_mean(quarters: DataFrame) -> DataFrame:
    """Per quarter: market total, entries and mean entry (per entry, not per operator)."""
    return quarters.groupBy("data_referencia").agg(
        _total().alias("total"),
        F.sum("entries").alias("entries"),
    ).select(
        "data_referencia",
        "total",
        "entries",
        (F.col("total").cast("double") / F.col("entries")).alias("media_mercado"),
    )


def market_comparison(operator_totals: DataFrame, market: DataFrame) -> DataFrame:
    """Flags operator quarters whose total beats the market's mean entry, exactly.

    ``total > market_total / entries`` is decided as ``total * entries > market_total``.
    The market side has one row per quarter, a bounded size, and is broadcast.
    """
    m = market.select(
        "data_referencia",
        F.col("total").alias("_market_total"),
        F.col("entries").alias("_market_entries"),
        "media_mercado",
    )
    joined = operator_totals.join(F.broadcast(m), "data_referencia", "inner")
    above = (
        F.col("total").cast("decimal(38,2)") * F.col("_market_entries").cast("decimal(20,0)")
    ) > F.col("_market_total")
    return joined.select(
        "cnpj",
        "data_referencia",
        "total",
        "media_mercado",
        above.alias("acima"),
        "razao_social",
    )


def above_market_operators(comparison: DataFrame) -> DataFrame:
    """Per CNPJ: quarters above the market, kept when at least 2; no order, no limit."""
    return (
        comparison.groupBy("cnpj", "razao_social")
        .agg(F.count_if(F.col("acima")).alias("qtd_trimestres_acima"))
        .filter(F.col("qtd_trimestres_acima") >= 2)
        .select("cnpj", "razao_social", "qtd_trimestres_acima")
    )


def above_market_top_names(comparison: DataFrame, k: int = 10) -> DataFrame:
    """Per name (namesakes pooled): above-market quarters, at least 2, top ``k``."""
    return (
        comparison.groupBy("razao_social")
        .agg(F.count_if(F.col("acima")).alias("qtd_trimestres_acima"))
        .filter(F.col("qtd_trimestres_acima") >= 2)
        .orderBy(F.desc("qtd_trimestres_acima"), F.asc("razao_social"))
        .limit(k)
    )


def period_endpoints(quarters: DataFrame) -> DataFrame:
    """Each operator's totals in the market's first and last quarter, with growth.

    The bounds are scalar subqueries over the quarters; one grouped pass then sums
    both endpoints per CNPJ, so no self-join is needed.
    """
    first = quarters.select(F.min("data_referencia")).scalar()
    last = quarters.select(F.max("data_referencia")).scalar()
    flagged = quarters.select(
        "cnpj",
        "razao_social",
        "total",
        (F.col("data_referencia") == first).alias("_is_first"),
        (F.col("data_referencia") == last).alias("_is_last"),
    ).filter(F.col("_is_first") | F.col("_is_last"))
    per_cnpj = (
        flagged.groupBy("cnpj", "razao_social")
        .agg(
            F.sum(F.when(F.col("_is_first"), F.col("total")))
            .cast(MONEY_TOTAL)
            .alias("valor_inicial"),
            F.sum(F.when(F.col("_is_last"), F.col("total")))
            .cast(MONEY_TOTAL)
            .alias("valor_final"),
            F.count_if(F.col("_is_first")).alias("_n_first"),
            F.count_if(F.col("_is_last")).alias("_n_last"),
        )
        .filter(
            (F.col("_n_first") > 0) & (F.col("_n_last") > 0) & (F.col("valor_inicial") > 0)
        )
    )
    growth = divide_round_half_up(
        F.col("valor_final") - F.col("valor_inicial"),
        F.col("valor_inicial"),
        scale=2,
        places=2,
        factor=100,
    )
    return per_cnpj.select(
        "cnpj",
        "razao_social",
        "valor_inicial",
        "valor_final",
        growth.alias("crescimento_pct"),
    )


def top_growth(endpoints: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest growths, ties by CNPJ, numbered from 1.

    The numbering window runs over the ``k`` rows left after the limit.
    """
    order = [F.desc("crescimento_pct"), F.asc("cnpj")]
    top = endpoints.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "razao_social",
        "valor_inicial",
        "valor_final",
        "crescimento_pct",
    )


def top_states(quarters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest totals, with mean per entry and operators."""
    return (
        known_states(quarters)
        .groupBy("uf")
        .agg(
            _total().alias("total_despesas_estado"),
            F.sum("entries").alias("_entries"),
            F.count_distinct("cnpj").alias("qtd_operadoras"),
        )
        .select(
            "uf",
            "total_despesas_estado",
            (F.col("total_despesas_estado").cast("double") / F.col("_entries")).alias(
                "media_por_lancamento"
            ),
            "qtd_operadoras",
        )
        .orderBy(F.desc("total_despesas_estado"), F.asc("uf"))
        .limit(k)
    )


def top_operators(quarters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with the highest totals, all states and tax IDs pooled."""
    return (
        quarters.groupBy("razao_social")
        .agg(_total().alias("total"))
        .orderBy(F.desc("total"), F.asc("razao_social"))
        .limit(k)
    )


def approx_top_operators(quarters: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` names by total, summed in floating point instead of exact decimals.

    A double sum avoids the arbitrary-precision decimal aggregation; its error
    is far below one percent of any total.
    """
    return (
        quarters.groupBy("razao_social")
        .agg(F.sum(F.col("total").cast("double")).alias("total_estimate"))
        .orderBy(F.desc("total_estimate"), F.asc("razao_social"))
        .limit(k)
    )


def state_distribution(quarters: DataFrame) -> DataFrame:
    """Total for every known state, largest first, ties by state."""
    return (
        known_states(quarters)
        .groupBy("uf")
        .agg(_total().alias("total"))
        .orderBy(F.desc("total"), F.asc("uf"))
    )


def approx_state_operator_counts(quarters: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct operators per known state (HyperLogLog++ sketch)."""
    return (
        known_states(quarters)
        .groupBy("uf")
        .agg(
            F.approx_count_distinct("cnpj", rsd=relative_sd)
            .cast("double")
            .alias("operators_estimate")
        )
    )


def totals_by_period(quarters: DataFrame, attribute: str) -> DataFrame:
    """Per (attribute, quarter): total, entries and exact distinct operators."""
    return quarters.groupBy(attribute, "data_referencia").agg(
        _total().alias("total"),
        F.sum("entries").alias("entries"),
        F.count_distinct("cnpj").alias("operators"),
    )


def global_kpis(quarters: DataFrame) -> DataFrame:
    """One row: grand total and mean entry, both 0 without any entry."""
    agg = quarters.agg(_total().alias("_t"), F.sum("entries").alias("_n"))
    return agg.select(
        F.coalesce(F.col("_t"), _zero_total()).alias("total_geral"),
        F.when(F.col("_n") > 0, F.col("_t").cast("double") / F.col("_n"))
        .otherwise(F.lit(0.0))
        .alias("media_lancamento"),
    )


def _ordered_list(frame: DataFrame, sort_key: str, fields) -> F.Column:
    """A scalar subquery: the (small) frame's rows as an array ordered by ``sort_key``."""
    collected = frame.agg(
        F.array_sort(F.collect_list(F.struct(sort_key, *fields))).alias("_rows")
    )
    return collected.select(
        F.transform(F.col("_rows"), lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    ).scalar()


def statistics_document(quarters: DataFrame) -> DataFrame:
    """One record: KPIs, the top five names and the full state distribution.

    Both lists are small (five rows; one per state) and ordered by an explicit
    sort key inside the array, so their order does not depend on partitions.
    """
    top = top_operators(quarters).select(
        F.struct(
            (-F.col("total")).alias("neg_total"), F.col("razao_social").alias("name_key")
        ).alias("_k"),
        "razao_social",
        "total",
    )
    states = state_distribution(quarters).select(
        F.struct((-F.col("total")).alias("neg_total"), F.col("uf").alias("uf_key")).alias("_k"),
        "uf",
        "total",
    )
    return global_kpis(quarters).select(
        "total_geral",
        "media_lancamento",
        _ordered_list(top, "_k", ["razao_social", "total"]).alias("top_5_operadoras"),
        _ordered_list(states, "_k", ["uf", "total"]).alias("distribuicao_uf"),
    )


def rejected_by_operator(rejected: DataFrame) -> DataFrame:
    """Per (CNPJ, reason) of the quarantine: entries, amount and distinct names."""
    return rejected.groupBy("CNPJ", "motivo_rejeicao").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("ValorDespesas").cast(MONEY_TOTAL), _zero_total()).alias("amount"),
        F.count_distinct("RazaoSocial").alias("names"),
    )


def rejection_reason_counts(validated: DataFrame) -> DataFrame:
    """Per (year, quarter, reason), valid entries being the null reason."""
    return validated.groupBy("Ano", "Trimestre", "motivo_rejeicao").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("ValorDespesas").cast(MONEY_TOTAL), _zero_total()).alias("amount"),
    )


# DuckDB SQL stating what each report returns, over the flow's WITH chain.
# Means and growth use integer arithmetic so that half-up rounding is exact.

SUMMARY_BY_NAME_AND_STATE_SQL = EXPENSE_FLOW_SQL + """
SELECT "RazaoSocial", "UF",
       CAST(sum("ValorDespesas") AS DECIMAL(25,2)) AS "Total_Despesas",
       CAST(CAST((2 * CAST(sum("ValorDespesas") * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(25,2)) AS "Media_Despesas",
       round(coalesce(stddev_samp(CAST("ValorDespesas" AS DOUBLE)), 0), 2) AS "Desvio_Padrao",
       count(*) AS "Qtd_Registros"
FROM enriched
WHERE "RazaoSocial" IS NOT NULL AND "UF" IS NOT NULL
GROUP BY "RazaoSocial", "UF"
ORDER BY "Total_Despesas" DESC, "RazaoSocial", "UF"
"""

OPERATOR_QUARTER_TOTALS_SQL = EXPENSE_FLOW_SQL + """
SELECT t.cnpj, t.data_referencia, d.razao_social, t.total, t.entries
FROM (SELECT cnpj, data_referencia, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total, count(*) AS entries
      FROM fact GROUP BY cnpj, data_referencia) t
JOIN dimension d ON t.cnpj = d.cnpj
"""

MARKET_QUARTER_MEAN_SQL = EXPENSE_FLOW_SQL + """
SELECT data_referencia, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total, count(*) AS entries,
       CAST(sum(valor_despesa) AS DOUBLE) / count(*) AS media_mercado
FROM fact GROUP BY data_referencia
"""

_COMPARISON_SQL = """,
op AS (SELECT cnpj, data_referencia, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total FROM fact
       GROUP BY cnpj, data_referencia),
mk AS (SELECT data_referencia, sum(valor_despesa) AS mtotal, count(*) AS n FROM fact GROUP BY data_referencia),
cmp AS (SELECT op.cnpj, op.data_referencia, op.total, CAST(mk.mtotal AS DOUBLE) / mk.n AS media_mercado,
               op.total * mk.n > mk.mtotal AS acima, d.razao_social
        FROM op JOIN mk ON op.data_referencia = mk.data_referencia JOIN dimension d ON op.cnpj = d.cnpj)
"""

MARKET_COMPARISON_SQL = EXPENSE_FLOW_SQL + _COMPARISON_SQL + """
SELECT cnpj, data_referencia, total, media_mercado, acima FROM cmp
"""

ABOVE_MARKET_OPERATORS_SQL = EXPENSE_FLOW_SQL + _COMPARISON_SQL + """
SELECT cnpj, any_value(razao_social) AS razao_social, count(*) FILTER (WHERE acima) AS qtd_trimestres_acima
FROM cmp GROUP BY cnpj HAVING count(*) FILTER (WHERE acima) >= 2
"""

ABOVE_MARKET_TOP_NAMES_SQL = EXPENSE_FLOW_SQL + _COMPARISON_SQL + """
SELECT razao_social, count(*) FILTER (WHERE acima) AS qtd_trimestres_acima
FROM cmp GROUP BY razao_social HAVING count(*) FILTER (WHERE acima) >= 2
ORDER BY qtd_trimestres_acima DESC, razao_social LIMIT 10
"""

GLOBAL_KPIS_SQL = EXPENSE_FLOW_SQL + """
SELECT coalesce(CAST(sum(valor_despesa) AS DECIMAL(25,2)), CAST(0 AS DECIMAL(25,2))) AS total_geral,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(sum(valor_despesa) AS DOUBLE) / count(*) END AS media_lancamento
FROM fact
"""

_ENDPOINTS_SQL = """,
bounds AS (SELECT min(data_referencia) AS lo, max(data_referencia) AS hi FROM fact),
ini AS (SELECT cnpj, sum(valor_despesa) AS v FROM fact, bounds WHERE data_referencia = lo GROUP BY cnpj),
fin AS (SELECT cnpj, sum(valor_despesa) AS v FROM fact, bounds WHERE data_referencia = hi GROUP BY cnpj),
ends AS (
    SELECT ini.cnpj, d.razao_social,
           CAST(ini.v AS DECIMAL(25,2)) AS valor_inicial, CAST(fin.v AS DECIMAL(25,2)) AS valor_final,
           CAST((fin.v - ini.v) * 100 AS HUGEINT) * 10000 AS num, CAST(ini.v * 100 AS HUGEINT) AS den
    FROM ini JOIN fin ON ini.cnpj = fin.cnpj JOIN dimension d ON ini.cnpj = d.cnpj
    WHERE ini.v > 0),
growth AS (
    SELECT cnpj, razao_social, valor_inicial, valor_final,
           CAST(CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
               AS crescimento_pct
    FROM ends)
"""

PERIOD_ENDPOINTS_SQL = EXPENSE_FLOW_SQL + _ENDPOINTS_SQL + """
SELECT cnpj, razao_social, valor_inicial, valor_final, crescimento_pct FROM growth
"""

TOP_GROWTH_SQL = EXPENSE_FLOW_SQL + _ENDPOINTS_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY crescimento_pct DESC, cnpj) AS INTEGER) AS rank,
       razao_social, valor_inicial, valor_final, crescimento_pct
FROM growth ORDER BY crescimento_pct DESC, cnpj LIMIT 5
"""

TOP_STATES_SQL = EXPENSE_FLOW_SQL + """
SELECT uf, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total_despesas_estado,
       CAST(sum(valor_despesa) AS DOUBLE) / count(*) AS media_por_lancamento,
       count(DISTINCT cnpj) AS qtd_operadoras
FROM star WHERE uf IS NOT NULL AND uf <> 'Não Informado'
GROUP BY uf ORDER BY total_despesas_estado DESC, uf LIMIT 5
"""

TOP_OPERATORS_SQL = EXPENSE_FLOW_SQL + """
SELECT razao_social, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total
FROM star GROUP BY razao_social ORDER BY total DESC, razao_social LIMIT 5
"""

STATE_DISTRIBUTION_SQL = EXPENSE_FLOW_SQL + """
SELECT uf, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total
FROM star WHERE uf IS NOT NULL AND uf <> 'Não Informado'
GROUP BY uf ORDER BY total DESC, uf
"""

QUARTERLY_STATE_TOTALS_SQL = EXPENSE_FLOW_SQL + """
SELECT uf, data_referencia, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total, count(*) AS entries,
       count(DISTINCT cnpj) AS operators
FROM star GROUP BY uf, data_referencia
"""

MODALITY_QUARTER_TOTALS_SQL = EXPENSE_FLOW_SQL + """
SELECT modalidade, data_referencia, CAST(sum(valor_despesa) AS DECIMAL(25,2)) AS total, count(*) AS entries,
       count(DISTINCT cnpj) AS operators
FROM star GROUP BY modalidade, data_referencia
"""

REJECTED_BY_OPERATOR_SQL = EXPENSE_FLOW_SQL + """
SELECT "CNPJ", motivo_rejeicao, count(*) AS entries,
       coalesce(CAST(sum("ValorDespesas") AS DECIMAL(25,2)), CAST(0 AS DECIMAL(25,2))) AS amount,
       count(DISTINCT "RazaoSocial") AS names
FROM validated WHERE motivo_rejeicao IS NOT NULL GROUP BY "CNPJ", motivo_rejeicao
"""

REJECTION_REASON_COUNTS_SQL = EXPENSE_FLOW_SQL + """
SELECT "Ano", "Trimestre", motivo_rejeicao, count(*) AS entries,
       coalesce(CAST(sum("ValorDespesas") AS DECIMAL(25,2)), CAST(0 AS DECIMAL(25,2))) AS amount
FROM validated GROUP BY "Ano", "Trimestre", motivo_rejeicao
"""
