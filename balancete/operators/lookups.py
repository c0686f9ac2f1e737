"""Interactive lookups over the dimension and fact: search, pages, detail, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions.text import ascii_lower_text, contains_like
from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.operators.ordering import number_rows


def search_operators(dimension: DataFrame, term: str | None = None) -> DataFrame:
    """Dimension rows whose name or CNPJ contains ``term`` under SQL ``LIKE`` rules.

    ``%`` and ``_`` in the term are wildcards, only ASCII letters fold case, and
    a null or empty term selects every row.
    """
    if not term:
        return dimension
    return dimension.filter(
        F.coalesce(contains_like(F.col("razao_social"), term), F.lit(False))
        | F.coalesce(contains_like(F.col("cnpj"), term), F.lit(False))
    )


def operator_listing(
    dimension: DataFrame, page: int = 1, limit: int = 10, term: str | None = None
) -> DataFrame:
    """One page of the search result sorted by name then CNPJ, with total and pages.

    The page is a sort with offset and limit (a top-k, not a full sort to one
    task); the total is a scalar count subquery.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    found = search_operators(dimension, term)
    order = [F.asc("razao_social"), F.asc("cnpj")]
    offset = (page - 1) * limit
    rows = found.orderBy(*order).offset(offset).limit(limit)
    total = found.select(F.count(F.lit(1))).scalar()
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return rows.select(
        position.cast("long").alias("position"),
        "cnpj",
        "razao_social",
        "uf",
        "modalidade",
        total.alias("total"),
        F.ceil(total / F.lit(limit)).cast("long").alias("pages"),
    )


def lookup_operator(dimension: DataFrame, cnpj: "str | Column") -> DataFrame:
    """The dimension row whose CNPJ equals ``cnpj`` exactly (no unmasking); maybe none."""
    return dimension.filter(F.col("cnpj") == _as_column(cnpj))


def operator_history(fact: DataFrame, dimension: DataFrame, cnpj: "str | Column") -> DataFrame:
    """Every fact entry of one existing operator, newest first, numbered from 1.

    The existence check is a semi join with the operator's dimension row; the
    numbering is a distributed sort, so even the largest operator's history
    is never gathered into one task.
    """
    known = lookup_operator(dimension, cnpj).select("cnpj")
    entries = fact.filter(F.col("cnpj") == _as_column(cnpj)).join(known, "cnpj", "left_semi")
    numbered = number_rows(entries, [F.desc("data_referencia"), F.desc("valor_despesa")])
    return numbered.select("position", "data_referencia", "valor_despesa")


def first_cnpj(dimension: DataFrame) -> Column:
    """A scalar subquery: the smallest CNPJ of the dimension, as a sample operator."""
    return dimension.select(F.min("cnpj")).scalar()


def _as_column(value: "str | Column") -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _ascii_fold_sql(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def search_operators_sql(term: str | None) -> str:
    """DuckDB SQL of :func:`search_operators` over the flow's dimension."""
    if not term:
        return EXPENSE_FLOW_SQL + "SELECT cnpj, razao_social, uf, modalidade FROM dimension"
    pattern = "'%" + ascii_lower_text(term).replace("'", "''") + "%'"
    return EXPENSE_FLOW_SQL + (
        "SELECT cnpj, razao_social, uf, modalidade FROM dimension "
        f"WHERE {_ascii_fold_sql('razao_social')} LIKE {pattern} "
        f"OR {_ascii_fold_sql('cnpj')} LIKE {pattern}"
    )


def operator_listing_sql(page: int = 1, limit: int = 10, term: str | None = None) -> str:
    """DuckDB SQL of :func:`operator_listing`."""
    found = search_operators_sql(term)
    lo, hi = (page - 1) * limit + 1, page * limit
    return f"""
SELECT * FROM (
    SELECT ROW_NUMBER() OVER (ORDER BY razao_social, cnpj) AS position, cnpj, razao_social, uf, modalidade,
           count(*) OVER () AS total, CAST(ceil(count(*) OVER () / {limit}) AS BIGINT) AS pages
    FROM ({found}) AS found)
WHERE position BETWEEN {lo} AND {hi}
"""


SEARCH_SAUDE_SQL = search_operators_sql("saude")
FIRST_PAGE_SQL = operator_listing_sql()

LOOKUP_FIRST_CNPJ_SQL = EXPENSE_FLOW_SQL + """
SELECT cnpj, razao_social, uf, modalidade FROM dimension
WHERE cnpj = (SELECT min(cnpj) FROM dimension)
"""

HISTORY_FIRST_CNPJ_SQL = EXPENSE_FLOW_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY data_referencia DESC, valor_despesa DESC) AS position,
       data_referencia, valor_despesa
FROM fact WHERE cnpj = (SELECT min(cnpj) FROM dimension)
"""
