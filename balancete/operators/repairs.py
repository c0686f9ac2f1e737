"""Recovering valid entries whose file name or identifiers were damaged on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.cnpj import cnpj_is_valid
from balancete.functions.periods import listed_archive_quarter, listed_archive_year, quarter_start_date
from balancete.functions.text import MISSING_TEXT, is_blank_name
from balancete.operators.validate import REASON_CNPJ
from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.plans.sizing import bounded_broadcast

SOURCE_LINEAGE, SOURCE_NAME, SOURCE_DATE, SOURCE_UNKNOWN = "linhagem", "nome", "data", "desconhecida"
REPAIR_NUMBER, REPAIR_CNPJ = "registro", "cnpj"


def recover_periods(enriched: DataFrame) -> DataFrame:
    """Entries dated by the first source that gives a usable period, which ``fonte`` names.

    In turn: the lineage period of the entry, the archive naming rule on the
    member's and then on the archive's name, and the quarter of the line's own
    date. ``enriched`` holds the entries with ``member``, ``archive`` and ``data``.
    """
    text = F.col("data")
    written = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).when(
        text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy"))
    )

    def period(year: Column, quarter: Column, source: str) -> Column:
        usable = year.between(1, 9999) & quarter.between(1, 4)
        return F.when(usable, F.struct(year.alias("Ano"), quarter.alias("Trimestre"), F.lit(source).alias("fonte")))

    names = [period(listed_archive_year(F.col(c)), listed_archive_quarter(F.col(c)), SOURCE_NAME) for c in ("member", "archive")]
    found = F.coalesce(
        period(F.col("Ano"), F.col("Trimestre"), SOURCE_LINEAGE), *names, period(F.year(written), F.quarter(written), SOURCE_DATE)
    )
    return enriched.withColumn("found", found).select(
        "CNPJ",
        "found.Ano",
        "found.Trimestre",
        quarter_start_date(F.col("found.Ano"), F.col("found.Trimestre")).alias("data_referencia"),
        "ValorDespesas",
        F.coalesce("found.fonte", F.lit(SOURCE_UNKNOWN)).alias("fonte"),
    )


def _padded(cnpj: Column) -> Column:
    """A tax ID of fewer than 14 digits and nothing else with the leading zeros it has lost."""
    return F.when(cnpj.rlike(r"\A[0-9]{1,13}\z"), F.lpad(cnpj, 14, "0")).otherwise(cnpj)


def repair_quarantine(
    rejected: DataFrame, registry: DataFrame, names: DataFrame, registry_rows: int | None = None
) -> DataFrame:
    """The quarantine with what its entries become when their identifiers are repaired.

    An entry whose line matched no registry row tries its registration number
    again without white space around it and without a final ``.0``. A tax ID that
    has lost leading zeros gets them back. ``repaired`` lists the entries that
    then pass every rule, one for each registry row found; it is empty for an
    entry that stays in quarantine. ``names`` are the canonical names by CNPJ.

    Identifiers are repaired and checked on the registry, not on the entries.
    """
    names = names.select(F.col("CNPJ").alias("repaired_cnpj"), "canonical_name")

    def passing(name: Column, repairs: Column) -> Column:
        named = F.coalesce("canonical_name", name, F.lit(MISSING_TEXT))
        passes = cnpj_is_valid(F.col("repaired_cnpj")) & ~is_blank_name(named)
        return F.when(passes, F.struct(F.col("repaired_cnpj").alias("CNPJ"), named.alias("RazaoSocial"), repairs.alias("reparo")))

    changed = ~_padded(F.col("cnpj")).eqNullSafe(F.col("cnpj"))
    by_number = (
        registry.withColumn("repaired_cnpj", _padded(F.col("cnpj")))
        .join(names, "repaired_cnpj", "left")
        .withColumn("entry", passing(F.col("razao_social"), F.when(changed, f"{REPAIR_NUMBER}+{REPAIR_CNPJ}").otherwise(REPAIR_NUMBER)))
        .groupBy(F.col("registro_operadora").alias("number"))
        .agg(F.collect_list("entry").alias("by_number"))
    )
    ids = rejected.select("CNPJ").distinct().withColumn("repaired_cnpj", _padded(F.col("CNPJ"))).filter("CNPJ != repaired_cnpj")
    ids = ids.join(names, "repaired_cnpj", "left").select("CNPJ", "repaired_cnpj", "canonical_name")
    number = F.regexp_replace(F.regexp_replace("reg_ans", r"(?U)\A\s+|\s+\z", ""), r"\.0\z", "")
    tried = (
        rejected.withColumn("number", F.when(F.col("snapshot_at").isNull(), number))
        .join(bounded_broadcast(by_number, registry_rows), "number", "left")
        .join(bounded_broadcast(ids, registry_rows), "CNPJ", "left")
    )
    by_cnpj = F.array_compact(F.array(passing(F.col("RazaoSocial"), F.lit(REPAIR_CNPJ))))
    repaired = F.when(F.col("by_number").isNotNull(), F.col("by_number")).otherwise(by_cnpj)
    repairable = (F.col("motivo_rejeicao") == REASON_CNPJ) & (F.col("ValorDespesas") > 0)
    none = F.array().cast("array<struct<CNPJ:string,RazaoSocial:string,reparo:string>>")
    return tried.withColumn("repaired", F.when(repairable, repaired).otherwise(none)).select(*rejected.columns, "repaired")


_LINES_SQL = ", texts AS (SELECT DISTINCT archive, member, line_no, loaded_at, data, reg_ans FROM ledger_lines)\n"

RECOVERED_PERIODS_SQL = EXPENSE_FLOW_SQL + _LINES_SQL + r"""
, names AS (
    SELECT e.*, t.data,
        regexp_extract(lower(e.member), '(\d)t(\d{2,4})', ['q', 'y']) AS m1, regexp_extract(lower(e.member), '(\d{4})_(\d)_trim', ['y', 'q']) AS m2,
        regexp_extract(lower(e.archive), '(\d)t(\d{2,4})', ['q', 'y']) AS a1, regexp_extract(lower(e.archive), '(\d{4})_(\d)_trim', ['y', 'q']) AS a2,
        coalesce(CASE WHEN regexp_matches(data, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(data, '%Y-%m-%d') END,
                 CASE WHEN regexp_matches(data, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(data, '%d/%m/%Y') END) AS d
    FROM enriched e JOIN texts t USING (archive, member, line_no, loaded_at)),
tried AS (
    SELECT "CNPJ", "ValorDespesas", unnest([
        {'p': 1, 'y': "Ano", 'q': "Trimestre", 'f': 'linhagem'},
        {'p': 2, 'y': TRY_CAST(CASE WHEN m1.q <> '' THEN CASE WHEN length(m1.y) = 4 THEN m1.y ELSE '20' || m1.y END ELSE m2.y END AS INTEGER),
         'q': TRY_CAST(CASE WHEN m1.q <> '' THEN m1.q ELSE m2.q END AS INTEGER), 'f': 'nome'},
        {'p': 3, 'y': TRY_CAST(CASE WHEN a1.q <> '' THEN CASE WHEN length(a1.y) = 4 THEN a1.y ELSE '20' || a1.y END ELSE a2.y END AS INTEGER),
         'q': TRY_CAST(CASE WHEN a1.q <> '' THEN a1.q ELSE a2.q END AS INTEGER), 'f': 'nome'},
        {'p': 4, 'y': CAST(year(d) AS INTEGER), 'q': CAST(quarter(d) AS INTEGER), 'f': 'data'},
        {'p': 5, 'y': NULL, 'q': NULL, 'f': 'desconhecida'}]) AS s, id
    FROM (SELECT *, row_number() OVER () AS id FROM names))
SELECT "CNPJ", s.y AS "Ano", s.q AS "Trimestre", make_date(s.y, s.q * 3 - 2, 1) AS data_referencia, "ValorDespesas", s.f AS fonte
FROM tried WHERE s.p = 5 OR (s.y BETWEEN 1 AND 9999 AND s.q BETWEEN 1 AND 4)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY s.p) = 1
"""

REPAIRED_ENTRIES_SQL = EXPENSE_FLOW_SQL + _LINES_SQL + r"""
, damaged AS (
    SELECT q.*, r.cnpj AS found, r.razao_social AS found_name, r.registro_operadora IS NOT NULL AS by_number,
           coalesce(r.cnpj, q."CNPJ") AS tax_id
    FROM (SELECT v.*, t.reg_ans FROM validated v
          JOIN texts t USING (archive, member, line_no, loaded_at)
          WHERE motivo_rejeicao = 'CNPJ Inválido') q
    LEFT JOIN operator_registry r
    ON q.snapshot_at IS NULL AND regexp_replace(trim(q.reg_ans, E' \t\n\r\x0b\x0c'), '\.0$', '') = r.registro_operadora),
padded AS (
    SELECT *, CASE WHEN regexp_matches(tax_id, '^[0-9]{1,13}$') THEN lpad(tax_id, 14, '0') ELSE tax_id END AS fixed FROM damaged),
numbers AS (SELECT DISTINCT fixed, fixed AS d FROM padded),
checked AS (
    SELECT fixed FROM (SELECT fixed, regexp_replace(fixed, '[^0-9]', '', 'g') AS d FROM numbers)
    WHERE length(d) = 14 AND d <> repeat(d[1], 14)
      AND list_sum(list_transform(range(1, 13), lambda i: CAST(d[i] AS INTEGER) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) * 10 % 11 % 10 = CAST(d[13] AS INTEGER)
      AND list_sum(list_transform(range(1, 14), lambda i: CAST(d[i] AS INTEGER) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) * 10 % 11 % 10 = CAST(d[14] AS INTEGER)),
repaired AS (
    SELECT p.fixed AS "CNPJ", coalesce(f.first_name, CASE WHEN by_number THEN found_name ELSE "RazaoSocial" END, 'N/A') AS "RazaoSocial",
           "Trimestre", "Ano", "ValorDespesas",
           concat_ws('+', CASE WHEN by_number THEN 'registro' END, CASE WHEN fixed <> tax_id THEN 'cnpj' END) AS reparo
    FROM padded p JOIN checked USING (fixed) LEFT JOIN firsts f ON f.cnpj = p.fixed WHERE "ValorDespesas" > 0)
SELECT * FROM repaired WHERE reparo <> '' AND trim("RazaoSocial", E' \t\n\r') NOT IN ('', 'N/A')
"""
