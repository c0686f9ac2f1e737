"""Data-quality audits of the raw ledger and the registry.

Each audit is a grouped aggregate; groups of copies, however large, are
combined partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import brl_amount_unreadable, parse_brl_amount
from balancete.functions.cnpj import cnpj_digits, cnpj_digits_valid
from balancete.functions.periods import lineage_quarter, lineage_year, quarter_start_date
from balancete.operators.ledger import EXPENSE_ACCOUNT_PREFIX, expense_lines
from balancete.operators.ordering import LINE_ORDER
from balancete.plans.sizing import bounded_broadcast, dealt
from balancete.schemas import MONEY_TOTAL


def duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Groups of lines equal in every column (nulls equal) with 2 or more rows.

    Few lines have copies, so they are dealt to tasks before they are grouped: a
    table of all different lines of a large file part would fill the memory.
    """
    return (
        dealt(ledger, "archive", "member", "line_no").groupBy(*ledger.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("archive", "member", "line_no", "loaded_at", "copies")
    )


def restated_lines(ledger: DataFrame) -> DataFrame:
    """Lines that landed at 2 or more times, with first and latest closing balance text.

    Rows equal in line identity and landing time are copies, so the text at the
    least and the greatest landing time is well defined.
    """
    return (
        ledger.groupBy("archive", "member", "line_no")
        .agg(
            F.count_distinct("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("vl_saldo_final", "loaded_at").alias("first_amount_text"),
            F.max_by("vl_saldo_final", "loaded_at").alias("last_amount_text"),
        )
        .filter(F.col("versions") >= 2)
    )


def amount_parse_failures(
    ledger: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX
) -> DataFrame:
    """Per (member, amount text): expense lines whose non-null amount reads as nothing."""
    return (
        expense_lines(ledger, prefix)
        .filter(brl_amount_unreadable(F.col("vl_saldo_final")))
        .groupBy("member", F.col("vl_saldo_final").alias("amount_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unmatched_operator_lines(
    ledger: DataFrame,
    registry: DataFrame,
    registry_rows: int | None = None,
    prefix: str = EXPENSE_ACCOUNT_PREFIX,
) -> DataFrame:
    """Registration numbers on expense lines that equal no registry number exactly.

    Null is one value (it never matches). The anti join runs against the
    registry's distinct numbers, broadcast when the registry is small.
    """
    keys = bounded_broadcast(
        registry.select(F.col("registro_operadora").alias("reg_ans")).distinct(),
        registry_rows,
    )
    lines = expense_lines(ledger, prefix)
    unmatched = lines.join(keys, "reg_ans", "left_anti")
    return unmatched.groupBy("reg_ans").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(
            F.sum(parse_brl_amount(F.col("vl_saldo_final"))).cast(MONEY_TOTAL),
            F.lit(0).cast(MONEY_TOTAL),
        ).alias("amount"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def registry_key_conflicts(registry: DataFrame) -> DataFrame:
    """Registration numbers with 2 or more registry rows, and how their rows differ."""
    return (
        registry.groupBy("registro_operadora")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("cnpj").alias("cnpjs"),
            F.count_distinct("razao_social").alias("names"),
            F.count_distinct("uf").alias("states"),
        )
        .filter(F.col("rows") >= 2)
    )


def cnpj_checks(registry: DataFrame) -> DataFrame:
    """Per distinct registry cnpj text (null included): digits, validity, row count."""
    counted = registry.groupBy("cnpj").agg(F.count(F.lit(1)).alias("registrations"))
    digits = cnpj_digits(F.col("cnpj"))
    return counted.withColumn("digits", digits).select(
        "cnpj",
        "digits",
        cnpj_digits_valid(F.col("digits")).alias("valid"),
        "registrations",
    )


def cnpj_name_variants(identified: DataFrame) -> DataFrame:
    """Tax IDs whose joined expense lines carry 2 or more distinct non-null names.

    ``identified`` is the expense-line/registry join before names are made
    canonical and before zero amounts are dropped.
    """
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    return (
        identified.filter(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(
            F.min_by(F.col("RazaoSocial"), order).alias("canonical_name"),
            F.count_distinct("RazaoSocial").alias("names"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("names") >= 2)
    )


# DuckDB SQL stating what each audit returns.

DUPLICATE_LINES_SQL = """
SELECT archive, member, line_no, loaded_at, count(*) AS copies
FROM ledger_lines
GROUP BY archive, member, line_no, data, reg_ans, cd_conta_contabil, descricao,
         vl_saldo_inicial, vl_saldo_final, loaded_at
HAVING count(*) >= 2
"""

RESTATED_LINES_SQL = """
WITH g AS (
    SELECT archive, member, line_no, count(DISTINCT loaded_at) AS versions,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM ledger_lines GROUP BY archive, member, line_no HAVING count(DISTINCT loaded_at) >= 2),
t AS (SELECT DISTINCT archive, member, line_no, loaded_at, vl_saldo_final FROM ledger_lines)
SELECT g.archive, g.member, g.line_no, g.versions, g.first_loaded_at, g.last_loaded_at,
       f.vl_saldo_final AS first_amount_text, l.vl_saldo_final AS last_amount_text
FROM g
JOIN t f ON f.archive = g.archive AND f.member = g.member AND f.line_no = g.line_no AND f.loaded_at = g.first_loaded_at
JOIN t l ON l.archive = g.archive AND l.member = g.member AND l.line_no = g.line_no AND l.loaded_at = g.last_loaded_at
"""

AMOUNT_PARSE_FAILURES_SQL = """
SELECT member, vl_saldo_final AS amount_text, count(*) AS lines
FROM ledger_lines
WHERE cd_conta_contabil LIKE '4%' AND vl_saldo_final IS NOT NULL
  AND TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)) IS NULL
GROUP BY member, vl_saldo_final
"""

UNMATCHED_OPERATOR_LINES_SQL = """
SELECT reg_ans, count(*) AS lines,
       coalesce(CAST(sum(CASE WHEN vl_saldo_final IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)), 0) END)
            AS DECIMAL(25,2)), CAST(0 AS DECIMAL(25,2))) AS amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ledger_lines l
WHERE cd_conta_contabil LIKE '4%'
  AND NOT EXISTS (SELECT 1 FROM operator_registry r WHERE r.registro_operadora = l.reg_ans)
GROUP BY reg_ans
"""

REGISTRY_KEY_CONFLICTS_SQL = """
SELECT registro_operadora, count(*) AS rows, count(DISTINCT cnpj) AS cnpjs,
       count(DISTINCT razao_social) AS names, count(DISTINCT uf) AS states
FROM operator_registry GROUP BY registro_operadora HAVING count(*) >= 2
"""

CNPJ_CHECKS_SQL = """
WITH c AS (SELECT cnpj, count(*) AS registrations, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d
           FROM operator_registry GROUP BY cnpj),
s AS (SELECT *,
        CASE WHEN length(d) = 14 THEN list_sum(list_transform(range(1, 13),
            lambda i: (ascii(substr(d, i, 1)) - 48) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s1,
        CASE WHEN length(d) = 14 THEN list_sum(list_transform(range(1, 14),
            lambda i: (ascii(substr(d, i, 1)) - 48) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s2
      FROM c)
SELECT cnpj, d AS digits,
       coalesce(length(d) = 14 AND d <> repeat(substr(d, 1, 1), 14)
           AND ascii(substr(d, 13, 1)) - 48 = CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END
           AND ascii(substr(d, 14, 1)) - 48 = CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END, false) AS valid,
       registrations
FROM s
"""

CNPJ_NAME_VARIANTS_SQL = """
WITH j AS (
    SELECT l.loaded_at, l.archive, l.member, l.line_no, r.snapshot_at, r.cnpj AS "CNPJ", r.razao_social
    FROM ledger_lines l JOIN operator_registry r ON l.reg_ans = r.registro_operadora
    WHERE l.cd_conta_contabil LIKE '4%' AND r.cnpj IS NOT NULL),
first AS (
    SELECT "CNPJ", razao_social AS canonical_name FROM (
        SELECT "CNPJ", razao_social, ROW_NUMBER() OVER (PARTITION BY "CNPJ"
            ORDER BY loaded_at, archive, member, line_no, snapshot_at) AS rn FROM j) WHERE rn = 1)
SELECT g."CNPJ", f.canonical_name, g.names, g.rows
FROM (SELECT "CNPJ", count(DISTINCT razao_social) AS names, count(*) AS rows FROM j GROUP BY "CNPJ"
      HAVING count(DISTINCT razao_social) >= 2) g
JOIN first f ON f."CNPJ" = g."CNPJ"
"""


# Days after a quarter's end within which its lines usually land.
LANDING_GRACE_DAYS = 75


def late_landing_lines(
    ledger: DataFrame,
    grace_days: int = LANDING_GRACE_DAYS,
    prefix: str = EXPENSE_ACCOUNT_PREFIX,
) -> DataFrame:
    """Expense lines landing more than ``grace_days`` after their filing quarter ended.

    The period is the member's lineage year and quarter; members without a
    year or with a quarter outside 1-4 have no quarter end and are left out.
    One row per (reg_ans, year, quarter) with late lines, their count, the
    largest delay in days and the landing span.
    """
    ano = lineage_year(F.col("member"))
    trimestre = lineage_quarter(F.col("member"))
    quarter_end = F.date_sub(F.add_months(quarter_start_date(ano, trimestre), 3), 1)
    delay = F.datediff(F.to_date(F.col("loaded_at")), quarter_end)
    dated = (
        expense_lines(ledger, prefix)
        .select("reg_ans", "loaded_at", ano.alias("ano"), trimestre.alias("trimestre"), "member")
        .filter((F.col("ano") > 0) & F.col("trimestre").between(1, 4))
        .withColumn("delay_days", delay)
        .filter(F.col("delay_days") > grace_days)
    )
    return dated.groupBy("reg_ans", "ano", "trimestre").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


LATE_LANDING_LINES_SQL = """
WITH dated AS (
    SELECT reg_ans, loaded_at,
           coalesce(TRY_CAST(regexp_extract(member, '([0-9]{4})', 1) AS INTEGER), 0) AS ano,
           coalesce(TRY_CAST(regexp_extract(member, '([0-9])T', 1) AS INTEGER), 0) AS trimestre
    FROM ledger_lines WHERE cd_conta_contabil LIKE '4%'),
late AS (
    SELECT *, date_diff('day', CAST(make_date(ano, trimestre * 3 - 2, 1) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE),
                        CAST(loaded_at AS DATE)) AS delay_days
    FROM dated WHERE ano > 0 AND trimestre BETWEEN 1 AND 4)
SELECT reg_ans, ano, trimestre, count(*) AS late_lines, CAST(max(delay_days) AS INTEGER) AS max_delay_days,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM late WHERE delay_days > 75 GROUP BY reg_ans, ano, trimestre
"""


_TRACKED_ATTRIBUTES = ("razao_social", "uf", "modalidade")


def registry_snapshot_changes(registry: DataFrame) -> DataFrame:
    """Registration numbers whose name, state or category changed between snapshots.

    Compares the earliest and the latest snapshot of each registration number
    (rows at one snapshot time are copies); nulls compare as values, so a
    value that appears or disappears is a change.
    """
    attrs = F.struct(*_TRACKED_ATTRIBUTES)
    per_key = registry.groupBy("registro_operadora").agg(
        F.count_distinct("snapshot_at").alias("snapshots"),
        F.min("snapshot_at").alias("first_snapshot_at"),
        F.max("snapshot_at").alias("last_snapshot_at"),
        F.min_by(attrs, "snapshot_at").alias("_first"),
        F.max_by(attrs, "snapshot_at").alias("_last"),
    )
    changed = None
    for a in _TRACKED_ATTRIBUTES:
        differs = ~F.col(f"_first.{a}").eqNullSafe(F.col(f"_last.{a}"))
        changed = differs if changed is None else changed | differs
    return per_key.filter((F.col("snapshots") >= 2) & changed).select(
        "registro_operadora",
        "snapshots",
        "first_snapshot_at",
        "last_snapshot_at",
        *[F.col(f"_first.{a}").alias(f"first_{a}") for a in _TRACKED_ATTRIBUTES],
        *[F.col(f"_last.{a}").alias(f"last_{a}") for a in _TRACKED_ATTRIBUTES],
    )


REGISTRY_SNAPSHOT_CHANGES_SQL = """
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at) AS up,
              ROW_NUMBER() OVER (PARTITION BY registro_operadora ORDER BY snapshot_at DESC) AS down
    FROM operator_registry),
g AS (SELECT registro_operadora, count(DISTINCT snapshot_at) AS snapshots,
             min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS last_snapshot_at
      FROM operator_registry GROUP BY registro_operadora)
SELECT g.registro_operadora, g.snapshots, g.first_snapshot_at, g.last_snapshot_at,
       f.razao_social AS first_razao_social, f.uf AS first_uf, f.modalidade AS first_modalidade,
       l.razao_social AS last_razao_social, l.uf AS last_uf, l.modalidade AS last_modalidade
FROM g
JOIN ranked f ON f.registro_operadora = g.registro_operadora AND f.up = 1
JOIN ranked l ON l.registro_operadora = g.registro_operadora AND l.down = 1
WHERE g.snapshots >= 2
  AND (f.razao_social IS DISTINCT FROM l.razao_social OR f.uf IS DISTINCT FROM l.uf
       OR f.modalidade IS DISTINCT FROM l.modalidade)
"""
