"""The expense flow: raw lines and registry to star schema.

``ExpenseFlow`` builds each stage once and hands out DataFrames. Stages are
lazy, with two eager steps: a row count of the registry, which bounds every
registry-derived join side and decides whether it is broadcast; and, when a
work folder is given, one write of the enriched entries. The fact and the
dimension both derive from the enriched entries, so a job that needs both
(the star join and most reports) reads that written table twice instead of
running the whole flow twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import consolidate as consolidation
from balancete.operators import enrich as enrichment
from balancete.operators import star, validate
from balancete.operators.ledger import expense_lines
from balancete.operators.ordering import LINE_ORDER
from balancete.sources.tables import TableFolder


class ExpenseFlow:
    """Stages of the expense flow over one ledger and one registry."""

    def __init__(
        self,
        ledger: DataFrame,
        registry: DataFrame,
        work_folder: str | None = None,
        carried: Sequence[str] = (),
    ):
        self.ledger = ledger
        self.registry = registry
        self.work_folder = work_folder
        self.carried = tuple(carried)  # columns of the ledger that the ordered stages keep

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, work_folder: str | None = None, carried: Sequence[str] = ()
    ) -> "ExpenseFlow":
        tables = TableFolder(spark, folder)
        return cls(tables.ledger_lines(), tables.operator_registry(), work_folder, carried)

    @cached_property
    def registry_rows(self) -> int:
        """Upper bound on the keys of any registry-derived table."""
        return self.registry.count()

    @cached_property
    def expense_lines(self) -> DataFrame:
        return expense_lines(self.ledger)

    @cached_property
    def identified_lines(self) -> DataFrame:
        """Expense lines joined to the registry, before names and zero amounts."""
        return consolidation.identified_expense_lines(
            self.ledger, self.registry, self.registry_rows, carried=self.carried
        )

    @cached_property
    def canonical_names(self) -> DataFrame:
        """The name of each CNPJ's first line, zero amounts included (``CNPJ``, ``canonical_name``)."""
        return consolidation.names_from_first_lines(self.expense_lines, self.registry, self.registry_rows)

    @cached_property
    def consolidated_ordered(self) -> DataFrame:
        named = consolidation.apply_canonical_names(self.identified_lines, self.canonical_names, self.registry_rows)
        return consolidation.finish_consolidation(named).select(
            *consolidation.CONSOLIDATED_COLUMNS, *LINE_ORDER, *self.carried, consolidation.CNPJ_VALID
        )

    @cached_property
    def consolidated(self) -> DataFrame:
        return self.consolidated_ordered.select(*consolidation.CONSOLIDATED_COLUMNS)

    @cached_property
    def validated_ordered(self) -> DataFrame:
        return validate.with_rejection_reason(self.consolidated_ordered)

    @cached_property
    def validated(self) -> DataFrame:
        return self.validated_ordered.select(
            *consolidation.CONSOLIDATED_COLUMNS, "motivo_rejeicao"
        )

    @cached_property
    def valid(self) -> DataFrame:
        return validate.valid_entries(self.validated)

    @cached_property
    def rejected(self) -> DataFrame:
        return validate.rejected_entries(self.validated)

    @cached_property
    def enriched_ordered(self) -> DataFrame:
        """Enriched entries with their line-order columns; written once if a work folder is set."""
        valid = validate.valid_entries(self.validated_ordered)
        enriched = enrichment.enrich(valid, self.registry, self.registry_rows)
        if self.work_folder is None:
            return enriched
        path = f"{self.work_folder}/enriched"
        enriched.write.mode("overwrite").parquet(path)
        return enriched.sparkSession.read.schema(enriched.schema).parquet(path)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_ordered.select(*ENRICHED_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        return star.build_fact(self.enriched)

    @cached_property
    def dimension(self) -> DataFrame:
        return star.build_dimension(self.enriched_ordered)

    @cached_property
    def star(self) -> DataFrame:
        return star.star_join(self.fact, self.dimension, self.registry_rows)


ENRICHED_COLUMNS = (
    "CNPJ",
    "RazaoSocial",
    "Trimestre",
    "Ano",
    "ValorDespesas",
    "Modalidade",
    "RegistroANS",
    "UF",
)


# The same flow in DuckDB SQL, as a WITH chain over the input tables, used to
# check the DataFrame plan. First-row picks use ROW_NUMBER windows here rather
# than grouped min_by, and tax-ID checks use list arithmetic.
EXPENSE_FLOW_SQL = r"""
WITH
expense AS (
    SELECT archive, member, line_no, loaded_at, reg_ans,
           CASE WHEN vl_saldo_final IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(15,2)),
                              CAST(0 AS DECIMAL(15,2))) END AS amount,
           coalesce(TRY_CAST(regexp_extract(member, '([0-9])T', 1) AS INTEGER), 0) AS trimestre,
           coalesce(TRY_CAST(regexp_extract(member, '([0-9]{4})', 1) AS INTEGER), 0) AS ano
    FROM ledger_lines
    WHERE cd_conta_contabil LIKE '4%'
),
joined AS (
    SELECT e.*, r.cnpj AS cnpj, r.razao_social AS own_name, r.snapshot_at
    FROM expense e LEFT JOIN operator_registry r ON e.reg_ans = r.registro_operadora
),
firsts AS (
    SELECT cnpj, own_name AS first_name FROM (
        SELECT cnpj, own_name, ROW_NUMBER() OVER (
            PARTITION BY cnpj ORDER BY loaded_at, archive, member, line_no, snapshot_at) AS rn
        FROM joined WHERE cnpj IS NOT NULL)
    WHERE rn = 1
),
consolidated AS (
    SELECT coalesce(j.cnpj, 'N/A') AS "CNPJ",
           coalesce(f.first_name, j.own_name, 'N/A') AS "RazaoSocial",
           j.trimestre AS "Trimestre", j.ano AS "Ano", j.amount AS "ValorDespesas",
           j.loaded_at, j.archive, j.member, j.line_no, j.snapshot_at
    FROM joined j LEFT JOIN firsts f ON j.cnpj = f.cnpj
    WHERE j.amount IS DISTINCT FROM 0
),
digits AS (
    SELECT *, regexp_replace("CNPJ", '[^0-9]', '', 'g') AS d FROM consolidated
),
sums AS (
    SELECT *,
        CASE WHEN length(d) = 14 THEN list_sum(list_transform(range(1, 13),
            lambda i: (ascii(substr(d, i, 1)) - 48) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s1,
        CASE WHEN length(d) = 14 THEN list_sum(list_transform(range(1, 14),
            lambda i: (ascii(substr(d, i, 1)) - 48) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s2
    FROM digits
),
validated AS (
    SELECT "CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas",
           loaded_at, archive, member, line_no, snapshot_at,
        CASE
            WHEN NOT coalesce(length(d) = 14 AND d <> repeat(substr(d, 1, 1), 14)
                 AND ascii(substr(d, 13, 1)) - 48 = CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END
                 AND ascii(substr(d, 14, 1)) - 48 = CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END, false)
                THEN 'CNPJ Inválido'
            WHEN "ValorDespesas" IS NULL OR "ValorDespesas" <= 0 THEN 'Valor Zerado ou Negativo'
            WHEN "RazaoSocial" IS NULL
                 OR regexp_matches("RazaoSocial",
                    '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
                 OR "RazaoSocial" = 'N/A'
                THEN 'Razão Social Vazia'
        END AS motivo_rejeicao
    FROM sums
),
registry_first AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj ORDER BY snapshot_at, registro_operadora) AS rn
        FROM operator_registry WHERE cnpj IS NOT NULL)
    WHERE rn = 1
),
enriched AS (
    SELECT v."CNPJ", v."RazaoSocial", v."Trimestre", v."Ano", v."ValorDespesas",
           coalesce(r.modalidade, 'Não Informado') AS "Modalidade",
           r.registro_operadora AS "RegistroANS",
           coalesce(r.uf, 'Não Informado') AS "UF",
           v.loaded_at, v.archive, v.member, v.line_no, v.snapshot_at
    FROM validated v LEFT JOIN registry_first r ON v."CNPJ" = r.cnpj
    WHERE v.motivo_rejeicao IS NULL
),
fact AS (
    SELECT "CNPJ" AS cnpj,
           make_date("Ano", CASE WHEN "Trimestre" BETWEEN 1 AND 4 THEN "Trimestre" * 3 - 2 ELSE 1 END, 1)
               AS data_referencia,
           "ValorDespesas" AS valor_despesa
    FROM enriched
),
dimension AS (
    SELECT cnpj, razao_social, uf, modalidade FROM (
        SELECT "CNPJ" AS cnpj, "RazaoSocial" AS razao_social, "UF" AS uf, "Modalidade" AS modalidade,
               ROW_NUMBER() OVER (PARTITION BY "CNPJ"
                   ORDER BY loaded_at, archive, member, line_no, snapshot_at) AS rn
        FROM enriched)
    WHERE rn = 1
),
star AS (
    SELECT f.cnpj, f.data_referencia, f.valor_despesa, d.razao_social, d.uf, d.modalidade
    FROM fact f JOIN dimension d ON f.cnpj = d.cnpj
)
"""

CONSOLIDATED_SQL = EXPENSE_FLOW_SQL + """
SELECT "CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas" FROM consolidated
"""

VALIDATED_SQL = EXPENSE_FLOW_SQL + """
SELECT "CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas", motivo_rejeicao FROM validated
"""

ENRICHED_SQL = EXPENSE_FLOW_SQL + """
SELECT "CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas", "Modalidade", "RegistroANS", "UF"
FROM enriched
"""

FACT_SQL = EXPENSE_FLOW_SQL + "SELECT cnpj, data_referencia, valor_despesa FROM fact"

DIMENSION_SQL = EXPENSE_FLOW_SQL + "SELECT cnpj, razao_social, uf, modalidade FROM dimension"

STAR_SQL = EXPENSE_FLOW_SQL + """
SELECT cnpj, data_referencia, valor_despesa, razao_social, uf, modalidade FROM star
"""
