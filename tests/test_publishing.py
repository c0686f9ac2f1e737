"""Publishing runs: audit counts, reruns that replace output, hand-offs, lookups."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from balancete import jobs
from balancete.operators import lookups
from balancete.plans import publish
from balancete.plans.expense_flow import EXPENSE_FLOW_SQL
from balancete.schemas import CONSOLIDATED
from balancete.sources import delimited
from balancete.sources.tables import TableFolder
from tests.conftest import table_folders


@pytest.fixture(scope="module")
def folder(data_dir):
    return table_folders(data_dir, ("sf0.001",))[0]


def _sql_count(folder, body):
    con = duckdb.connect()
    for t in ("ledger_lines", "operator_registry"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(EXPENSE_FLOW_SQL + body).fetchall()[0][0]


def test_pipeline_counts_and_rerun(spark, folder):
    tables = TableFolder(spark, folder)
    out = tempfile.mkdtemp(prefix="pipeline-")
    first = publish.run_expense_pipeline(spark, tables.ledger_lines(), tables.operator_registry(), out)
    again = publish.run_expense_pipeline(spark, tables.ledger_lines(), tables.operator_registry(), out)
    assert first.counts == again.counts
    c = first.counts
    assert c["valid"] + c["rejected"] == c["consolidated"]
    assert c["rejected_cnpj"] + c["rejected_amount"] + c["rejected_name"] == c["rejected"]
    assert c["enriched"] == c["valid"] == c["fact_rows"]
    assert c["consolidated"] == _sql_count(folder, "SELECT count(*) FROM consolidated")
    assert c["dimension_rows"] == _sql_count(folder, "SELECT count(*) FROM dimension")
    assert c["lines_read"] == spark.read.parquet(f"{folder}/ledger_lines.parquet").count()
    assert spark.read.parquet(f"{out}/fact_despesas").count() == c["fact_rows"]
    assert spark.read.parquet(f"{out}/rejected").filter(F.col("motivo_rejeicao").isNull()).count() == 0
    assert len(spark.read.text(f"{out}/summary_csv_gz").inputFiles()) == 1


def test_stage_csv_first_batch_replaces_later_append(spark, scratch_dir):
    # made-up entries with awkward text
    rows = [("a;b", "\tX ", 1, 2025, Decimal("1.00")), (None, "", 0, 0, None), ("N/A", 'q"q', 2, 0, Decimal("-2.50"))]
    df = spark.createDataFrame(rows, CONSOLIDATED)
    path = f"{scratch_dir}/handoff"
    delimited.write_stage_csv(df, path, first_batch=True)
    delimited.write_stage_csv(df, path, first_batch=True)
    assert sorted(map(tuple, delimited.read_stage_csv(spark, path, CONSOLIDATED).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    delimited.write_stage_csv(df, path, first_batch=False)
    assert delimited.read_stage_csv(spark, path, CONSOLIDATED).count() == 2 * len(rows)


def test_listing_pages_tile_the_search(spark, folder):
    dim = jobs.operator_dimension(spark, folder)
    everything = [tuple(r) for r in dim.orderBy("razao_social", "cnpj").collect()]
    pages = []
    for page in range(1, 6):
        got = lookups.operator_listing(dim, page=page, limit=7).collect()
        pages += [(r.cnpj, r.razao_social, r.uf, r.modalidade) for r in got]
        assert all(r.total == len(everything) and r.pages == -(-len(everything) // 7) for r in got)
        assert [r.position for r in got] == list(range((page - 1) * 7 + 1, (page - 1) * 7 + 1 + len(got)))
    assert pages == everything[: len(pages)]
    with pytest.raises(ValueError):
        lookups.operator_listing(dim, page=0)


def test_lookup_is_exact_text(spark):
    dim = spark.createDataFrame(
        [("11222333000181", "ALFA", "SP", "X"), ("11.444.777/0001-61", "BETA", "RJ", "Y")],
        "cnpj string, razao_social string, uf string, modalidade string",
    )
    assert lookups.lookup_operator(dim, "11222333000181").count() == 1
    assert lookups.lookup_operator(dim, "11.222.333/0001-81").count() == 0
    assert lookups.lookup_operator(dim, "11444777000161").count() == 0
    fact = spark.createDataFrame(
        [("11222333000181", "2025-01-01", Decimal("5")), ("11222333000181", "2025-04-01", Decimal("7")), ("X", "2025-04-01", Decimal("1"))],
        "cnpj string, d string, valor_despesa decimal(15,2)",
    ).select("cnpj", F.to_date("d").alias("data_referencia"), "valor_despesa")
    history = lookups.operator_history(fact, dim, "11222333000181").collect()
    assert [(r.position, str(r.data_referencia), r.valor_despesa) for r in history] == [
        (1, "2025-04-01", Decimal("7.00")), (2, "2025-01-01", Decimal("5.00"))
    ]
    assert lookups.operator_history(fact, dim, "X").count() == 0


def test_statistics_document_lists(spark, folder):
    doc = jobs.statistics_document(spark, folder).first()
    top = [(r.razao_social, r.total) for r in jobs.top_operators(spark, folder).collect()]
    states = [(r.uf, r.total) for r in jobs.state_distribution(spark, folder).collect()]
    assert [(r.razao_social, r.total) for r in doc.top_5_operadoras] == top
    assert [(r.uf, r.total) for r in doc.distribuicao_uf] == states
