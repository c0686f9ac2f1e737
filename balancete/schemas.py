"""Explicit schemas of the input tables and the money types used throughout."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money of one ledger entry, and of any sum of entries.
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)

LEDGER_LINES = StructType(
    [
        StructField("archive", StringType()),
        StructField("member", StringType()),
        StructField("line_no", LongType()),
        StructField("data", StringType()),
        StructField("reg_ans", StringType()),
        StructField("cd_conta_contabil", StringType()),
        StructField("descricao", StringType()),
        StructField("vl_saldo_inicial", StringType()),
        StructField("vl_saldo_final", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

OPERATOR_REGISTRY = StructType(
    [
        StructField("registro_operadora", StringType()),
        StructField("cnpj", StringType()),
        StructField("razao_social", StringType()),
        StructField("nome_fantasia", StringType()),
        StructField("modalidade", StringType()),
        StructField("cidade", StringType()),
        StructField("uf", StringType()),
        StructField("data_registro_ans", StringType()),
        StructField("snapshot_at", TimestampType()),
    ]
)

LEDGER_ARCHIVES = StructType(
    [
        StructField("archive_id", LongType()),
        StructField("archive_name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

LISTING_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("depth", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("html", StringType()),
    ]
)

LANDED_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("filename", StringType()),
        StructField("folder", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("checksum", StringType()),
    ]
)

# The canonical expense ledger: one row per expense line of a quarterly file.
EXPENSE_LEDGER = StructType(
    [
        StructField("reg_ans", StringType()),
        StructField("cd_conta_contabil", StringType()),
        StructField("descricao", StringType()),
        StructField("vl_saldo_final", MONEY),
        StructField("arquivo_origem", StringType()),
    ]
)

# Consolidated entries, as handed from cleaning to validation.
CONSOLIDATED = StructType(
    [
        StructField("CNPJ", StringType()),
        StructField("RazaoSocial", StringType()),
        StructField("Trimestre", IntegerType()),
        StructField("Ano", IntegerType()),
        StructField("ValorDespesas", MONEY),
    ]
)

INPUT_SCHEMAS = {
    "ledger_lines": LEDGER_LINES,
    "operator_registry": OPERATOR_REGISTRY,
    "ledger_archives": LEDGER_ARCHIVES,
    "listing_pages": LISTING_PAGES,
    "landed_files": LANDED_FILES,
}
