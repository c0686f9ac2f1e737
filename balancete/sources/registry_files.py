"""Operator registry files: CSV in either dialect and under any accepted header names."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from balancete.schemas import OPERATOR_REGISTRY
from balancete.sources.archives import STATUS_IGNORED, STATUS_READ, chunk_records, file_inventory, file_parts, picked
from balancete.worker_code import ship_by_value

# Accepted header names of each registry column, first present wins.
REGISTRY_ALIASES = {
    "registro_operadora": ("REGISTRO_OPERADORA", "REGISTRO_ANS", "CD_OPERADORA", "REG_ANS", "REGISTRO ANS", "REGISTROANS"),
    "cnpj": ("CNPJ",),
    "razao_social": ("RAZAO_SOCIAL",),
    "nome_fantasia": ("NOME_FANTASIA",),
    "modalidade": ("MODALIDADE",),
    "cidade": ("CIDADE",),
    "uf": ("UF",),
    "data_registro_ans": ("DATA_REGISTRO_ANS",),
}
REQUIRED = ("registro_operadora", "cnpj")


def registry_positions(header: list[str]) -> dict[str, int | None]:
    """Where each registry column stands in a normalised header; a missing key is an error.

    A name column may also be any that has ``SOCIAL`` in its name.
    """
    found = {
        column: next((header.index(alias) for alias in aliases if alias in header), None)
        for column, aliases in REGISTRY_ALIASES.items()
    }
    if found["razao_social"] is None:
        found["razao_social"] = next((i for i, name in enumerate(header) if "SOCIAL" in name), None)
    if missing := [column for column in REQUIRED if found[column] is None]:
        raise ValueError(f"the registry file has no column for {', '.join(missing)}; its columns are {header}")
    return found


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """One registry file in the columns of the registry table, all values as text.

    Encoding, separator and header follow the rules for ledger files. Columns
    that the file lacks and empty fields are null; ``snapshot_at`` is the file's
    modification time.
    """
    file = file_inventory(spark, path).first()
    if file is None or file.status != STATUS_READ:
        raise ValueError(f"{path} is not a readable registry file: {file and (file.error or file.status)}")
    positions = registry_positions(file.columns)
    rows = spark.read.csv(
        path,
        schema=StructType([StructField(f"c{i}", StringType()) for i in range(len(file.columns))]),
        sep=file.separator,
        encoding=file.encoding,
        header=True,
        quote='"',
        escape='"',
        multiLine=True,
    )
    values = {
        column: F.lit(None).cast("string") if at is None else F.nullif(F.col(f"c{at}"), F.lit(""))
        for column, at in positions.items()
    }
    values["snapshot_at"] = F.col("_metadata.file_modification_time")
    return rows.select(*[values[name].alias(name) for name in OPERATOR_REGISTRY.fieldNames()])


# The columns of the registry that consolidation and enrichment need, under the names they have there.
REGISTRY_TABLE = {"reg_ans": "registro_operadora", "CNPJ": "cnpj", "RazaoSocial": "razao_social", "Modalidade": "modalidade", "UF": "uf"}


def _registry_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the records of registry files, whose descriptions are checked as well."""
    for batch in batches:
        for part in batch.itertuples(index=False):
            if part.status == STATUS_IGNORED:
                continue
            if part.status != STATUS_READ:
                raise ValueError(f"{part.member} is not a readable registry file: {part.error}")
            found = registry_positions(list(part.columns))
            if part.chunk is not None:
                positions = [found[column] for column in REGISTRY_TABLE.values()]
                rows = [picked(record, positions) for _, record in chunk_records(part)]
                yield pd.DataFrame(rows, columns=list(REGISTRY_TABLE), dtype=object)


def read_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """All registry files under ``folder`` as one table of text, one row for each record.

    Each file has its own separator, encoding and headers. Values stay as they
    are, but an empty one is null. A file without a registration column fails the
    job with the names of the columns that it has.
    """
    schema = StructType([StructField(name, StringType()) for name in REGISTRY_TABLE])
    return file_parts(spark, folder).mapInPandas(_registry_rows, schema)


ship_by_value(__name__)
