"""The input tables, read from one folder of Parquet files with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.schemas import INPUT_SCHEMAS


class TableFolder:
    """A folder holding ``<name>.parquet`` for each input table.

    Tables are read with their declared schema (never inferred), so column
    pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = INPUT_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")

    def operator_registry(self) -> DataFrame:
        return self.table("operator_registry")

    def ledger_archives(self) -> DataFrame:
        return self.table("ledger_archives")

    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files")
