"""Delimited-text hand-offs and compressed exports.

Stage hand-offs are ``;``-separated UTF-8 text with one header line. The
options below make the round trip lossless: values keep their white space,
quotes are doubled, an empty string is written quoted (``""``) while null is
written as nothing, and the reader tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Token the reader maps to null. Unquoted empty fields (nulls as written) are
# read as this token; text equal to it would also read as null.
_NULL_TOKEN = "\uffff\ufffe"

_COMMON = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_stage_csv(df: DataFrame, path: str, first_batch: bool = True) -> None:
    """Writes a stage table as ``;`` UTF-8 text; the first batch replaces, later ones append."""
    writer = df.write.mode("overwrite" if first_batch else "append")
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    writer.option("emptyValue", '""').csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a stage hand-off back with its declared types (never inferred)."""
    reader = spark.read.schema(schema)
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    return (
        reader.option("multiLine", "true")
        .option("nullValue", _NULL_TOKEN)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_compressed_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Delivers a table as gzip-compressed ``;`` CSV.

    ``single_file`` gathers the rows into one file; use it only for tables of
    bounded size, such as the per-name summary.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("compression", "gzip")
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    writer.option("emptyValue", '""').csv(path)


def export_json_document(df: DataFrame, path: str) -> None:
    """Writes a one-record DataFrame as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)
