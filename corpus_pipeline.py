"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and gives the documents that it
keeps, with their columns as they were; the last one gives the pieces of the
packed sequences. Between stages the documents are written and read again, so a
lost executor costs no more than its part of the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.llm.exact_dedup import drop_exact_copies
from balancete.llm.language_id import keep_identified, learn_languages
from balancete.llm.ngram_join import drop_near_copies
from balancete.llm.packing import packed_pieces
from balancete.llm.source_mixing import QUALITY_LIMITS, QUALITY_TARGETS, mix_documents, quality_domains, take_copies
from balancete.llm.tables import read_table
from balancete.plans.workspace import new_run_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are in no language that the labelled ones show."""
    return keep_identified(docs, learn_languages(docs))


def drop_exact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thins out poor text and drops toxic text; good text stays whole."""
    labels = quality_domains(read_table(spark, folder, "labels"))
    mixed, _ = mix_documents(docs, labels, QUALITY_TARGETS, at_most=QUALITY_LIMITS)
    return take_copies(docs, mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_pieces(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact),
    ("near-duplicate join", drop_near),
    ("domain mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the ``documents`` table of ``folder``; returns the packed pieces."""
    docs, out = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
