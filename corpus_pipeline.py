"""The corpus pipeline: from raw documents to a clean, mixed training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that the next
stage reads.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowvigil.llm import decontaminate, jaccard_join, language_id, source_mix, substring_dedup
from flowvigil.llm.jobs import language_model, table
from flowvigil.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text has a language; null texts and texts without letters go.

    Scores set no limit.  Languages that no labelled document holds score about as low as
    short or garbled texts in known ones, so a limit would cost good documents.
    Documents with a null ``doc_id`` are left out, because later stages tell documents apart by it.
    """
    found = language_id.identify_language(docs, language_model(docs))
    good = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return docs.join(good.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go."""
    return substring_dedup.drop_repeated_passages(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of a balanced mix of sources."""
    return source_mix.mix_sources(docs).orderBy("mix_slot", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring deduplication", new_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
