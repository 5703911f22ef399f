"""The operators applied to the corpus tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowvigil.llm import (
    collocations,
    decontaminate,
    html_text,
    jaccard_join,
    language_id,
    license_scan,
    simhash,
    source_mix,
    substring_dedup,
    token_counts,
    vector_search,
    whitening,
)

TOKENIZER_FOLDER = "TOKENIZER_DIR"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ[TOKENIZER_FOLDER], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return substring_dedup.removed_passages(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    return decontaminate.contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of sources weighted by the root of their size."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(documents).drop("text").orderBy("mix_slot", "doc_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """All licence notices in the documents, with their licence family."""
    return license_scan.find_licenses(
        table(spark, folder, "documents"), license_scan.fit_license_model(spark)
    )


def language_model(documents: DataFrame) -> language_id.LanguageModel:
    """A language model learned on all but the held-out third of the labelled documents."""
    return language_id.fit_language_model(documents.where(~language_id.held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    documents = table(spark, folder, "documents")
    found = language_id.identify_language(documents, language_model(documents))
    return found.select(
        "doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document."""
    vocabulary = token_counts.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    embeddings = table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return collocations.collocations(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every vector along the four leading components, scaled to variance one."""
    white = whitening.whiten(table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of close fingerprints."""
    return simhash.simhash_duplicates(table(spark, folder, "documents"))
