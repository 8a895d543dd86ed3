"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the stage before kept and returns those
it keeps; the last returns pieces of training sequences.  ``run`` writes each
stage's result to the shared checkpoint folder and hands the written table to
the next, so a lost executor never sets the pipeline back by a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm import exact_dedup, language_id, mixing, packing, simhash
from platewise.llm.jobs import SEQUENCE_END
from platewise.llm.tokens import tokenizer_file
from platewise.session import fresh_path, work_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the corpus's languages."""
    return language_id.drop_unknown_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints nearly agree."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins documents so that sources meet their target weights."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; one row per piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_file(), SEQUENCE_END)


STAGES = [
    ("known_languages", known_languages),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    folder = fresh_path(work_path(spark, "corpus-pipeline"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
