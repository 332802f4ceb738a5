"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage is a function of ``(spark, docs, folder)`` and works on all that the one before it
kept. ``run`` writes every stage's result as Parquet in the shared scratch folder and starts the
next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barstack.llm import language_id, mixing, near_dedup, personal_data, piece_codec, tables


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages."""
    return language_id.keep_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, within two repetitions."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into piece ids."""
    return piece_codec.encode(docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = tables.documents(spark, folder)
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
