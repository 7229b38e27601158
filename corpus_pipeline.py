"""From raw documents to sampled token sequences for training.

Each stage works on all rows that the one before kept, and its result is
written to the shared folder before the next one begins, so a failure costs one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.llm import exact_dedup, language, mixing, near_dedup, segmentation
from stumpline.llm.lattice import Vocabulary
from stumpline.llm.tables import read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and those in none of the labelled languages."""
    vocabulary = Vocabulary.load(segmentation.model_path())
    return language.in_known_languages(docs, vocabulary, language.fit(docs, vocabulary))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text, whatever its case."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target number of words."""
    return mixing.mixed_rows(docs)


def sample_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns each text into a sampled sequence of subword pieces."""
    return segmentation.encode_documents(docs, segmentation.model_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", sample_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
