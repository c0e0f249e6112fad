"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return
documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epochwise.llm.decontamination import drop_leaks
from epochwise.llm.exact_dedup import drop_exact_duplicates
from epochwise.llm.jaccard_join import keep_one_of_similar
from epochwise.llm.packing import pack_documents
from epochwise.llm.quality import keep_good, train_quality
from epochwise.llm.storage import written
from epochwise.sources.tables import read_table

NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the stored labels, rejects."""
    return keep_good(docs, train_quality(docs, read_table(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal without white space."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_similar(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, with the token ids, in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [("quality", good_documents), ("exact_dedup", distinct_documents), ("near_dedup", dissimilar_documents),
          ("decontamination", clean_documents), ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing a table after each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
