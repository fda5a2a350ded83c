"""A text corpus made ready for training, in stages.

Each stage is a function of (session, documents, folder of tables) that works on all documents its
predecessor kept.  All but the last return the columns of ``documents``.  Results are written between
stages, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, ngram_jaccard, personal_data, pieces, quality_rules
from ledgerflow.llm.tables import stored
from ledgerflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(spark, docs, folder)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_jaccard.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.mask_personal_data(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.add_ids(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
