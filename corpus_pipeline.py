"""Prepares a corpus for training: rejects toxic texts, drops copies and packs the rest.

Each stage takes all documents that the stage before it kept. Its result is
written to the cluster's shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormant.llm import jobs
from dormant.llm.exact_dedup import without_copies
from dormant.llm.packing import pack_documents
from dormant.llm.shingle_join import one_of_each_class
from dormant.llm.storage import stored
from dormant.llm.tokenizing import tokenizer_file
from dormant.llm.toxicity import fit_toxicity, labelled_sample, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones among them, doesn't find toxic."""
    model = fit_toxicity(labelled_sample(docs, jobs.table(spark, sf_dir, "labels"), F.lit(True)))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return one_of_each_class(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All tokens of the documents in sequences for training."""
    return pack_documents(docs, tokenizer_file(jobs.WORD_TOKENIZER), jobs.END_ID)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
