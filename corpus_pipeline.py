"""Cleaning of a text corpus for training, in five stages.

Every stage takes the session, the documents left by the stage before and the
folder of tables, and returns the documents it keeps.  ``run`` stores what each
stage returns and hands it to the next, so a lost executor costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import latent_leaks, line_rules, pairwise_quality, shingle_join, word_bpe
from tripmart.llm.encoding import tokenizer_file
from tripmart.llm.queries import WORD_TOKENIZER, read_table
from tripmart.llm.storage import stored


def reject_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the line rules."""
    return line_rules.keep_good_texts(docs)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the classifier, fitted to the labelled documents, calls bad."""
    model = pairwise_quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return pairwise_quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return latent_leaks.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text and the text they decode to."""
    return word_bpe.normalize_texts(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
