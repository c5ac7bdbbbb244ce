"""Prepares a document table for language-model training.

Documents in an unclear language and of low quality go, repeated passages are
cut, one document of each group of near duplicates stays, and what is left is
tokenized and packed into sequences. Every stage reads what the one before it
wrote; all but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import language_id, line_dedup, packing, quality_rules, simhash
from reviewlake.llm.texts import WORD_BREAKS
from reviewlake.sources.catalog import new_work_path, read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with a wide enough margin; languages are learned from ``docs``."""
    return language_id.keep_identified(docs, language_id.learn_dictionaries(docs))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet every quality threshold."""
    return quality_rules.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else go."""
    edited = line_dedup.remove_repeated_runs(docs).where(F.btrim("text", F.lit(WORD_BREAKS)) != "")
    return edited.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are close."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, packed into sequences; the vocabulary lies in $TOKENIZER_DIR."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_path(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
