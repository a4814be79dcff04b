"""A training corpus from raw documents: judge their quality, keep one of each group of near
duplicates, replace personal values, and pack what is left into sequences.

``run`` applies the stages of ``STAGES`` in order, each to what the one before it kept and wrote.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snapharbor.llm import near_duplicates, packing, pseudonyms, quality
from snapharbor.llm.tables import keep, read


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules fitted to the labels, each row judged on its own."""
    return quality.only_good(docs, read(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by at least 80 % equal runs of five words."""
    return near_duplicates.one_of_each(docs, size=5, percent=80)


def without_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal values."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_secret(spark)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", good_quality), ("near duplicates", without_near_duplicates),
          ("personal values", without_personal_values), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
