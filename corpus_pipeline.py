"""A corpus prepared for training: cleaned, deduplicated, mixed and tokenised.

Each stage takes a session, the documents that the stage before it kept, and the
folder of the input tables, and returns documents with the same columns; the last
one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import bpe, language_id, mixing, quality_rules, simhash
from fleetcast.llm.tables import put_back, read, set_aside, stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language, with that language as their ``lang``."""
    found = language_id.identify(set_aside(docs, "text"), language_id.learn(docs))
    known = found.where(~F.col("rejected")).withColumn("lang", F.col("lang_pred"))
    return put_back(known, docs.columns, "text", "lang")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the ranges of their language and source."""
    used = ("text", "lang", "source")
    return put_back(quality_rules.judge(set_aside(docs, *used)).where("kept"), docs.columns, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document and the text decoded from them."""
    return bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify language", identify_language),
    ("apply quality rules", apply_quality_rules),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
