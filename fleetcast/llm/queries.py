"""Queries over the corpus tables: one function per query taking a session and
the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import (bpe, decontamination, language_id, lexical_search, mixing, quality_model, quality_rules, sharding, simhash,
                           vector_search)
from fleetcast.llm.tables import read, stored
from fleetcast.llm.words import word_count


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, with the
    size and the target of its source."""
    docs = read(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(mixing.source_targets(sized), "targets")
    return mixing.with_copies(sized, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, by source, language and length, with
    each document's place in its shard."""
    docs = read(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    metadata = {"source": sharding.text_position("source"), "lang": sharding.text_position("lang"), "length": F.log2("size")}
    sharded = sharding.with_slots(sharding.shards(rows, metadata, 8))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def fold(parts: int):
    """A number from 0 to parts - 1 fixed by doc_id, which keeps documents out of training."""
    return F.pmod(F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")), F.lit(parts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    model = language_id.learn(docs.where(fold(5) != 0))
    found = language_id.identify(docs.select("doc_id", "text", (fold(5) == 0).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents it is linked to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of greatest inner product with every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", vector_search.scaled("embedding").alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the good ones among three quarters of the labels."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = quality_model.learn(docs, labels.where((fold(4) != 2) & (F.col("quality") == 1)))
    found = quality_model.scored(docs.select("doc_id", "text", (fold(4) == 2).alias("held_out")), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.digests(read(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether its language's and source's ranges accept it."""
    docs = read(spark, tables_dir, "documents")
    counted = stored(quality_rules.with_counts(docs).select("doc_id", "lang", "source", "_counts"), "counted")
    judged = quality_rules.apply_fences(counted, quality_rules.fences(counted))
    return judged.select("doc_id", "_counts.n_words", "_counts.word_chars", "_counts.n_symbols", "_counts.n_dup_lines",
                         "_counts.n_repeat_words", "base_failed", "kept")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs, items = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    found = decontamination.shared_passages(docs.select("doc_id", "text"), items)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return lexical_search.ranked(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), 20)
