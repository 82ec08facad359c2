"""Corpus jobs over the tables of one folder, as functions of (spark, tables_dir).

Each applies one operator of this package to all documents and returns one row
per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm import credentials, language_id, language_model, merkle, mixing, personal_data, quality
from basketminer.llm.documents import hash_remainder, read_documents
from basketminer.llm.piece_transducer import encode_pieces
from basketminer.llm.ranked_search import search_documents
from basketminer.llm.sharding import balanced_shards
from basketminer.llm.simhash import simhash_groups
from basketminer.llm.token_counts import count_tokens


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most 2 differing bits."""
    return simhash_groups(read_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, to budget training and find texts over 1,024 tokens."""
    spec = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return count_tokens(read_documents(spark, tables_dir), spec)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read_documents(spark, tables_dir)
    held_out = hash_remainder(F.col("doc_id"), 4) == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(docs, model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    return merkle.edited_fingerprints(read_documents(spark, tables_dir).select("doc_id", "text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as kind:start:end."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))

    def of_kind(name: str) -> Column:
        return F.transform(name, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))

    def listed(names: list[str]) -> Column:
        return F.array_join(F.concat(*map(of_kind, names)), ",")

    plain = list(personal_data.PLAIN_KINDS)
    return found.select(
        "doc_id",
        *(F.size(n).cast("long").alias(f"n_{n}") for n in plain),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed([k.name for k in personal_data.KINDS]).alias("spans"),
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model trained on four fifths of them."""
    docs = read_documents(spark, tables_dir)
    return language_model.score_texts(docs, hash_remainder(F.col("doc_id"), 5) != 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes of every document, so that sources reach their weights."""
    return mixing.mix_sources(read_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document; texts labelled as good are the trusted ones."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    found = quality.score_quality(read_documents(spark, tables_dir), labels.where("quality = 1").select("doc_id"))
    return found.withColumnRenamed("likeness", "score")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(read_documents(spark, tables_dir), model).select("doc_id", "n_pieces", "piece_ids", "round_trip")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as kind:start:end."""
    found = credentials.find_secrets(read_documents(spark, tables_dir))
    names = F.array(*map(F.lit, credentials.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *(number(k).alias(f"n_{credentials.KINDS[k]}") for k in range(3)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """A shard and a place in it for every document: equally many in each, equal texts together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = balanced_shards(docs, ["text_hash"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that resemble each benchmark item most, to find texts that give its answers away."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return search_documents(read_documents(spark, tables_dir), items, k)
