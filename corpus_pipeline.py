"""A pipeline from raw documents to training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns a table that is written as Parquet before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm import language_id, mixing, personal_data
from basketminer.llm.documents import free_name, read_documents
from basketminer.llm.piece_transducer import encode_pieces
from basketminer.llm.queries import tokenizer_file
from basketminer.llm.simhash import drop_near_duplicates
from basketminer.session import work_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has a letter, and name their language where ``lang`` is null.

    Texts that are null or have no letter go. If no document names its language,
    there is nothing to learn from, and ``lang`` stays null.
    """
    model = language_id.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = language_id.predict_language(docs, model)["lang"]
    name = free_name(docs.columns, "lang_found")
    found = docs.withColumn(name, language).where(F.col(name) != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", name)).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes to its share of words."""
    return mixing.repeat_by_taken(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids, ready for training."""
    pieces = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return pieces.select("doc_id", "lang", "source", "n_pieces", "piece_ids")


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_copies", drop_near_copies),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result stays in the session's shared work folder."""
    docs, folder = read_documents(spark, sf_dir), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
