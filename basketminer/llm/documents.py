"""The documents table and small column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def hash_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``: a split that never depends on row order."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), lambda w: w != "")


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
