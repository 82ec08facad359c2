"""The pipeline's stages on a small corpus made here."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from basketminer.llm.piece_transducer import encode_pieces


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_let_go_of_the_encoder(spark):
    """The encoder's caches are large; they would add to the memory of whatever a worker does next."""

    def encoders(batches):
        list(batches)
        held = sum(type(o).__name__ == "PieceTransducer" for o in gc.get_objects())
        yield pa.RecordBatch.from_pydict({"held": [held]})

    docs = spark.range(64, numPartitions=8).select(F.concat(F.lit("some words "), "id").alias("text"))
    encode_pieces(docs, corpus_pipeline.tokenizer_file("piece_bpe_32k.model")).collect()
    held = spark.range(64, numPartitions=8).mapInArrow(encoders, "held long").collect()
    assert sum(r.held for r in held) == 0
