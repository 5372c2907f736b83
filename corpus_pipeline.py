"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor has left and returns them
with the same columns; the last one returns the pieces of the sequences. Every
stage's result is written as Parquet before the next one starts, so a failed
run loses one stage at most; what a stage wrote on the way is deleted then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from perpflow.llm import mixing, packing, quality, secret_scan, similarity
from perpflow.llm.storage import leaves_only_result, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are bad or lose too many lines."""
    return quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by marks."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the ids into training sequences. The
    environment variable TOKENIZER_DIR names the folder with the tokenizer."""
    pieces = packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.pack_pieces(stored(pieces, "token-pieces"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = leaves_only_result(name.replace(" ", "-"))(stage)(spark, docs, sf_dir)
    return docs
