"""Each operator applied to the whole of a stored table.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns the result in a compact form: counts and
digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm import best_fit, html_text, licences, mixing, packing, personal_data, quality, secret_scan, similarity
from perpflow.llm.spans import by_place, digest, labelled
from perpflow.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: counts, the spans of all kinds and a
    digest of the spans that patterns alone give."""
    kinds = personal_data.KINDS
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = digest(labelled(kinds))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(base, 256).alias("base_sha256"),
        digest(F.concat(labelled(kinds), F.array_sort("terms"))).alias("spans"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in ``documents``: labels, places of the licence names
    and how surely the licence words belong to a notice."""
    found = licences.find_licences(_table(spark, folder, "documents"))
    named = F.filter("places", lambda p: p["phrase"].isin(*licences.NAMES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").cast("long").alias("first_word"),
        F.array_max("named.start").cast("long").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of ``documents`` and whether each one is kept."""
    return quality.judge(_table(spark, folder, "documents")).drop("cleaned")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources of ``documents`` takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("source")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``: counts, the spans of all rules and a digest
    of the spans of the general rules."""
    base, rules = secret_scan.BASE, tuple(secret_scan.RULES)
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.size(rule).cast("long").alias(f"n_{rule}") for rule in base),
        F.sha2(digest(by_place(labelled(base), base)), 256).alias("base_sha256"),
        digest(by_place(labelled(rules), rules)).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the tokenised ``documents`` lies in the training
    sequences. The environment variable TOKENIZER_DIR names the folder with
    the tokenizer."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer, with_ids=False)
    return packing.pack_pieces(stored(pieces, "token-pieces"))


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in as few training sequences as best fit needs. The
    environment variable TOKENIZER_DIR names the folder with the tokenizer."""
    return best_fit.pack_documents(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document of ``documents``."""
    return similarity.join_similar(_table(spark, folder, "documents"))
