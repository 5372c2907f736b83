"""Licence notices in texts, found by their rarest words.

Every licence phrase is indexed under its two rarest words, with the place of
each word in the phrase. How rare a word is, is counted over the whole corpus.
A document's licence words are looked up there; where both words of a phrase
point to the same starting place, the phrase itself is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, and the label that each one gives.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases from the licences' own notices and texts.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license version 2 0": "apache-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
}
PHRASES = {**NAMES, **NOTICES}
_VOCABULARY = sorted({word for phrase in PHRASES for word in phrase.split()})
# Words after lower-casing A-Z: ASCII letters and digits, and all other letters and signs beyond ASCII.
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]++)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(docs: DataFrame) -> DataFrame:
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    return docs.select("doc_id", F.regexp_extract_all(text, F.lit(_WORD), F.lit(1)).alias("words"))


def word_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the licence phrases occurs: one
    number for each word of the fixed vocabulary."""
    vocabulary = F.array(*map(F.lit, _VOCABULARY))
    held = _words(docs).select(F.explode(F.array_intersect("words", vocabulary)).alias("word"))
    return dict.fromkeys(_VOCABULARY, 0) | {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def _starts(phrase: str, frequency: dict[str, int]) -> Column:
    """The word numbers at which ``phrase`` stands in the document."""
    words = phrase.split()
    rarest = sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))[:2]
    postings = [
        F.transform(F.filter("licence_words", lambda hit: hit["word"] == words[i]), lambda hit: hit["at"] - i) for i in rarest
    ]
    aligned = F.array_intersect(*postings)
    wanted = F.array(*map(F.lit, words))
    return F.filter(aligned, lambda start: (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, len(words)) == wanted))


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence phrases of every document.

    Returns ``doc_id``, ``n_words``, ``places`` (a struct of ``phrase``,
    ``label`` and ``start`` for each phrase found, ``start`` being the number
    of its first word, from 0) and ``score``: the share of the document's
    licence words that belong to a phrase found, 0 without any.

    A NULL text has no words. Columns other than ``doc_id`` and ``text`` are
    ignored; an empty table gives an empty result.
    """
    frequency = word_frequencies(docs)
    vocabulary = F.array(*map(F.lit, _VOCABULARY))
    hits = F.filter(
        F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
        lambda hit: F.array_contains(vocabulary, hit["word"]),
    )
    looked_up = _words(docs).withColumn("licence_words", F.when(F.arrays_overlap("words", vocabulary), hits))

    def places(phrase: str) -> Column:
        return F.transform(
            _starts(phrase, frequency),
            lambda start: F.struct(F.lit(phrase).alias("phrase"), F.lit(PHRASES[phrase]).alias("label"), start.alias("start")),
        )

    kind = "array<struct<phrase:string,label:string,start:int>>"
    found = F.when(F.size("licence_words") > 0, F.concat(*map(places, PHRASES))).otherwise(F.array().cast(kind))
    rows = looked_up.select("doc_id", F.size("words").cast("long").alias("n_words"), "licence_words", found.cast(kind).alias("places"))
    lengths = F.transform("places", lambda p: F.sequence(p["start"], p["start"] + F.size(F.split(p["phrase"], " ")) - 1))
    covered = F.size(F.array_distinct(F.flatten(lengths)))
    return rows.withColumn("score", F.when(F.size("places") > 0, covered / F.size("licence_words")).otherwise(0.0)).drop("licence_words")
