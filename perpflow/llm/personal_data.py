"""Personal data in texts, and the words that would give it away.

Patterns find the protected values: e-mail addresses, IP addresses, card
numbers and phone numbers. Masking them isn't enough where the words around a
value reveal it. So the whole corpus is asked how strongly each word of a text
points to the values in it. The measure is the pointwise mutual information
of the two, as a share of the value's own information content: 1 means that
whoever reads the word knows the value. Words at or above the disclosure
threshold are generalised (to the mere fact that a word stood there) or, if
they give nearly everything away, removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.llm.spans import by_place, labelled, masked, with_spans
from perpflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalised", "removed")

# The look-behinds keep each search linear in long runs of one character
# class; they exclude only starts at which no leftmost match can begin.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"[\p{L}\p{N}]{3,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(F.when(double > 9, double - 9).otherwise(double))

    total = F.aggregate(F.transform(F.split(F.reverse(_digits(value)), ""), weighed), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


_VALID = {
    "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": lambda s: _passes_luhn(s["value"]),
    "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
}


def protected_values(docs: DataFrame) -> DataFrame:
    """Each document's protected values: ``doc_id``, ``text`` (NULL becomes
    empty) and one column of spans for each of ``KINDS``."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(texts, {kind: (F.col("text"), pattern) for kind, pattern in _PATTERNS.items()})
    return found.withColumns({kind: F.filter(kind, valid) for kind, valid in _VALID.items()})


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower))


def revealing_terms(found: DataFrame, disclosure: float) -> DataFrame:
    """``content`` (the hash of a text), ``term`` and ``share``: the words of
    each text that disclose the share ``disclosure`` or more of a protected
    value in it. ``found`` is what ``protected_values`` returns.

    One text more is assumed to hold the word without the value. So a value
    that stands in a single text is judged by how rare the words beside it
    are, and few texts are weaker evidence than many.
    """
    total = stored(found.agg(F.count("*").alias("documents")), "document-count")
    plain = lambda kind: lambda s: F.xxhash64(F.lit(kind), F.lower(s["value"]) if kind == "email" else _digits(s["value"]))
    entities = F.array_distinct(F.concat(*(F.transform(kind, plain(kind)) for kind in KINDS)))
    holders = stored(
        found.where(F.size(F.concat(*KINDS)) > 0)
        .select(F.xxhash64("text").alias("content"), entities.alias("entities"), _words(F.col("text")).alias("words"))
        .groupBy("content")
        .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("words").alias("words")),
        "texts-with-values",
    )
    # Values that stand in the same texts disclose the same, so they count as
    # one: a long list of addresses needs no row for each address and word.
    held = holders.select("content", "copies", F.explode("entities").alias("entity"))
    places = held.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), F.sum(F.xxhash64("content").cast("decimal(20,0)")).alias("place")
    )
    values = stored(held.join(places, "entity").select("content", "copies", "place", "with_entity").distinct(), "value-places")
    # No more texts can hold a word that discloses enough, even if the most
    # common value stands in each of them.
    most = values.agg(F.max("with_entity").alias("most")).join(total).select(
        (F.pow("most", F.lit(disclosure)) * F.pow("documents", F.lit(1 - disclosure))).alias("limit")
    )
    terms = found.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    rare = terms.join(F.broadcast(most), F.col("with_term") <= F.col("limit")).drop("limit")
    words = stored(holders.select("content", F.explode("words").alias("term")).join(rare, "term"), "rare-words")
    near = values.join(words, "content")
    pairs = near.groupBy("place", "with_entity", "term").agg(F.sum("copies").alias("both"), F.first("with_term").alias("with_term"))
    known = -F.log(F.col("with_entity") / F.col("documents"))
    share = 1 + F.log(F.col("both") / (F.col("with_term") + 1)) / known
    telling = pairs.join(F.broadcast(total)).where(known > 0).withColumn("share", share).where(F.col("share") >= disclosure)
    scored = near.join(telling.select("place", "with_entity", "term", "share"), ["place", "with_entity", "term"])
    return scored.groupBy("content", "term").agg(F.max("share").alias("share"))


def find_personal_data(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """Personal data and revealing words of every document.

    Returns ``doc_id``, ``text``, a column of spans for each of ``KINDS``, and
    ``terms``: every mention of a word that discloses a value of the same
    document, of kind ``generalised`` or ``removed``, sorted by place. A NULL
    or empty text has no spans; ids may repeat or be NULL; columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    found = protected_values(docs)
    kind = F.when(F.col("share") >= remove_at, "removed").otherwise("generalised")
    of_kind = lambda name: F.collect_list(F.when(F.col("kind") == name, F.col("term"))).alias(name)
    # Written first, so that the join knows its size.
    telling = stored(
        revealing_terms(found, generalise_at).withColumn("kind", kind).groupBy("content").agg(*map(of_kind, TERM_KINDS)),
        "revealing-words",
    )
    # Words are looked for as they are written in the text; a NULL pattern finds none.
    written = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
    forms = lambda name: F.array_join(F.filter(written, lambda word: F.array_contains(name, F.lower(word))), "|")
    mention = lambda name: F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), forms(name), F.lit(r")(?![\p{L}\p{N}])"))
    joined = found.withColumn("content", F.xxhash64("text")).join(telling, "content", "left")
    patterned = joined.withColumns({f"{name}_pattern": F.when(F.size(name) > 0, mention(name)) for name in TERM_KINDS})
    searched = {name: (F.col("text"), F.col(f"{name}_pattern")) for name in TERM_KINDS}
    marked = with_spans(patterned, searched).withColumn("protected", labelled(KINDS))
    apart = lambda term: ~F.exists("protected", lambda p: (p["start"] < term["end"]) & (p["end"] > term["start"]))
    return marked.select("doc_id", "text", *KINDS, by_place(F.filter(labelled(TERM_KINDS), apart), TERM_KINDS).alias("terms"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``doc_id`` and the ``text`` of every document, in which a mark stands
    for each protected value and each revealing word."""
    found = find_personal_data(docs, **thresholds)
    spans = by_place(F.concat(labelled(KINDS), F.col("terms")), KINDS + TERM_KINDS)
    return found.withColumn("spans", spans).select("doc_id", masked(F.col("text"), "spans").alias("text"))
