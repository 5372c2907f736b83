"""Secrets in texts, found through a trigram index.

A rule's regular expression can match a text only if the text holds certain
three-letter sequences. These are derived from the expression as a Boolean
query. The index has a posting for each text and each trigram that some rule
asks for; the expression itself runs only on the few texts whose postings
satisfy the query. Texts are known by their hash, so repeated rows and rows
without an id are searched like any other; two texts with one hash may be
searched in vain, but never missed. Rules without mandatory trigrams run on
every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.llm.spans import by_place, labelled, masked, with_spans, with_text
from perpflow.llm.storage import stored

# Rule names and patterns, in the order in which spans at one place are listed.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "private_key": r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[\s\S]*?(?:-----END [A-Z ]{0,40}PRIVATE KEY-----|$)",
    "code_host": r"(?:ghp_|github_pat_)[A-Za-z0-9_]{22,}+",
    "chat": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "payment": r"(?:sk|rk)_live_[A-Za-z0-9]{16,}+",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    "login_url": r"://[^\s:/@]++:[^\s:/@]{3,}+@",
}
BASE = ("assign", "access", "hex")
# An assigned value shorter than this is no secret.
ASSIGNED_LENGTH = 6


def trigram_query(pattern: str) -> list[set[str]]:
    """The trigrams, in lower case, that any match of ``pattern`` must hold:
    all those of at least one of the returned sets. An empty set means that
    the pattern has no mandatory trigrams."""

    def joined(parts: list) -> list[str]:
        """The literal text of each alternative; a NUL stands for anything."""
        texts = [""]
        for op, value in parts:
            if op is ops.LITERAL:
                after = [chr(value).lower()]
            elif op is ops.BRANCH:
                after = [text for branch in value[1] for text in joined(branch)]
            elif op is ops.SUBPATTERN:
                after = joined(value[-1])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
                after = [f"{text}\0" for text in joined(value[2])]
            else:
                after = ["\0"]
            texts = [a + b for a in texts for b in after]
        return texts

    return [
        {run[i : i + 3] for run in text.split("\0") for i in range(len(run) - 2)} for text in joined(list(parser.parse(pattern)))
    ]


def _candidates(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``rules``: the rules whose trigram query the postings
    of a text satisfy. Texts that satisfy none are left out."""
    clauses = [
        (rule, number, trigram, len(trigrams))
        for rule, pattern in RULES.items()
        for number, trigrams in enumerate(trigram_query(pattern))
        for trigram in sorted(trigrams)
    ]
    wanted = sorted({trigram for _, _, trigram, _ in clauses})
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(trigram)), trigram) for trigram in wanted)))
    lowered = texts.select("text_key", F.lower("text").alias("lowered"))
    postings = lowered.select("text_key", F.explode(held).alias("trigram"))
    queries = texts.sparkSession.createDataFrame(clauses, "rule string, clause int, trigram string, needed int")
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy("text_key", "rule", "clause", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .where(F.col("held") == F.col("needed"))
        .groupBy("text_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _long_enough(span: Column) -> Column:
    assigned = F.regexp_extract(span["value"], r"""^[^:=]*[:=]\x20*["']?(.*)$""", 1)
    return F.length(assigned) >= ASSIGNED_LENGTH


def find_secrets(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and one column of spans for
    each of ``RULES``, for every document.

    Ids may repeat or be NULL. The columns named in ``keep`` stay, others
    than ``doc_id`` and ``text`` are ignored; an empty table gives an empty
    result.
    """
    texts = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    # Written first, so that the join knows its size: few texts are candidates.
    narrowed = texts.join(stored(_candidates(texts), "secret-candidates"), "text_key", "left").drop("text_key")
    unindexed = {rule for rule, pattern in RULES.items() if not all(trigram_query(pattern))}
    where = {
        rule: F.col("text") if rule in unindexed else F.when(F.array_contains("rules", rule), F.col("text")) for rule in RULES
    }
    found = with_spans(narrowed, {rule: (where[rule], pattern) for rule, pattern in RULES.items()})
    return found.withColumn("assign", F.filter("assign", _long_enough)).drop("rules")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Every document with a mark in place of each secret. All columns stay;
    ``n_chars``, if there is one, follows the text."""
    found = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("document")), keep=("document",))
    found = found.withColumn("spans", by_place(labelled(tuple(RULES)), tuple(RULES)))
    return with_text(found, docs, masked(F.col("text"), "spans"))
