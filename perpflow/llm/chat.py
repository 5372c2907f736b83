"""Conversations as training text, from trees of replies.

Messages point to the message they answer. Every path from a first message to
one without an answer becomes one conversation. Where a message has several
answers, the paths are ranked by their scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perpflow.llm.storage import stored
from perpflow.llm.workers import share_package

# A turn is START, the role, a line feed, the text, END and a line feed.
START, END = "<|turn|>", "<|end|>"
# Strings that models or this format take as control marks. Inside a text, a
# backslash behind the first character breaks them; backslashes that stand
# there already are kept and one is added, so the text can be restored.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_ESCAPE = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")


def escape(text: str) -> str:
    """``text`` without control marks; ``unescape`` restores it."""
    return _ESCAPE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of (role, text) turns, and the places in it, by code
    point, that count for the loss: what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role is one line: backslashes and line feeds in it are written out.
        head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` has formatted."""
    turns = []
    for turn in formatted.split(f"{END}\n")[:-1]:
        role, _, text = turn.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a first message to an unanswered one.

    ``messages`` has ``message_id``, ``parent_id`` (NULL for a first message)
    and ``score``. Returns ``leaf_id`` (the path's last message),
    ``message_id`` and ``steps`` (replies from the message to the leaf).

    Each join doubles the length of the known parts of a path, so a thread of
    a thousand replies takes ten. A message whose parent doesn't exist starts
    a path. Parents that form a circle raise an error.
    """
    ids = messages.select("message_id", "parent_id")
    most = ids.count()
    leaves = ids.join(ids.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("steps"))
    jumps = stored(ids.join(ids.select(F.col("message_id").alias("parent_id")), "parent_id").select("message_id", "parent_id"), "replies")
    reach = 1
    while not jumps.isEmpty():
        if reach > most:
            raise ValueError("some messages answer each other in a circle")
        further = paths.join(jumps, "message_id").select(
            "leaf_id", F.col("parent_id").alias("message_id"), (F.col("steps") + reach).alias("steps")
        )
        paths = stored(paths.unionByName(further), "reply-paths")
        above = jumps.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("grandparent_id"))
        jumps = stored(jumps.join(above, "parent_id").select("message_id", F.col("grandparent_id").alias("parent_id")), "replies")
        reach *= 2
    return paths


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text for each path through the replies.

    ``messages`` has ``message_id`` (unique), ``parent_id``, ``role``,
    ``text`` and ``score``. Returns ``root_id``, ``leaf_id``, ``rank`` (1 for
    the path of a root with the highest mean score; ties by leaf), ``n_turns``,
    ``formatted`` and ``loss_spans``. A NULL role or text counts as empty, a
    NULL score as 0; other columns are ignored.
    """
    kinds = "root_id string, leaf_id string, score double, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>"

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for leaf, turns in zip(batch["leaf_id"], batch["turns"], strict=True):
                text, spans = format_turns([(turn["role"], turn["text"]) for turn in turns])
                score = sum(turn["score"] for turn in turns) / len(turns)
                spans = [{"start": start, "end": end} for start, end in spans]
                rows.append((turns[0]["message_id"], leaf, score, len(turns), text, spans))
            yield pd.DataFrame(rows, columns=["root_id", "leaf_id", "score", "n_turns", "formatted", "loss_spans"])

    share_package(messages.sparkSession)
    turn = F.struct(
        (-F.col("steps")).alias("place"),
        F.col("message_id").cast("string").alias("message_id"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    paths = reply_paths(messages).join(messages.select("message_id", "role", "text", "score"), "message_id")
    threads = paths.groupBy(F.col("leaf_id").cast("string").alias("leaf_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    best = Window.partitionBy("root_id").orderBy(F.desc("score"), "leaf_id")
    return threads.mapInPandas(written, kinds).withColumn("rank", F.row_number().over(best)).drop("score")


def messages_of_turns(turns: DataFrame) -> DataFrame:
    """Conversations given turn by turn, as messages that answer each other.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The rows of a
    conversation follow each other by turn (NULL first), equal turns by role
    and text. A message's id is ``<conv_id>:<number>``, without a ``conv_id``
    if that is NULL.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("number"))
    named = lambda number: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), number)
    return numbered.select(
        named(F.col("number")).alias("message_id"),
        F.when(F.col("number") > 1, named(F.col("number") - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
