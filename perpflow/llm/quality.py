"""Line-first cleaning: judge every line, drop the bad ones, then reject the
documents that lost too much."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.llm.spans import with_text

_SPACE = r"\x20\x09-\x0D"
_WORD = rf"[^{_SPACE}]++"
_SYMBOL = "[#*$%&|<>]"
_MARK = r"\s\p{P}\p{S}"

# Lines that are part of a site rather than of its text. Each must match the
# whole line, apart from white space and punctuation at its ends.
NAVIGATION = (
    "home", "menu", "search", "log ?in", "log ?out", "sign ?(in|up|out)", "register", "subscribe", "next( page)?",
    "previous( page)?", "back( to top)?", "read more", "learn more", "show (more|less)", "share( this)?", "skip to content",
    "contact( us)?", "about( us)?", "site ?map", "print", "reply", "leave a comment",
)
BOILERPLATE = (
    "lorem ipsum", "all rights reserved", "terms of (use|service)", "privacy policy", "cookie policy", "we use cookies",
    "accept (all )?cookies", "enable javascript", "javascript is (disabled|required)",
)
# A longer line is prose that may mention such a notice.
NOTICE_CHARS = 200


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row. Otherwise an
    expression that the optimizer moves would compute it for every element of
    an array that ``use`` goes through."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs more than
    once. Equal windows meet when the windows are sorted by hash."""

    def windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("at")),
        )

    def repeated(ordered: Column) -> Column:
        same = lambda window, other: F.coalesce(F.get(ordered, other)["hash"] == window["hash"], F.lit(False))
        again = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    return _once(words, lambda words: F.when(F.size(words) < 4, 0).otherwise(_once(F.sort_array(windows(words)), repeated)))


def _line_passes(line: Column) -> Column:
    """Whether a line is text: not mostly symbols, no menu entry, no notice."""
    symbols = F.regexp_count(line, F.lit(_SYMBOL))
    punctuated = line.rlike(rf"[^{_MARK}]") & (symbols * 20 <= F.length(line))
    menu_entry = rf"^[{_MARK}]*+({'|'.join(NAVIGATION)})[{_MARK}]*+$"
    return punctuated & ((F.length(line) > NOTICE_CHARS) | ~F.lower(line).rlike("|".join((menu_entry, *BOILERPLATE))))


def judge(
    docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, least_left: float = 0.5, keep: Sequence[str] = ()
) -> DataFrame:
    """Every document's measures, its cleaned text and the verdict.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` of
    the text as it came; ``cleaned``, the text without its failing lines;
    ``base_failed``, for texts with under ``least_words`` words or more than
    the share ``most_repeated`` of repeated ones; and ``kept``, which also
    asks that the cleaned text has the share ``least_left`` of the characters.

    A NULL text counts as empty, and an empty text is rejected. The columns
    named in ``keep`` stay; others than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumns({"words": F.regexp_extract_all("text", F.lit(f"({_WORD})"), F.lit(1)), "lines": F.split("text", "\n", -1)})
    written = F.filter("lines", lambda line: line.rlike(f"[^{_SPACE}]"))
    measured = split.select(
        "doc_id",
        *keep,
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        _once(written, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: ~line.rlike(f"[^{_SPACE}]") | _line_passes(line)), "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    enough = F.length("cleaned") >= least_left * F.length("text")
    return measured.withColumns({"base_failed": failed, "kept": ~failed & enough}).drop("text")


def clean_documents(docs: DataFrame, **thresholds: float) -> DataFrame:
    """The documents that are kept, without their failing lines. All columns
    stay; ``n_chars``, if there is one, follows the text."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    kept = judge(whole, keep=("document",), **thresholds).where("kept")
    return with_text(kept, docs, F.col("cleaned"))
