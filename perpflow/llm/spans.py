"""Places of pattern matches in texts, as built-in column expressions.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
LABELLED = "array<struct<kind:string,start:int,end:int>>"
BLOCK = 100


def _in_order(items: Column, added: str, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` makes of the items, one after the other, as an array of
    blocks. The state is a place in the text, ``at``, and what was ``found`` in
    the block, an array of the type ``added``.

    An array that grows is copied for each new element, so it is kept short:
    the time hardly grows faster than the number of items. ``items`` must be a
    column that is computed already, as each block reads it anew."""
    state = f"struct<at:int,found:{added}>"

    def block(done: Column, number: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        start = F.struct(at.alias("at"), F.array().cast(added).alias("found")).cast(state)
        part = F.slice(items, number * BLOCK + 1, F.lit(BLOCK))
        return F.concat(done, F.array(F.aggregate(part, start, lambda so_far, item: step(so_far, item).cast(state))))

    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last), F.array().cast(f"array<{state}>"), block)


def _placed(done: Column, piece: Column) -> Column:
    """The match after a piece of text between matches takes its place."""
    start = done["at"] + piece["gap"]
    end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
    span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
    grown = F.when(piece["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span)))
    return F.struct(end.alias("at"), grown.alias("found"))


def with_spans(rows: DataFrame, patterns: Mapping[str, tuple[Column, str | Column]]) -> DataFrame:
    """``rows`` with one column of match spans for each entry of ``patterns``,
    which maps the new column's name to the text and the regular expression
    (a column if each row has its own).

    Matches are leftmost and don't overlap. A NULL text has none.
    """
    matched = rows.withColumns(
        {name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, (text, pattern) in patterns.items()}
    )
    # The text between the matches has the lengths that splitting at the pattern gives.
    piece = lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    pieces = matched.withColumns(
        {
            name: F.when(F.size(name) > 0, F.zip_with(F.split(text, F.lit(pattern), -1), name, piece))
            for name, (text, pattern) in patterns.items()
        }
    )
    placed = lambda name: F.flatten(_in_order(F.col(name), SPANS, _placed)["found"])
    return pieces.withColumns(
        {name: F.when(F.col(name).isNotNull(), placed(name)).otherwise(F.array()).cast(SPANS) for name in patterns}
    )


def labelled(kinds: Sequence[str]) -> Column:
    """The spans of several columns in one array, each with its column's name
    as its kind, in the order of ``kinds``."""
    return F.concat(
        *(
            F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
            for kind in kinds
        )
    ).cast(LABELLED)


def digest(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_place(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans sorted by start, and at one start by the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    return F.transform(
        F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    ).cast(LABELLED)


def masked(text: Column, spans: str) -> Column:
    """The text with each span in the column ``spans`` replaced by its kind in
    brackets.

    The spans must be sorted by start. Where spans overlap, the first one's
    kind stands for all that they cover.
    """

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        before = text.substr(done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        grown = F.when(apart, F.concat(done["found"], F.array(before, mark))).otherwise(done["found"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), grown.alias("found"))

    end = F.array_max(F.transform(spans, lambda span: span["end"]))
    parts = F.flatten(_in_order(F.col(spans), "array<string>", step)["found"])
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), text.substr(end + 1, F.length(text)))).otherwise(text)


def with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs``, which ``rows`` holds in the struct
    ``document``, with a new text and its length in ``n_chars``."""
    new = {"text": text, "n_chars": F.length(text)}
    return rows.select(
        *(
            new[field.name].cast(field.dataType).alias(field.name) if field.name in new else F.col(f"document.`{field.name}`")
            for field in docs.schema
        )
    )
