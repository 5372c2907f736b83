"""Column expressions shared by the ingest, event and aggregate steps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000

# A strict decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent; ASCII only, nothing before or after.
STRICT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A strict integer: optional sign, then ASCII digits only.
STRICT_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_number(c: Column | str) -> Column:
    """True when the text is a strict number with a finite double value."""
    c = _col(c)
    v = c.try_cast("double")
    return (
        c.isNotNull()
        & c.rlike(STRICT_NUMBER)
        & v.isNotNull()
        & ~F.isnan(v)
        & (F.abs(v) != F.lit(float("inf")))
    )


def strict_double(c: Column | str) -> Column:
    """Parse text as a double, NULL unless it is a strict, finite number."""
    c = _col(c)
    return F.when(is_strict_number(c), c.try_cast("double"))


def is_strict_long(c: Column | str) -> Column:
    """True when the text is a strict integer that fits in 64 bits."""
    c = _col(c)
    return c.isNotNull() & c.rlike(STRICT_INTEGER) & c.try_cast("long").isNotNull()


def strict_long(c: Column | str) -> Column:
    """Parse text as a 64-bit integer, NULL unless it is a strict integer."""
    c = _col(c)
    return F.when(is_strict_long(c), c.try_cast("long"))


def hour_floor(c: Column | str) -> Column:
    """Floor epoch milliseconds to the start of their UTC hour."""
    c = _col(c)
    return c - F.pmod(c, F.lit(HOUR_MS))


def symbol_base(symbol: Column | str) -> Column:
    """Everything but the last four characters of an exchange symbol."""
    s = _col(symbol)
    return s.substr(F.lit(1), F.length(s) - 4)


def symbol_quot(symbol: Column | str) -> Column:
    """The last four characters of an exchange symbol, taken as its quote asset."""
    s = _col(symbol)
    return s.substr(F.length(s) - 3, F.lit(4))


def market_of(base: Column | str) -> Column:
    """Exchange-neutral market name: the lower-cased base followed by '-usd'."""
    return F.concat(_col(base), F.lit("-usd"))


def day_of(ms: Column | str) -> Column:
    """UTC calendar day of epoch milliseconds, as 'yyyy-MM-dd' text.

    Computed from whole days since the epoch, so the session time zone does
    not matter.
    """
    days = F.floor(_col(ms) / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


# Reader options for JSON as the standard defines it: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` holds one JSON value and nothing after it. Readers stop
    at the end of the first value; inside an array, what follows shows."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON)) == 2, F.lit(False))
