"""Text helpers shared by the cleaning rules.

Every helper returns a Column expression, so it runs inside Spark's generated
code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN and infinity are deliberately excluded.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# A plain integer literal, used when deciding between bigint and double.
INTEGER_PATTERN = r"^[+-]?\d+$"


# Characters trimmed as white space: space, tab, newline, vertical tab, form feed, return.
WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too), without a regex."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_number_text(c: Column) -> Column:
    """True when the trimmed text is a decimal number; null input gives false."""
    return F.coalesce(strip_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(c: Column, stripped: bool = False) -> Column:
    """The number a text spells, or null when it spells none.

    The pattern runs before the cast: it rejects forms such as ``1f`` or
    ``NaN`` that the cast would accept, and it is much cheaper than a cast
    that fails.
    """
    t = c if stripped else strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_integer_text(c: Column) -> Column:
    """True when the trimmed text is a plain integer that fits in 64 bits."""
    t = strip_ws(c)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))
