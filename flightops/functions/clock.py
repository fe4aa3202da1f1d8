"""Clock rule: ``HHMM``, ``HMM`` or ``H:MM`` texts to minutes after midnight.

Null stays null; the text is trimmed and empty gives null. With a ``:`` it is
split at the first ``:`` into hour and minute; otherwise it is left-padded with
zeros to four characters, the hour being the first two characters and the
minute the rest. Both parts must be optionally signed digit strings. There is
no range check, so ``2400`` gives 1440 and ``25:61`` gives 1561.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions.text import strip_ws

_SIGNED_DIGITS = r"^[+-]?\d+$"


def clock_minutes(c: Column) -> Column:
    """Minutes after midnight of a clock text, as bigint; malformed gives null."""
    t = strip_ws(c.cast("string"))
    colon = F.instr(t, ":")
    padded = F.when(F.length(t) < 4, F.lpad(t, 4, "0")).otherwise(t)
    hour = F.when(colon > 0, F.substring_index(t, ":", 1)).otherwise(padded.substr(F.lit(1), F.lit(2)))
    minute = F.when(colon > 0, t.substr(colon + 1, F.length(t))).otherwise(
        padded.substr(F.lit(3), F.length(padded))
    )
    ok = (F.length(t) > 0) & hour.rlike(_SIGNED_DIGITS) & minute.rlike(_SIGNED_DIGITS)
    return F.when(ok, hour.try_cast("bigint") * 60 + minute.try_cast("bigint"))
