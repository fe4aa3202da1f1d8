"""Indicator rule for free-text yes/no fields.

A text that spells a decimal number gives that number; otherwise the trimmed,
lower-cased text ``y``, ``yes``, ``true`` or ``t`` gives 1; anything else,
null and empty included, gives 0. Numbers pass through and booleans give 1/0.
The result is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.functions.text import number_value, strip_ws

# Texts read as "yes" once trimmed and lower-cased.
YES_TOKENS = ("y", "yes", "true", "t")
# Common texts that give 0 (none of them spells a non-zero number); deciding
# them up front skips the number test for most values.
ZERO_TOKENS = ("n", "no", "false", "f", "", "0")


def indicator(c: Column, dtype: T.DataType | None = None) -> Column:
    """Coerce an indicator or measure column to a never-null double."""
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        v = c.cast("double")
        return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(0.0))
    t = strip_ws(c.cast("string"))
    low = F.lower(t)
    return (
        F.when(low.isin(*YES_TOKENS), F.lit(1.0))
        .when(low.isin(*ZERO_TOKENS), F.lit(0.0))
        .otherwise(F.coalesce(number_value(t, stripped=True), F.lit(0.0)))
    )
