"""Strict number parsing for hand-written text fields.

A field is a number only when all of its text is one: no spaces, no decimals, no thousands
marks, and within the target type's range. Anything else is null, so callers can route the row
to a rejects output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def strict_long(c, pattern: str = r"^-?[0-9]+\z") -> Column:
    """``bigint`` when the text matches ``pattern`` and fits in 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def strict_int(c, pattern: str = r"^[+-]?[0-9]+\z") -> Column:
    """``int`` when the text is a signed base-10 integer within 32 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))
