"""Selecting rows by a condition on computed columns.

``df.where(cond)`` on columns computed by a projection is moved by the optimizer below that
projection, with the computed expressions copied into the filter: the parsing that produced the
columns then runs twice, once in the filter and once in the projection. Emitting the kept rows
from a generator (zero or one row per input row) keeps the filter where it is written, so each
row is parsed once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def emit_where(df: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``columns`` (all columns by default)."""
    cols = list(columns or df.columns)
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
