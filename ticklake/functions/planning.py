"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Select ``keep`` plus new columns that the optimizer cannot inline into later steps.

    Filters and projections over an alias are normally rewritten in terms of
    the aliased expression; for a large expression that is referenced many
    times (a parsed JSON document, a classification) this multiplies the
    work and the generated code.  Producing the columns from a one-element
    ``inline`` generator makes them plain attributes to every later step, so
    each is computed once per row.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))
    return df.select(*keep, F.inline(packed))
