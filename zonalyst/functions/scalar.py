"""One-row aggregates used as values inside row expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(agg: DataFrame) -> Column:
    """The single row of ``agg`` (a global aggregate) as a struct column, via a scalar subquery.

    Field ``c`` of the result is ``agg``'s column ``c``. Spark plans the
    subquery once (identical subqueries are reused), runs it as a partial
    plus final aggregate and passes the value to every task: a global
    statistic applied to every row without a join. ``agg`` must hold one
    row; a global ``agg()`` always does.
    """
    return agg.select(F.struct(*[F.col(c) for c in agg.columns]).alias("row")).scalar()
