"""Groups of equal texts by most-significant-digit radix partitioning.

Documents are split by the first bytes of their texts, the parts by the next
bytes, and so on. A part with one document needs no further look, and neither
does one whose texts have ended: its members are equal, byte by byte, without
any digest. Digits grow from pass to pass, as few unequal texts share a long
beginning, so even the longest texts take a handful of passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalyst.llm.rows import written

FIRST_DIGIT = 64  # bytes
GROWTH = 16


def copy_groups(docs: DataFrame, *carried: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carried`` columns.

    Texts are equal when they are identical; null counts as empty. The largest
    doc_id of a group stays. A repeated doc_id counts as a further member; its
    rows are alike in ``kept``. Without rows there are no groups.

    Each pass sums up the members of a part before the shuffle and joins the sums back by a merge. The rows
    of a part that holds a large share of the corpus meet in one partition of that join, which
    adaptive execution splits (``spark.sql.adaptive.skewJoin.enabled``, on by default).
    """
    rest = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    left = docs.select("doc_id", *carried, F.lit(0).cast("long").alias("part"), rest.alias("rest"))
    width, done = FIRST_DIGIT, []
    while True:
        digit = F.substring("rest", 1, width)
        left = left.withColumn("digit", digit)
        shared = left.groupBy("part", "digit").agg(F.count("*").alias("n"), F.max("doc_id").alias("keep_id")).where("n > 1")
        shared = written(shared.withColumn("next", F.monotonically_increasing_id()), "copy-parts")
        ended = F.col("n").isNull() | (F.length("digit") < width)
        # The sums grow with the corpus, so they are merged at every size, not broadcast at some.
        split = left.join(shared.hint("merge"), ["part", "digit"], "left").select(
            "doc_id",
            *carried,
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            F.col("next").alias("part"),
            F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        split = written(split, "copy-pass")
        done.append(split.where("rest is null").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carried))
        left = split.where("rest is not null").select("doc_id", *carried, "part", "rest")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        width *= GROWTH
