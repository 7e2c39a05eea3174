"""Positions and running sums in a global order without a single-task window.

``Window.orderBy(...)`` with no partition moves a whole table into one task.
Here the table is range-sorted by Spark over all tasks instead; each sorted
partition then only needs the total of the partitions before it.  Those totals
form a table with one row per sorted partition, so its size is bounded by the
partition count, a setting, and never by the data.

The sorted table is materialized in the shared checkpoint folder first, so both
passes over it see the same partitions and the same row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillmatch.session import cut_lineage

# monotonically_increasing_id keeps the partition index above this bit
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _nulls_last(order: tuple[Column, ...]) -> list[Column]:
    keys = []
    for c in order:
        keys.extend([c.isNull(), c])
    return keys


def running_total(df: DataFrame, *order: Column, weight: Column | None = None,
                  out_col: str = "_pos") -> DataFrame:
    """``df`` plus ``out_col``: the sum of ``weight`` over all rows before each row.

    Rows are taken ascending by ``order`` with nulls last; rows equal on every
    order column come in an arbitrary but fixed order.  Without ``weight``
    every row weighs one, so ``out_col`` is the zero-based position.
    """
    cols = df.columns
    w = F.lit(1) if weight is None else weight
    sorted_rows = cut_lineage(
        df.orderBy(*_nulls_last(order))
        .withColumn("_w", w.cast("long"))
        .withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_seq", _ROW_BITS))
    )
    per_part = sorted_rows.groupBy("_part").agg(F.sum("_w").alias("_pw"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per sorted partition: bounded by the partition count
    bases = per_part.select("_part", F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_base"))
    joined = sorted_rows.join(F.broadcast(bases), "_part")
    if weight is None:
        before = F.col("_seq").bitwiseAND(F.lit(_ROW_MASK))
    else:
        within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_w").over(within), F.lit(0))
    return joined.select(*cols, (F.col("_base") + before).cast("long").alias(out_col))
