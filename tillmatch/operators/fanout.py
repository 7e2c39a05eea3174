"""Attach per-key results back to the rows that carry the key.

Sales lines repeat names heavily: one name may hold a third of all lines.  The
per-name result table is broadcast when its row count is within the limit.
Beyond it the join shuffles, and keys holding more than ``hot_key_rows`` lines
are salted: their lines are spread over several salt values and their result
row is copied once per salt, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.operators.candidates import bounded_count


def attach(rows: DataFrame, table: DataFrame, key_cols: Sequence[str], *,
           count_col: str | None = None, salt_by: Sequence[str] | None = None,
           how: str = "left", cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Join ``table`` (one row per key) onto ``rows`` by ``key_cols``.

    ``count_col`` in ``table`` holds how many ``rows`` carry each key and
    ``salt_by`` names row columns to spread hot keys by; without them the
    shuffle path relies on adaptive skew handling alone.
    """
    keys = list(key_cols)
    if bounded_count(table, cfg.broadcast_max_rows) <= cfg.broadcast_max_rows:
        return rows.join(F.broadcast(table), keys, how)
    if count_col is None or not salt_by:
        return rows.join(table, keys, how)
    hot = (
        table.where(F.col(count_col) > cfg.hot_key_rows)
        .select(*keys, F.ceil(F.col(count_col) / F.lit(cfg.hot_key_rows)).cast("int").alias("_salts"))
    )
    # at most (all rows / hot_key_rows) keys can be hot, so this side stays small
    salted_rows = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNotNull(),
               F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col("_salts")))
        .otherwise(F.lit(0)).cast("int"),
    ).drop("_salts")
    salted_table = table.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_rows.join(salted_table, keys + ["_salt"], how).drop("_salt")


def join_null_safe(left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``key_cols`` where a null key equals a null key; keeps the left key columns."""
    keys = list(key_cols)
    renamed = right
    for c in keys:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in keys:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
