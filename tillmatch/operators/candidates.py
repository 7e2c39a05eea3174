"""Pair distinct names with catalog rows and keep the best candidate per name.

The catalog is a dimension table: it does not grow with the sales data.  Its
row count is checked before it is broadcast; a catalog beyond
``broadcast_max_rows`` is split into blocks and each name is replicated once per
block, so that the pair work spreads over a shuffle instead of one broadcast.

Names are hash-partitioned on their key before pairing.  The partition count
follows the number of pairs, not their bytes: a few thousand short names can
still mean millions of scored pairs.  Because the pairs keep that partitioning,
the top-1 aggregation after scoring needs no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.operators.ordering import running_total
from tillmatch.session import cut_lineage


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, reading at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count()


def spread_keys(keys: DataFrame, key_cols: Sequence[str], pairs_per_key: int,
                cfg: MatchConfig = DEFAULT_CONFIG, n_keys: int | None = None) -> DataFrame:
    """Hash-partition ``keys`` so each task scores about ``pairs_per_task`` pairs.

    ``n_keys``, when given, is the key count or an upper bound of it; a bound
    only adds partitions and saves a counting job.
    """
    spark = keys.sparkSession
    if n_keys is None:
        n_keys = keys.count()
    base = spark.sparkContext.defaultParallelism
    parts = max(base, math.ceil(n_keys * max(pairs_per_key, 1) / cfg.pairs_per_task))
    return keys.repartition(parts, *key_cols)


def pair_with_catalog(keys: DataFrame, catalog: DataFrame, key_cols: Sequence[str],
                      cfg: MatchConfig = DEFAULT_CONFIG, n_cat: int | None = None,
                      n_keys: int | None = None) -> DataFrame:
    """Every key row with every catalog row.

    ``keys`` should hold distinct keys.  The result keeps the hash partitioning
    of the keys on ``key_cols``.  ``n_cat`` and ``n_keys`` may pass known
    counts or upper bounds of them: a bound may choose the block plan over a
    broadcast or add partitions, never change the pairs.
    """
    if n_cat is None:
        n_cat = bounded_count(catalog, cfg.broadcast_max_rows * 64)
    spread = spread_keys(keys, key_cols, n_cat, cfg, n_keys)
    if n_cat <= cfg.broadcast_max_rows:
        return spread.join(F.broadcast(catalog), how="cross")
    blocks = math.ceil(n_cat / cfg.broadcast_max_rows)
    left = spread.withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = catalog.withColumn("_blk", F.pmod(F.xxhash64(*catalog.columns), F.lit(blocks)))
    return left.join(right, "_blk").drop("_blk")


def order_key(*cols: Column) -> Column:
    """A struct that sorts like ``ORDER BY c1, c2, ...`` ascending with nulls last.

    Each column becomes a null flag followed by the value.  For a descending
    key pass ``-x`` for a number or ``~b`` for a boolean; nulls stay last.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def top1(pairs: DataFrame, key_cols: Sequence[str], order: Column,
         payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the pair with the smallest ``order``.

    Uses ``min_by``, a hash aggregate with a map-side partial step, instead of
    a window sort over all pairs.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    return pairs.groupBy(*key_cols).agg(best).select(*key_cols, "_best.*")


# Packed ordering ----------------------------------------------------------------------------------
#
# When every tie-break after the score is an ordering of catalog rows, the
# catalog is ranked once and each pair's sort key becomes one long:
# ``score tier << 32 | catalog rank``.  The best pair is then a plain ``min``
# over longs, a fully code-generated aggregate with a map-side partial step.

RANK_BITS = 32
RANK_MASK = (1 << RANK_BITS) - 1


def with_rank(catalog: DataFrame, *order: Column, out_col: str = "_rank") -> DataFrame:
    """Number catalog rows from 0 by ``order`` (ascending, nulls last).

    The order must be total (end with a unique column) for the numbers to be
    repeatable.  The numbering is a distributed sort, not a one-task window.
    """
    return running_total(catalog, *order, out_col=out_col)


def pack(tier: Column, rank: Column) -> Column:
    """One long that sorts by ``tier`` then ``rank``; both must be non-negative."""
    return F.shiftleft(tier.cast("long"), RANK_BITS) + rank.cast("long")


def best_packed(pairs: DataFrame, key_cols: Sequence[str], packed: Column) -> DataFrame:
    """Per key: ``_tier`` and ``_rank`` of the pair with the smallest packed key."""
    best = pairs.groupBy(*key_cols).agg(F.min(packed).alias("_p"))
    return best.select(
        *key_cols,
        F.shiftright(F.col("_p"), RANK_BITS).alias("_tier"),
        (F.col("_p").bitwiseAND(F.lit(RANK_MASK))).alias("_rank"),
    )


def best_bounded(keys: DataFrame, key_cols: Sequence[str], pair: Callable[[DataFrame], DataFrame], catalog: DataFrame,
                 tier: Column, bound: Column, tries: int = 8) -> DataFrame:
    """``best_packed`` by ``tier`` and ``_rank``, without scoring pairs that can't win.

    ``pair`` joins keys with their rows of ``catalog``; ``bound`` is a cheap column that never exceeds ``tier``.  For
    each key a few promising pairs are scored first.  Pairs with a bound above the best of them are left out, all
    others are scored, so the winner is the same as over all pairs.
    """
    ranks = F.array_compact(F.array(*[F.col(f"_p{i}").bitwiseAND(F.lit(RANK_MASK)) for i in range(tries)]))
    promising = [F.min(F.when(F.col("_rank") % tries == i, pack(bound, F.col("_rank")))).alias(f"_p{i}") for i in range(tries)]
    first = pair(keys).groupBy(*keys.columns).agg(*promising).select(*keys.columns, F.explode(ranks).alias("_rank"))
    limits = first.join(catalog, "_rank").groupBy(*keys.columns).agg(F.min(tier).alias("_limit"))
    open_pairs = pair(cut_lineage(limits)).where(bound <= F.col("_limit"))
    return best_packed(open_pairs, key_cols, pack(tier, F.col("_rank")))
