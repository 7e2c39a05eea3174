"""Compare blocks of names with blocks of catalog texts.

A search over all pairs spends most of its time on moving pairs, not on
comparing them.  Here names and catalog texts are gathered into blocks first:
one row holds many names and many texts, and numpy compares them all at once.
Only what can still win leaves the block.  Blocks are of bounded size and are
spread over all tasks, whatever the number of names or catalog texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions.bitparallel import edit_distances, lcs_table, shared_grams
from tillmatch.operators.candidates import RANK_BITS, RANK_MASK
from tillmatch.session import ship_by_value

ship_by_value(__name__)

# Catalog texts in one block.
CATALOG_BLOCK = 1024


def _gather(df: DataFrame, blocks: int, out_col: str, by: Sequence[str]) -> DataFrame:
    """One row per block, with its rows as an array of structs; a block holds rows with equal ``by`` only."""
    numbered = df.withColumn("_block", F.pmod(F.xxhash64(*df.columns), F.lit(blocks)))
    return (numbered.repartition(blocks, *by, "_block").groupBy(*by, "_block")
            .agg(F.collect_list(F.struct(*df.columns)).alias(out_col)).drop("_block"))


def pair_blocks(names: DataFrame, catalog: DataFrame, n_names: int, n_catalog: int, by: str | None = None,
                cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every name with every catalog row, or only with those of equal ``by``, as blocks ``_names`` and ``_texts``."""
    keys = [by] if by else []
    tasks = max(names.sparkSession.sparkContext.defaultParallelism, math.ceil(n_names * n_catalog / cfg.pairs_per_task))
    left = _gather(names, tasks, "_names", keys)
    right = _gather(catalog, math.ceil(max(n_catalog, 1) / CATALOG_BLOCK), "_texts", keys)
    if n_catalog <= cfg.broadcast_max_rows:
        right = F.broadcast(right)
    joined = left.join(right, by) if by else left.crossJoin(right)
    return joined.select("_names", "_texts")


def _each_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("_names")[i].values, batch.column("_texts")[i].values


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.utf8_length(texts), 0), np.int64)


def _nulls(names: pa.Array, texts: pa.Array) -> np.ndarray:
    """Pairs with a null side."""
    return np.asarray(names.is_null())[:, None] | np.asarray(texts.is_null())[None, :]


def _column(rows: pa.StructArray, name: str) -> pa.Array:
    return pc.struct_field(rows, name)


def near_pairs(pairs: DataFrame, key_col: str, text_col: str, null_distance: int, tries: int = 4) -> DataFrame:
    """Pairs (``key_col``, ``_rank``) of blocks that may be nearest by edit distance.

    Two texts differ by at least the characters of the longer one outside their longest common subsequence.  Names with
    a known pair, its distance in ``_limit`` and its rank in ``_limit_rank``, keep all pairs that this bound lets win
    against it.  Others keep a few promising pairs of each block.
    """
    limited = "_limit" in pairs.schema["_names"].dataType.elementType.names

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in _each_pair(batches):
            key, text = _column(names, key_col), _column(texts, text_col)
            rank = np.asarray(_column(texts, "_rank"), np.int64)
            n_key, n_text = _lengths(key)[:, None], _lengths(text)[None, :]
            common, null = lcs_table(key, text), _nulls(key, text)
            least = np.where(null, null_distance, np.maximum(n_key, n_text) - common)
            if limited:
                limit, best = (np.asarray(_column(names, c), np.int64)[:, None] for c in ("_limit", "_limit_rank"))
                name, at = np.nonzero((least < limit) | ((least == limit) & (rank <= best)))
            else:
                guess, k = least + np.where(null, 0, n_key + n_text - 2 * common), min(tries, len(rank))
                at = np.argpartition(guess, k - 1, axis=1)[:, :k].ravel()
                name = np.repeat(np.arange(len(key)), k)
            yield pa.RecordBatch.from_arrays([key.take(pa.array(name)), pa.array(rank[at])], names=[key_col, "_rank"])

    return pairs.mapInArrow(search, f"`{key_col}` string, _rank long")


def nearest_texts(pairs: DataFrame, key_col: str, text_col: str, null_distance: int, tries: int = 4) -> DataFrame:
    """Per name (``key_col``) and block the smallest ``_p``: edit distance, then catalog rank.

    One edit changes one character and two pairs of neighbours at most, so the characters and pairs that two texts share
    tell how near they can be.  The most promising texts of each name are measured first, then only those that can still
    be nearer.  A null is ``null_distance`` away.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in _each_pair(batches):
            key, text = _column(names, key_col), _column(texts, text_col)
            rank = np.asarray(_column(texts, "_rank"), np.int64)
            n_key, n_text = (_lengths(side).astype(np.float32) for side in (key, text))
            longer, null = np.maximum(n_key[:, None], n_text), _nulls(key, text)
            pairs_shared = shared_grams(key, text, 2)
            least = np.maximum(longer - shared_grams(key, text, 1), np.ceil((longer - 1 - pairs_shared) / 2))
            least[null] = null_distance

            def measure(name: np.ndarray, at: np.ndarray) -> np.ndarray:
                far = np.where(null[name, at], null_distance, edit_distances(key, text, name, at))
                return (far << RANK_BITS) + rank[at]

            k = min(tries, len(rank))
            guess = 2 * least + n_key[:, None] + n_text - 2 * pairs_shared
            first = np.argpartition(guess, k - 1, axis=1)[:, :k]
            best = measure(np.repeat(np.arange(len(key)), k), first.ravel()).reshape(-1, k).min(1)
            limit = (best >> RANK_BITS)[:, None]
            name, at = np.nonzero((least < limit) | ((least == limit) & (rank < (best & RANK_MASK)[:, None])))
            np.minimum.at(best, name, measure(name, at))
            yield pa.RecordBatch.from_arrays([key, pa.array(best)], names=[key_col, "_p"])

    return pairs.mapInArrow(search, f"`{key_col}` string, _p long")


def _token_hits(tokens: pa.ListArray, words: pa.ListArray) -> np.ndarray:
    """Whether a name's token is among a text's words, one row for each name."""
    coded = pc.dictionary_encode(pc.list_flatten(words))
    holds = np.zeros((len(coded.dictionary) + 1, len(words)), bool)  # the last row is for tokens no text has
    holds[np.asarray(coded.indices), np.asarray(pc.list_parent_indices(words))] = True
    found = np.asarray(pc.fill_null(pc.index_in(pc.list_flatten(tokens), coded.dictionary), len(coded.dictionary)))
    count = np.asarray(pc.fill_null(pc.list_value_length(tokens), 0), np.int64)
    hits, some = np.zeros((len(tokens), len(words)), bool), np.flatnonzero(count)
    if len(some):
        hits[some] = np.logical_or.reduceat(holds[found], (np.cumsum(count) - count)[some], axis=0)
    return hits


def best_fuzzy(pairs: DataFrame, key_cols: Sequence[str], same_brand: bool, min_ratio: float | None = None) -> DataFrame:
    """Per name and block the smallest ``_p``: tier of brand, token hit and fuzzy ratio, then catalog rank.

    The tier counts brand (0 same, 1 other), then hit (0 true, 1 false, 2 null), then 100 - ratio (101 null).  Pairs
    below ``min_ratio``, if given, don't count.  The first key column is the name's text; ``_tokens`` holds its tokens.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, texts in _each_pair(batches):
            key, text = _column(names, key_cols[0]), _column(texts, "match_text")
            null = _nulls(key, text)
            total = (_lengths(key)[:, None] + _lengths(text)[None, :]).astype(np.float64)
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = np.rint(100.0 * (1.0 - (total - 2.0 * lcs_table(key, text)) / total))
            ratio = np.where(total == 0, 100.0, ratio)
            hit = np.where(_token_hits(_column(names, "_tokens"), _column(texts, "_words")), 0, 1)
            tier = ((0 if same_brand else 3) + np.where(null, 2, hit)) * 102 + np.where(null, 101, 100 - ratio).astype(np.int64)
            packed = (tier << RANK_BITS) + np.asarray(_column(texts, "_rank"), np.int64)
            if min_ratio is not None:
                packed = np.where(~null & (ratio >= min_ratio), packed, np.iinfo(np.int64).max)
            best = packed.min(1)
            kept = pa.array(np.flatnonzero(best < np.iinfo(np.int64).max))
            yield pa.RecordBatch.from_arrays([*(_column(names, c).take(kept) for c in key_cols), pa.array(best).take(kept)],
                                             names=[*key_cols, "_p"])

    return pairs.mapInArrow(search, ", ".join([*(f"`{c}` string" for c in key_cols), "_p long"]))
