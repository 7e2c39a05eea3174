"""Token tests between two texts, as built-in array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions.text import WHITESPACE, _col


def space_tokens(text: Column | str) -> Column:
    """Split on every single space; empty tokens between double spaces count."""
    return F.split(_col(text), " ")


def word_tokens(text: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens."""
    return F.filter(F.split(_col(text), WHITESPACE + "+"), lambda t: t != "")


def significant_tokens(text: Column | str, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """Word tokens that can identify a product on their own.

    A token counts when it is at least ``min_token_length`` long or is one of
    the kept short tokens, and is not one of the skipped filler tokens.
    """
    kept = F.array(*[F.lit(t) for t in cfg.kept_short_tokens]) if cfg.kept_short_tokens else None
    skipped = list(cfg.skipped_tokens)

    def keep(t: Column) -> Column:
        long_enough = F.length(t) >= cfg.min_token_length
        if kept is not None:
            long_enough = long_enough | F.array_contains(kept, t)
        return long_enough & ~t.isin(skipped) if skipped else long_enough

    return F.filter(word_tokens(text), keep)


def common_token_count(a: Column | str, b: Column | str) -> Column:
    """Number of distinct space-split tokens the two texts share; null if either is null."""
    a, b = _col(a), _col(b)
    shared = F.size(F.array_intersect(space_tokens(a), space_tokens(b))).cast("long")
    return F.when(a.isNotNull() & b.isNotNull(), shared)


def token_hit(name: Column | str, text: Column | str, cfg: MatchConfig = DEFAULT_CONFIG) -> Column:
    """True when a significant token of ``name`` is a word token of ``text``; null if either is null."""
    return F.arrays_overlap(significant_tokens(name, cfg), word_tokens(text))


def token_marks(tokens: Column | str) -> Column:
    """A long with one bit for each token by its hash: lists that share a token share a bit; null for null."""
    def add(marks: Column, token: Column) -> Column:
        return marks.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(token), F.lit(64))))

    return F.aggregate(tokens, F.lit(0).cast("long"), add)
