"""Cheap bounds on text distances, from how often each letter occurs.

Two texts can't have more characters in common than their letters allow.  The
counts of a text fit in two longs, so a bound for a pair costs a few word
operations, where the distance itself visits every pair of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = " 0123456789abcdefghijklmnopqrstuvwxyz"
# Bits for each letter: as many are set as the text has of it, three at most.
BITS = 3
_PER_LONG = 63 // BITS


def _marks(text: Column, letters: str) -> Column:
    def add(marks: Column, i: Column) -> Column:
        letter = F.substring(F.lit(letters), i + 1, F.lit(1))
        n = F.least(F.length(text) - F.length(F.replace(text, letter, F.lit(""))), F.lit(BITS))
        bits = F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1
        return marks.bitwiseOR(F.call_function("shiftleft", bits, i * BITS))

    places = F.sequence(F.lit(0), F.lit(len(letters) - 1))
    return F.when(text.isNotNull(), F.aggregate(places, F.lit(0).cast("long"), add))


def with_letters(df: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Add the length and letter counts of a text column, for ``most_common``; null for a null text."""
    text = F.col(text_col)
    return df.select("*", F.length(text).alias(f"{prefix}_length"), _marks(text, LETTERS[:_PER_LONG]).alias(f"{prefix}_low"),
                     _marks(text, LETTERS[_PER_LONG:]).alias(f"{prefix}_high"))


def most_common(a: str, b: str) -> Column:
    """At least the length of the longest common subsequence of the texts counted under prefixes ``a`` and ``b``."""
    def matched(one: str, other: str) -> Column:
        missing = [F.bit_count(F.col(f"{one}_{part}").bitwiseAND(F.bitwise_not(f"{other}_{part}"))) for part in ("low", "high")]
        return F.col(f"{one}_length") - missing[0] - missing[1]

    return F.least(matched(a, b), matched(b, a))


def least_distance(a: str, b: str) -> Column:
    """At most the edit distance of the two texts."""
    return F.greatest(F.col(f"{a}_length"), F.col(f"{b}_length")) - most_common(a, b)
