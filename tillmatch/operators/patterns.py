"""Match texts against a table of regular expressions.

Pattern tables (brand aliases, denylist terms) are small configuration tables.
When a table is within ``literal_pattern_max_rows`` it is read once and turned
into literal expressions, so every row is tested inside generated code with
patterns compiled once per task and no join or shuffle.  A larger table is
matched with a join on the distinct texts instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig


def _bounded_rows(patterns: DataFrame, limit: int) -> list | None:
    rows = patterns.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def last_matching_label(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    label_col: str,
    pattern_col: str,
    out_col: str,
    cfg: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``out_col``: the largest label whose pattern occurs in ``text_col``.

    Patterns are searched, not anchored, and are case-sensitive.  Null texts,
    null labels and null patterns never match; no match gives null.
    """
    pats = patterns.select(label_col, pattern_col).where(
        F.col(label_col).isNotNull() & F.col(pattern_col).isNotNull()
    ).distinct()
    rows = _bounded_rows(pats, cfg.literal_pattern_max_rows)
    if rows is not None:
        return texts.withColumn(out_col, largest_label_expr(F.col(text_col), rows))
    keys = texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    hits = (
        keys.join(pats, F.expr(f"regexp_like(_text, `{pattern_col}`)"), "inner")
        .groupBy("_text")
        .agg(F.max(label_col).alias(out_col))
    )
    return texts.join(hits, texts[text_col] == hits["_text"], "left").drop("_text")


def largest_label_expr(text: Column, rows: list) -> Column:
    """``greatest`` over one ``when(text rlike pattern, label)`` per pattern row."""
    branches = [F.when(text.rlike(r[1]), F.lit(r[0])) for r in rows]
    if not branches:
        return F.lit(None).cast("string")
    if len(branches) == 1:
        return branches[0]
    return F.greatest(*branches)


def any_match_expr(text: Column, terms: list[str], case_insensitive: bool = True) -> Column:
    """True when any of ``terms`` occurs in ``text``.

    Each term is a regular expression of its own, so that back-references count its own groups.
    """
    if not terms:
        return F.lit(False)
    flags = "(?iu)" if case_insensitive else ""
    return reduce(Column.__or__, [text.rlike(flags + t) for t in terms])


def flag_any_term(
    texts: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    out_col: str,
    cfg: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``out_col``: whether any term of ``terms`` occurs in ``text_col`` (case-insensitive).

    Null text gives null.
    """
    pats = terms.select(term_col).where(F.col(term_col).isNotNull()).distinct()
    rows = _bounded_rows(pats, cfg.literal_pattern_max_rows)
    if rows is not None:
        return texts.withColumn(out_col, any_match_expr(F.col(text_col), [r[0] for r in rows]))
    keys = texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    hits = (
        keys.join(pats, F.expr(f"regexp_like(_text, concat('(?iu)', `{term_col}`))"), "left_semi")
        .withColumn("_hit", F.lit(True))
    )
    out = texts.join(hits, texts[text_col] == hits["_text"], "left")
    return out.withColumn(
        out_col, F.when(F.col(text_col).isNotNull(), F.coalesce(F.col("_hit"), F.lit(False)))
    ).drop("_text", "_hit")


def matching_labels(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    label_col: str,
    pattern_col: str,
    out_col: str,
    cfg: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``out_col``: the labels of all pattern rows that occur in ``text_col``, in any order; no match gives none.

    Null texts and null patterns never match.  Rows with equal patterns count each.
    """
    pats = patterns.select(label_col, pattern_col).where(F.col(pattern_col).isNotNull())
    none = F.array().cast("array<string>")
    rows = _bounded_rows(pats, cfg.literal_pattern_max_rows)
    if rows is not None:
        found = [F.when(F.col(text_col).rlike(r[1]), F.lit(r[0])) for r in rows]
        return texts.withColumn(out_col, F.array_compact(F.array(*found)) if found else none)
    keys = texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    hits = (
        keys.join(pats, F.expr(f"regexp_like(_text, `{pattern_col}`)"), "inner")
        .groupBy("_text")
        .agg(F.collect_list(label_col).alias("_labels"))
    )
    joined = texts.join(hits, texts[text_col] == hits["_text"], "left")
    return joined.withColumn(out_col, F.coalesce("_labels", none)).drop("_text", "_labels")
