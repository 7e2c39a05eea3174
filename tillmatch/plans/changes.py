"""Follow dated changes of the catalog and the matching rules without matching every name again.

A change log is replayed into the tables that were in force at some time.  A
run over changed tables then starts from the winners of an earlier run.  A
winner stays valid as long as its own catalog row is the same; it can only lose
to a row that is new or different.  So every name is compared with those few
rows, and only names that lost their winner, or got another brand tag, meet the
whole catalog again.  Winners are compared by the same score tier and rank as in
a full search, which makes the result equal to a full run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.operators.fanout import join_null_safe
from tillmatch.plans.matching import ALNUM, FUZZY_KEY, MatchRun
from tillmatch.plans.prepare import tag_brand
from tillmatch.plans.resolve import Resolver
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables, stored


def last_changes(changes: DataFrame, key: str, until: datetime | None) -> DataFrame:
    """The last change of each ``key`` dated before ``until``; without it, of all changes."""
    if until is not None:
        changes = changes.where(F.col("changed_at") < F.lit(until))
    values = F.struct(*[c for c in changes.columns if c != key])
    return changes.groupBy(key).agg(F.max_by(values, F.struct("changed_at", "change_id")).alias("_c")).select(key, "_c.*")


def changed_catalog(catalog: DataFrame, changes: DataFrame, until: datetime | None = None) -> DataFrame:
    """``catalog`` with each SKU's last change: the row is replaced, added or, without a text, removed."""
    last = last_changes(changes, "sku_id", until).select(*catalog.columns)
    return catalog.join(last, "sku_id", "left_anti").unionByName(last.where(F.col("product_sku").isNotNull()))


def changed_terms(deny_terms: DataFrame, changes: DataFrame, until: datetime | None = None) -> DataFrame:
    """``term_id, term`` of the denylist after the changes of ``deny_terms`` rows."""
    own = changes.where(F.col("table_name") == "deny_terms")
    last = last_changes(own, "row_key", until).select(F.col("row_key").cast("long").alias("term_id"), F.col("new_text").alias("term"))
    kept = deny_terms.select(F.col("term_id").cast("long").alias("term_id"), "term").join(last, "term_id", "left_anti")
    return kept.unionByName(last.where(F.col("term").isNotNull()))


def changed_aliases(brand_aliases: DataFrame, changes: DataFrame, until: datetime | None = None) -> DataFrame:
    """``brand, pattern, tokens`` after the changes of ``brand_aliases`` rows; an added brand has no tokens."""
    own = changes.where(F.col("table_name") == "brand_aliases")
    last = last_changes(own, "row_key", until).select(F.col("row_key").alias("brand"), "new_text", F.lit(True).alias("_changed"))
    both = brand_aliases.select("brand", "pattern", "tokens").join(last, "brand", "full")
    pattern = F.when(F.col("_changed"), F.col("new_text")).otherwise(F.col("pattern"))
    return both.select("brand", pattern.alias("pattern"), "tokens").where(F.col("pattern").isNotNull())


class ChangedRun(MatchRun):
    """The run of ``before`` over changed tables, built from the winners that ``before`` found.

    ``searched`` holds, for each search, the keys that met the whole catalog again.
    """

    def __init__(self, before: MatchRun, catalog: DataFrame, brand_aliases: DataFrame, deny_terms: DataFrame):
        super().__init__(before.rows, catalog, brand_aliases, deny_terms, before.cfg, id_col="product_id")
        self.before = before
        self.searched: dict[str, DataFrame] = {}

    @cached_property
    def names(self) -> DataFrame:
        known = self.before.names.drop("possible_brand")
        return cut_lineage(tag_brand(known, "clean_name", self.brand_aliases, self.raw_catalog, self.cfg))

    def _follow(self, label: str, key_cols: Sequence[str], winners: DataFrame, old_rows: DataFrame, new_rows: DataFrame,
                compared: Sequence[str], search: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Winners over ``new_rows``, given those over ``old_rows``; rows are the same if all ``compared`` columns are."""
        keys = self._keys(list(key_cols))
        old = old_rows.select("sku_id", *compared, F.col("_rank").alias("_old"))
        same = cut_lineage(join_null_safe(new_rows.select("sku_id", *compared, "_rank"), old, ["sku_id", *compared])
                           .select("_rank", "_old"))
        other = new_rows.join(self._dim(same), "_rank", "left_anti")
        valid = winners.withColumnRenamed("_rank", "_old").join(self._dim(same), "_old").drop("_old")
        held = cut_lineage(join_null_safe(keys, valid, key_cols).select(*key_cols, "_tier", "_rank"))
        lost = cut_lineage(join_null_safe(keys, held.select(*key_cols), key_cols, "left_anti"))
        self.searched[label] = lost
        found = held.unionByName(search(lost, new_rows))
        if not other.isEmpty():
            found = found.unionByName(search(held, other))
        best = found.groupBy(*key_cols).agg(F.min(F.struct("_tier", "_rank")).alias("_b"))
        return cut_lineage(best.select(*key_cols, "_b.*"))

    @cached_property
    def edit_winners(self) -> DataFrame:
        return self._follow("edit", [ALNUM], self.before.edit_winners, self.before.ranked_catalog, self.ranked_catalog,
                            ["clean_sku_alphanum"], self.search_by_edit)

    @cached_property
    def fuzzy_winners(self) -> DataFrame:
        return self._follow("fuzzy", FUZZY_KEY, self.before.fuzzy_winners, self.before.ranked_catalog, self.ranked_catalog,
                            ["clean_sku_alphanum", "brand", "match_text"], self.search_by_fuzzy)

    @cached_property
    def similarity_winners(self) -> DataFrame:
        return self._follow("similarity", ["_key5"], self.before.similarity_winners, self.before.similarity_catalog,
                            self.similarity_catalog, ["_sku_key"], self.search_by_similarity)


def compare_decisions(before: Resolver, after: Resolver) -> DataFrame:
    """Decisions of ``after`` for each distinct raw name, with those of ``before`` and whether they differ."""
    previous = before.decisions_by_name.select(
        "product_name", F.col("result_sku").alias("previous_sku"), F.col("method_label").alias("previous_method"))
    same = F.col("result_sku").eqNullSafe(F.col("previous_sku")) & F.col("method_label").eqNullSafe(F.col("previous_method"))
    return after.decisions_by_name.join(previous, "product_name").withColumn("is_changed", ~same)


def resolve_after_changes(before: Resolver, catalog: DataFrame, brand_aliases: DataFrame,
                          deny_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Update the results of ``before`` to changed tables: one row per line, and the rows whose decision changed.

    Both are written to the shared work folder; results are written once and the report is read from them.
    """
    after = Resolver(ChangedRun(before.run, catalog, brand_aliases, deny_terms))
    lines = after.run.fan_out(compare_decisions(before, after)).select(
        "product_id", "result_sku", "result_brand", "result_type", "result_formula", "method_label", "previous_sku",
        "previous_method", "is_changed")
    results = stored(lines, "results")
    return results, stored(results.where("is_changed"), "changed-decisions")


def name_sku_drift(before: Resolver, after: Resolver, lines: DataFrame) -> DataFrame:
    """Shares of SKU and method per cleaned name that differ between two periods.

    ``lines`` holds product_name and ``is_later``; earlier lines have the decisions of ``before``, later ones those of
    ``after``.  Only names with lines in both periods count.  Shares are compared as fractions, so 1/3 equals 2/6.
    """
    counts = lines.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count_if(~F.col("is_later")).alias("early"), F.count_if("is_later").alias("late"))
    columns = ["product_clean_name", "result_sku", "method_label"]
    parts = [resolver.decisions_by_name.join(counts, "product_name").groupBy(*columns).agg(
        F.sum(first).alias("lines_before"), F.sum(second).alias("lines_after"))
        for resolver, first, second in ((before, F.col("early"), F.lit(0)), (after, F.lit(0), F.col("late")))]
    both = cut_lineage(parts[0].unionByName(parts[1]).groupBy(*columns).agg(
        F.sum("lines_before").cast("long").alias("lines_before"), F.sum("lines_after").cast("long").alias("lines_after")))
    totals = both.groupBy("product_clean_name").agg(
        F.sum("lines_before").alias("all_before"), F.sum("lines_after").alias("all_after")).where("all_before > 0 AND all_after > 0")
    cross = [F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
             for a, b in (("lines_before", "all_after"), ("lines_after", "all_before"))]
    return join_null_safe(both, totals, ["product_clean_name"]).where(cross[0] != cross[1]).select(
        *columns, "lines_before", "lines_after", (F.col("lines_before") / F.col("all_before")).alias("share_before"),
        (F.col("lines_after") / F.col("all_after")).alias("share_after"))


# Jobs over a folder of input tables -------------------------------------------------------------

def changed_tables(t: Tables, until: datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalog, brand patterns and denylist after all changes dated before ``until``."""
    rules = t.rule_changes()
    return (changed_catalog(t.catalog(), t.catalog_changes(), until), changed_aliases(t.brand_aliases(), rules, until),
            changed_terms(t.deny_terms(), rules, until))


def resolve_after_changes_job(spark: SparkSession, base_dir: str, until: datetime | None = None) -> DataFrame:
    return resolve_after_changes(Resolver.from_tables(spark, base_dir), *changed_tables(Tables(spark, base_dir), until))[0]


def name_sku_drift_job(spark: SparkSession, base_dir: str, split: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Drift between lines loaded before and from ``split`` on, by the rules in force until then."""
    t = Tables(spark, base_dir)
    before = Resolver.from_tables(spark, base_dir)
    after = Resolver(ChangedRun(before.run, *changed_tables(t, datetime.fromisoformat(split))))
    later = F.col("loaded_at") >= F.lit(datetime.fromisoformat(split))
    return name_sku_drift(before, after, t.pos_names(["product_name", "loaded_at"]).withColumn("is_later", later))
