"""End to end: settle every sales line on one catalog SKU or ``Others``.

The decision is made once per distinct raw name and then fanned out to the
lines.  Rules, first true wins and a null condition falls through:

1. denylisted name (no usable cleaned text, a denylist term, or too short) -> Others
2. fuzzy winner below ``min_fuzzy_ratio``                                   -> Others
3. edit-distance winner within ``max_edit_distance``                       -> that SKU, ``levenshtein``
4. compact-key similarity at or above ``min_similarity``                    -> that SKU, ``levenshtein``
5. otherwise                                                               -> fuzzy winner, ``fuzzy``

The resolved SKU text is enriched with brand, type and formula of the first
catalog row (smallest ``sku_id``) that carries that text.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.operators.fanout import join_null_safe
from tillmatch.operators.patterns import flag_any_term
from tillmatch.plans.matching import ALNUM, FUZZY_KEY, MatchRun
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import stored

OTHERS = "Others"

RESULT_COLUMNS = [
    "product_id", "product_name", "product_clean_name", "result_sku", "result_brand", "result_type",
    "result_formula", "method_label", "fuzzy_ratio", "is_match_naive_regex", "lev_dist_int", "lev_dist_ratio",
]


def denylist_flag(df: DataFrame, deny_terms: DataFrame | None, cfg: MatchConfig = DEFAULT_CONFIG,
                  text_col: str = ALNUM, out_col: str = "is_match_naive_regex") -> DataFrame:
    """Flag names that are not products: no cleaned text, a denylist term, or too short."""
    text = F.col(text_col)
    if deny_terms is None:
        df = df.withColumn("_term_hit", F.lit(False))
    else:
        df = flag_any_term(df, text_col, deny_terms, "term", "_term_hit", cfg)
    kept_short = text.isin(list(cfg.kept_short_tokens)) if cfg.kept_short_tokens else F.lit(False)
    short = (F.length(text) <= cfg.max_flagged_length) & ~kept_short
    flag = text.isNull() | F.coalesce(F.col("_term_hit"), F.lit(False)) | short
    return df.withColumn(out_col, flag).drop("_term_hit")


def cascade(cfg: MatchConfig = DEFAULT_CONFIG, min_ratio: Column | float | None = None) -> tuple[Column, Column]:
    """``(result_sku, method_label)`` expressions of the decision rules.

    ``min_ratio`` replaces the rule-2 cutoff, e.g. with a column for a sweep.
    """
    cut = F.lit(cfg.min_fuzzy_ratio) if min_ratio is None else (
        min_ratio if isinstance(min_ratio, Column) else F.lit(float(min_ratio)))
    flagged = F.col("is_match_naive_regex")
    weak = F.col("fuzzy_ratio") < cut
    near = F.col("lev_dist_lev") <= cfg.max_edit_distance
    similar = F.col("lev_dist_ratio").isNotNull()
    sku = (
        F.when(flagged, F.lit(OTHERS))
        .when(weak, F.lit(OTHERS))
        .when(near, F.col("result_sku_lev"))
        .when(similar, F.col("Best_A_strings_raw"))
        .otherwise(F.col("result_sku_fuzzy"))
    )
    label = (
        F.when(flagged, F.lit(OTHERS))
        .when(weak, F.lit(OTHERS))
        .when(near, F.lit("levenshtein"))
        .when(similar, F.lit("levenshtein"))
        .otherwise(F.lit("fuzzy"))
    )
    return sku, label


def first_row_per_text(prepared_catalog: DataFrame) -> DataFrame:
    """First catalog row (smallest ``sku_id``) of each SKU text: the row enrichment uses."""
    first = F.min_by(F.struct("brand", "type", "formula"), "sku_id").alias("_first")
    return (
        prepared_catalog.where(F.col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(first)
        .select(
            F.col("product_sku").alias("result_sku"),
            F.col("_first.brand").alias("result_brand"),
            F.col("_first.type").alias("result_type"),
            F.col("_first.formula").alias("result_formula"),
        )
    )


class Resolver:
    """Decisions for one matching run."""

    def __init__(self, run: MatchRun):
        self.run = run
        self.cfg = run.cfg

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, cfg: MatchConfig = DEFAULT_CONFIG) -> "Resolver":
        return cls(MatchRun.from_tables(spark, base_dir, cfg))

    @cached_property
    def inputs_by_name(self) -> DataFrame:
        """Per distinct raw name: everything the cascade reads."""
        run = self.run
        sim = run.similarity_best.select(
            "_key5", "Best_A_strings_raw",
            F.when(F.col("string_similarity") >= self.cfg.min_similarity, F.col("string_similarity"))
            .alias("lev_dist_ratio"),
        )
        base = (
            run.names.select("product_name", "_n", ALNUM, "possible_brand", "_key5")
            .join(run.edit_best.select(ALNUM, "result_sku_lev", "lev_dist_lev"), ALNUM, "left")
        )
        base = join_null_safe(base, run.fuzzy_best.select(*FUZZY_KEY, "result_sku_fuzzy", "fuzzy_ratio"),
                              FUZZY_KEY, "left").join(sim, "_key5", "left")
        return denylist_flag(base, run.deny_terms, self.cfg)

    @cached_property
    def decisions_by_name(self) -> DataFrame:
        """Per distinct raw name: the decision and its enrichment."""
        sku, label = cascade(self.cfg)
        decided = self.inputs_by_name.select(
            "product_name", "_n", F.col(ALNUM).alias("product_clean_name"), sku.alias("result_sku"),
            label.alias("method_label"), "fuzzy_ratio", "is_match_naive_regex",
            F.col("lev_dist_lev").alias("lev_dist_int"), "lev_dist_ratio",
        )
        enrich = F.broadcast(first_row_per_text(self.run.catalog)) if (
            self.run.catalog_rows <= self.cfg.broadcast_max_rows) else first_row_per_text(self.run.catalog)
        joined = decided.join(
            enrich, (decided.result_sku == enrich.result_sku) & (decided.method_label != OTHERS), "left"
        ).drop(enrich.result_sku)
        return cut_lineage(joined)

    def resolve(self) -> DataFrame:
        """One row per sales line with a non-null name."""
        return self.run.fan_out(self.decisions_by_name).select(*RESULT_COLUMNS)


def resolve_products(pos_names: DataFrame, catalog: DataFrame, brand_aliases: DataFrame,
                     deny_terms: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    return Resolver(MatchRun(pos_names, catalog, brand_aliases, deny_terms, cfg)).resolve()


def resolve_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(Resolver.from_tables(spark, base_dir).resolve(), "results")
