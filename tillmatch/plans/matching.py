"""The three best-match searches and the evidence table that puts them side by side.

Every score depends on the product name alone, and names repeat heavily, so a
run works on one row per distinct raw name (``MatchRun.names``) carrying how
many sales lines hold it.  Each search scores its own, coarser key against the
catalog once:

* nearest by edit distance: key ``clean_name_alphanum``, whole catalog;
* best by fuzzy ratio: key ``(clean_name_alphanum, possible_brand)``; a tagged name
  only needs its brand's SKUs (brand outranks everything), others the whole catalog;
* best by similarity: key = compact key of the raw name, whole catalog.

Names meet the catalog in blocks of many names and many texts, compared at once
(see ``operators.blocks``).

Per-key winners are checkpointed, joined to the distinct names and finally
fanned out to the sales lines with one join (``MatchRun.fan_out``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions import text as T
from tillmatch.functions import text_sql as S
from tillmatch.functions.tokens import common_token_count, significant_tokens, token_hit, word_tokens
from tillmatch.operators.blocks import best_fuzzy, nearest_texts, pair_blocks
from tillmatch.operators.candidates import best_packed, bounded_count, with_rank
from tillmatch.operators.fanout import attach, join_null_safe
from tillmatch.plans.prepare import prepare_catalog, tag_brand, text_features
from tillmatch.session import cut_lineage, new_work_path
from tillmatch.sources.stage_files import nullable, read_score_csv, write_score_csv
from tillmatch.sources.tables import Tables, stored

NAME_FEATURES = [
    "is_name_only_alphanum", "is_name_only_alphabet", "clean_name", "clean_name_alphanum",
    "clean_name_non_formula", "clean_name_formula", "possible_brand",
]

EDIT_COLUMNS = [
    "product_id", "product_name", "result_sku_lev", "result_sku_id_lev", "possible_brand",
    "is_name_only_alphanum", "is_name_only_alphabet", "clean_name_non_formula", "clean_name_formula",
    "clean_name_alphanum", "clean_name", "result_clean_sku_lev", "lev_dist_lev", "cnt_common_tokens_lev",
]

FUZZY_COLUMNS = [
    "product_id", "result_sku_id_fuzzy", "result_sku_fuzzy", "result_clean_sku_fuzzy", "fuzzy_ratio",
    "is_token_hit",
]

EVIDENCE_COLUMNS = [
    "product_id", "product_name", "result_sku_lev", "result_sku_fuzzy", "result_sku_id_lev",
    "result_sku_id_fuzzy", "possible_brand", "is_name_only_alphanum", "is_name_only_alphabet",
    "clean_name_non_formula", "clean_name_formula", "clean_name_alphanum", "clean_name",
    "result_clean_sku_lev", "result_clean_sku_fuzzy", "fuzzy_ratio", "lev_dist_lev", "lev_dist_fuzzy",
    "is_name_token_present_in_sku_lev", "is_name_token_present_in_sku_fuzzy", "cnt_common_tokens_lev",
    "cnt_common_tokens_fuzzy",
]

SIMILARITY_COLUMNS = [
    "B_product_id", "B_string_raw", "B_string", "string_similarity", "Best_A_strings_raw", "Best_A_strings",
    "Best_A_Brand", "Best_A_Type", "Best_A_Formula",
]

ALNUM = "clean_name_alphanum"
# score tier that stands for a null distance; larger than any real one
_NULL_TIER = 1 << 30
FUZZY_KEY = [ALNUM, "possible_brand"]


class MatchRun:
    """One matching run over sales lines, a catalog and brand patterns.

    Attributes are lazy and computed once; the expensive ones are cut from
    their lineage in the shared checkpoint folder.
    """

    def __init__(self, pos_names: DataFrame, catalog: DataFrame, brand_aliases: DataFrame,
                 deny_terms: DataFrame | None = None, cfg: MatchConfig = DEFAULT_CONFIG,
                 id_col: str = "line_id"):
        self.spark: SparkSession = pos_names.sparkSession
        self.raw_catalog = catalog
        self.brand_aliases = brand_aliases
        self.deny_terms = deny_terms
        self.cfg = cfg
        self.rows = pos_names.where(F.col("product_name").isNotNull()).select(
            F.col(id_col).cast("long").alias("product_id"), "product_name"
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, cfg: MatchConfig = DEFAULT_CONFIG) -> "MatchRun":
        t = Tables(spark, base_dir)
        return cls(t.pos_names(["line_id", "product_name"]), t.catalog(), t.brand_aliases(), t.deny_terms(), cfg)

    _CATALOG_PROPERTIES = ("catalog", "catalog_rows", "ranked_catalog", "similarity_catalog")

    def share_catalog(self, other: "MatchRun") -> None:
        """Reuse the catalog tables ``other`` has already prepared (same catalog and settings)."""
        for name in self._CATALOG_PROPERTIES:
            if name in other.__dict__:
                self.__dict__[name] = other.__dict__[name]

    # distinct names and the prepared catalog ----------------------------------------------------

    @cached_property
    def names(self) -> DataFrame:
        """One row per distinct raw name: its features and ``_n``, the lines holding it."""
        counted = self.rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
        feats = text_features(counted, "product_name", "name")
        tagged = tag_brand(feats, "clean_name", self.brand_aliases, self.raw_catalog, self.cfg)
        return cut_lineage(tagged.withColumn("_key5", T.compact_key("product_name")))

    @cached_property
    def catalog(self) -> DataFrame:
        """Prepared catalog plus the fuzzy match text; a small dimension table."""
        prepared = prepare_catalog(self.raw_catalog)
        return cut_lineage(prepared.withColumn(
            "match_text", T.catalog_match_text("clean_sku_alphanum", "brand", "type")
        ))

    @cached_property
    def catalog_rows(self) -> int:
        return bounded_count(self.catalog, self.cfg.broadcast_max_rows * 64)

    def _dim(self, df: DataFrame) -> DataFrame:
        """Broadcast a catalog-sized table only when the catalog is within the limit."""
        return F.broadcast(df) if self.catalog_rows <= self.cfg.broadcast_max_rows else df

    def _keys(self, cols: list[str]) -> DataFrame:
        keyed = self.names.where(F.col(cols[0]).isNotNull())
        return cut_lineage(keyed.groupBy(*cols).agg(F.sum("_n").alias("_n")))

    # nearest by edit distance -------------------------------------------------------------------

    @cached_property
    def ranked_catalog(self) -> DataFrame:
        """Catalog rows numbered by the tie-break of both text searches: SKU text, then id."""
        return cut_lineage(with_rank(self.catalog, F.col("clean_sku_alphanum"), F.col("sku_id")))

    def _nearest(self, keys: DataFrame, key_col: str, cat: DataFrame, cat_col: str) -> DataFrame:
        """Per key: ``_tier`` (edit distance) and ``_rank`` of its nearest catalog text.

        Catalog rows are numbered by their tie-break in ``_rank``.  Only distinct
        catalog texts are compared, each with its smallest rank: equal texts are
        equally far from every key, so the winner is unchanged.  A null distance
        (no usable text) sorts after every real one.
        """
        texts = cut_lineage(cat.groupBy(cat_col).agg(F.min("_rank").alias("_rank")))
        names = cut_lineage(keys.select(key_col))
        blocks = pair_blocks(names, texts, names.count(), self.catalog_rows, cfg=self.cfg)
        return best_packed(nearest_texts(blocks, key_col, cat_col, _NULL_TIER), [key_col], F.col("_p"))

    def search_by_edit(self, keys: DataFrame, cat: DataFrame) -> DataFrame:
        """Winner of each cleaned name in ``keys`` among the rows ``cat`` of the ranked catalog."""
        return self._nearest(keys, ALNUM, cat, "clean_sku_alphanum")

    @cached_property
    def edit_winners(self) -> DataFrame:
        return cut_lineage(self.search_by_edit(self._keys([ALNUM]), self.ranked_catalog))

    @cached_property
    def edit_best(self) -> DataFrame:
        """Per cleaned alphanumeric name: the catalog row nearest by edit distance."""
        payload = self.ranked_catalog.select("_rank", "sku_id", "product_sku", "clean_sku", "clean_sku_alphanum")
        return self.edit_winners.join(self._dim(payload), "_rank").select(
            ALNUM,
            F.col("product_sku").alias("result_sku_lev"),
            F.col("sku_id").alias("result_sku_id_lev"),
            F.col("clean_sku_alphanum").alias("result_clean_sku_lev"),
            F.col("clean_sku").alias("_clean_sku_lev"),
            F.when(F.col("_tier") < _NULL_TIER, F.col("_tier")).alias("lev_dist_lev"),
            common_token_count(F.col(ALNUM), F.col("clean_sku_alphanum")).alias("cnt_common_tokens_lev"),
            token_hit(F.col(ALNUM), F.col("clean_sku"), self.cfg).alias("is_name_token_present_in_sku_lev"),
        )

    # best by fuzzy ratio ------------------------------------------------------------------------

    def search_by_fuzzy(self, keys: DataFrame, ranked: DataFrame, foreign: bool = False) -> DataFrame:
        """Winner of each (cleaned name, brand tag) in ``keys`` by brand, token hit and ratio.

        A tagged name meets its brand's SKUs, which always rank first; an untagged one meets all.  ``foreign`` says that
        tags may name brands without any SKU: such a name takes any SKU that reaches the cross-brand cutoff.
        """
        cfg, n_cat = self.cfg, self.catalog_rows
        # rows with equal brand and match text score alike against every key: keep the smallest rank
        texts = ranked.groupBy(F.col("brand").alias("possible_brand"), "match_text").agg(F.min("_rank").alias("_rank"))
        cat = cut_lineage(texts.withColumn("_words", word_tokens("match_text")))
        names = cut_lineage(keys.select(*FUZZY_KEY, significant_tokens(ALNUM, cfg).alias("_tokens")))
        n_keys = names.count()
        tagged = names.where(F.col("possible_brand").isNotNull())
        untagged = names.where(F.col("possible_brand").isNull())
        own_brand = pair_blocks(tagged, cat.where("possible_brand IS NOT NULL"), n_keys, n_cat, "possible_brand", cfg)
        scored = best_fuzzy(own_brand, FUZZY_KEY, True).unionByName(
            best_fuzzy(pair_blocks(untagged, cat, n_keys, n_cat, cfg=cfg), FUZZY_KEY, False))
        if foreign:
            orphans = tagged.join(self._dim(cat.select("possible_brand").distinct()), "possible_brand", "left_anti")
            any_brand = pair_blocks(orphans, cat, n_keys, n_cat, cfg=cfg)
            scored = scored.unionByName(best_fuzzy(any_brand, FUZZY_KEY, False, cfg.cross_brand_ratio))
        return best_packed(scored, FUZZY_KEY, F.col("_p"))

    def describe_fuzzy(self, winners: DataFrame) -> DataFrame:
        """Winners of the fuzzy search with the texts and scores of their catalog rows."""
        payload = self.ranked_catalog.select("_rank", "sku_id", "product_sku", "brand", "clean_sku", "clean_sku_alphanum")
        ratio_code = F.col("_tier") % 102
        hit_code = F.floor(F.col("_tier") / 102) % 3
        return winners.join(self._dim(payload), "_rank").select(
            *FUZZY_KEY,
            F.col("sku_id").alias("result_sku_id_fuzzy"),
            F.col("product_sku").alias("result_sku_fuzzy"),
            F.col("brand").alias("_brand_fuzzy"),
            F.col("clean_sku_alphanum").alias("result_clean_sku_fuzzy"),
            F.when(ratio_code <= 100, (F.lit(100) - ratio_code).cast("double")).alias("fuzzy_ratio"),
            F.when(hit_code < 2, hit_code == 0).alias("is_token_hit"),
            F.levenshtein(F.col(ALNUM), F.col("clean_sku_alphanum")).cast("long").alias("lev_dist_fuzzy"),
            token_hit(F.col(ALNUM), F.col("clean_sku"), self.cfg).alias("is_name_token_present_in_sku_fuzzy"),
            common_token_count(F.col(ALNUM), F.col("clean_sku")).alias("cnt_common_tokens_fuzzy"),
        )

    @cached_property
    def fuzzy_winners(self) -> DataFrame:
        return cut_lineage(self.search_by_fuzzy(self._keys(FUZZY_KEY), self.ranked_catalog))

    @cached_property
    def fuzzy_best(self) -> DataFrame:
        """Per (cleaned alphanumeric name, brand tag): the preferred SKU by brand, token hit and ratio."""
        return self.describe_fuzzy(self.fuzzy_winners)

    # best by compact-key similarity -------------------------------------------------------------

    @cached_property
    def similarity_catalog(self) -> DataFrame:
        """Catalog rows with text, their compact keys, numbered by id (the tie-break)."""
        cat = self.raw_catalog.where(F.col("product_sku").isNotNull()).select(
            F.col("sku_id").cast("long").alias("sku_id"), "product_sku", "brand", "sku_type", "formula",
            T.compact_key("product_sku").alias("_sku_key"),
            F.length("product_sku").alias("_raw_len"),
        )
        return cut_lineage(with_rank(cat, F.col("sku_id")))

    def search_by_similarity(self, keys: DataFrame, cat: DataFrame) -> DataFrame:
        """Winner of each compact key in ``keys`` among the rows ``cat`` of the similarity catalog."""
        return self._nearest(keys, "_key5", cat, "_sku_key")

    @cached_property
    def similarity_winners(self) -> DataFrame:
        return cut_lineage(self.search_by_similarity(self._keys(["_key5"]), self.similarity_catalog))

    @cached_property
    def similarity_best(self) -> DataFrame:
        """Per compact name key: the catalog row nearest by edit distance between compact keys."""
        longest = F.greatest(F.length("_key5"), F.col("_raw_len"))
        return self.similarity_winners.join(self._dim(self.similarity_catalog), "_rank").select(
            "_key5",
            (F.lit(1.0) - F.try_divide(F.col("_tier").cast("double"), longest.cast("double"))).alias("string_similarity"),
            F.col("product_sku").alias("Best_A_strings_raw"),
            F.col("_sku_key").alias("Best_A_strings"),
            F.col("brand").alias("Best_A_Brand"),
            F.col("sku_type").alias("Best_A_Type"),
            F.col("formula").alias("Best_A_Formula"),
        )

    # per-name tables and fan-out ----------------------------------------------------------------

    @cached_property
    def evidence_by_name(self) -> DataFrame:
        """Per distinct raw name with a cleaned alphanumeric text: both winners and diagnostics."""
        named = self.names.where(F.col(ALNUM).isNotNull())
        return join_null_safe(named.join(self.edit_best, ALNUM, "left"), self.fuzzy_best, FUZZY_KEY, "left")

    def fan_out(self, by_name: DataFrame, how: str = "inner") -> DataFrame:
        """Attach a per-raw-name table to every sales line holding that name."""
        return attach(self.rows, by_name, ["product_name"], count_col="_n", salt_by=["product_id"],
                      how=how, cfg=self.cfg)

    # outputs ------------------------------------------------------------------------------------

    def nearest_by_edit(self) -> DataFrame:
        return self.fan_out(self.names.where(F.col(ALNUM).isNotNull()).join(self.edit_best, ALNUM)).select(
            *EDIT_COLUMNS
        )

    def best_by_fuzzy(self) -> DataFrame:
        return self.fan_out(join_null_safe(self.names, self.fuzzy_best, FUZZY_KEY)).select(*FUZZY_COLUMNS)

    def match_evidence(self) -> DataFrame:
        return self.fan_out(self.evidence_by_name).select(*EVIDENCE_COLUMNS)

    def best_by_similarity(self) -> DataFrame:
        joined = self.fan_out(self.names.join(self.similarity_best, "_key5"))
        return joined.select(
            F.col("product_id").alias("B_product_id"),
            F.col("product_name").alias("B_string_raw"),
            F.col("_key5").alias("B_string"),
            *SIMILARITY_COLUMNS[3:],
        )


def acceptance_flag(cfg: MatchConfig = DEFAULT_CONFIG) -> F.Column:
    """The exploratory six-way rule for a trustworthy match; a null operand counts as false."""
    r = F.col("fuzzy_ratio")
    conds = [
        F.col("is_name_token_present_in_sku_fuzzy") & (r >= 28),
        (F.col("cnt_common_tokens_fuzzy") >= 2) & (r >= 28),
        F.col("possible_brand").isNotNull() & (r >= 55),
        F.col("possible_brand").isNull() & (r >= 61),
        F.col("lev_dist_fuzzy") <= cfg.max_edit_distance,
        F.col("lev_dist_lev") <= cfg.max_edit_distance,
    ]
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


# Jobs over a folder of input tables -------------------------------------------------------------

def nearest_by_edit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(MatchRun.from_tables(spark, base_dir).nearest_by_edit(), "edit-matches")


def best_by_fuzzy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return MatchRun.from_tables(spark, base_dir).best_by_fuzzy()


def match_evidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(MatchRun.from_tables(spark, base_dir).match_evidence(), "evidence")


def best_by_similarity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity matches, exported as CSV with a header and read back."""
    matches = MatchRun.from_tables(spark, base_dir).best_by_similarity()
    path = new_work_path(spark, "similarity")
    write_score_csv(matches, path)
    return read_score_csv(spark, path, nullable(matches.schema), {})


# Reference SQL (DuckDB, over the input tables) -------------------------------------------------
#
# The plain plan: every distinct cleaned name against every catalog row, then a
# ranked top-1 per name.  It checks the packed ranking and the fan-out above.

NEAREST_BY_EDIT_SQL = f"""
WITH n AS ({S.prepared_names_sql()}),
c AS ({S.prepared_catalog_sql()}),
k AS (SELECT DISTINCT clean_name_alphanum FROM n WHERE clean_name_alphanum IS NOT NULL),
scored AS (
    SELECT k.clean_name_alphanum, c.sku_id, c.product_sku, c.clean_sku_alphanum,
           levenshtein(k.clean_name_alphanum, c.clean_sku_alphanum) AS d,
           row_number() OVER (PARTITION BY k.clean_name_alphanum
                              ORDER BY levenshtein(k.clean_name_alphanum, c.clean_sku_alphanum) ASC NULLS LAST,
                                       c.clean_sku_alphanum ASC NULLS LAST, c.sku_id) AS rn
    FROM k CROSS JOIN c
)
SELECT n.product_id, n.product_name, b.product_sku AS result_sku_lev, b.sku_id AS result_sku_id_lev,
       n.possible_brand, n.is_name_only_alphanum, n.is_name_only_alphabet, n.clean_name_non_formula,
       n.clean_name_formula, n.clean_name_alphanum, n.clean_name, b.clean_sku_alphanum AS result_clean_sku_lev,
       CAST(b.d AS BIGINT) AS lev_dist_lev,
       CAST({S.common_tokens_sql('n.clean_name_alphanum', 'b.clean_sku_alphanum')} AS BIGINT) AS cnt_common_tokens_lev
FROM n JOIN (SELECT * FROM scored WHERE rn = 1) b USING (clean_name_alphanum)
"""
