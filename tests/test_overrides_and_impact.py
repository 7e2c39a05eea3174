"""Reviews that outrank the rules, and the effect of single rules, against plain Python and full runs without a rule."""

import pytest
from pyspark.sql import functions as F

from tillmatch.plans.impact import rule_impact
from tillmatch.plans.matching import MatchRun
from tillmatch.plans.resolve import Resolver
from tillmatch.sources.tables import Tables


class Case:
    """A run with made-up reviews: every third line, most of them agreeing within a name."""

    def __init__(self, spark, folder):
        self.tables = Tables(spark, folder)
        self.resolver = Resolver.from_tables(spark, folder)
        self.results = {r.product_id: r for r in self.resolver.resolve().collect()}
        self.skus = sorted({r.product_sku for r in self.tables.catalog().collect()})
        self.labels = {}
        for k, i in enumerate(sorted(self.results)[::3]):
            own = self.results[i]
            self.labels[i] = [own.result_sku, "Others", self.skus[len(own.product_name) % len(self.skus)], None][k % 7 % 4]
        self.frame = spark.createDataFrame([*self.labels.items(), (-5, "Others")], "line_id long, label_sku string")


@pytest.fixture(scope="module")
def case(spark, sf_small):
    return Case(spark, sf_small)


def test_impact_equals_runs_without_the_rule(case):
    """Only the fuzzy winners decide here, so that brands have an effect in small tables."""
    t = case.tables
    names = t.pos_names(["line_id", "product_name"])
    cfg = case.resolver.cfg.with_(max_edit_distance=-1, min_similarity=2.0)

    def resolver(terms, brands):
        run = MatchRun(names, t.catalog(), brands, terms, cfg)
        run.share_catalog(case.resolver.run)
        return Resolver(run)

    full = resolver(t.deny_terms(), t.brand_aliases())
    results = {r.product_id: r for r in full.resolve().collect()}
    labels = names.join(case.frame, "line_id")
    got = {(r.rule_table, r.rule_key): tuple(r)[2:] for r in rule_impact(full, labels).collect()}
    assert len(got) == t.deny_terms().count() + t.brand_aliases().count()
    for table in ("deny_terms", "brand_aliases"):
        key = max((k for k in got if k[0] == table), key=got.get)
        assert got[key][0] > 0
        terms, brands = t.deny_terms(), t.brand_aliases()
        if table == "deny_terms":
            terms = terms.where(F.col("term_id").cast("string") != key[1])
        else:
            brands = brands.where(F.col("brand") != key[1])
        changed = helped = harmed = 0
        for r in resolver(terms, brands).resolve().collect():
            own, label = results[r.product_id], case.labels.get(r.product_id)
            if (own.result_sku, own.method_label) != (r.result_sku, r.method_label):
                changed += 1
                helped += label is not None and own.result_sku == label != r.result_sku
                harmed += label is not None and own.result_sku != label == r.result_sku
        assert got[key] == (changed, helped, harmed)


def test_equal_terms_have_no_effect_of_their_own(case):
    t = case.tables
    run = MatchRun(t.pos_names(["line_id", "product_name"]), t.catalog(), t.brand_aliases(),
                   t.deny_terms().unionAll(t.deny_terms().withColumn("term_id", F.col("term_id") + 1000)))
    rows = rule_impact(Resolver(run), case.frame.join(t.pos_names(["line_id", "product_name"]), "line_id")).where("rule_table = 'deny_terms'")
    assert all(tuple(r)[2:] == (0, 0, 0) for r in rows.collect()) and rows.count() == 2 * t.deny_terms().count()
