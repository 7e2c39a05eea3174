"""Following changes of catalog and rules gives what a full run over the changed tables gives."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillmatch.plans.changes import (
    ChangedRun, changed_aliases, changed_catalog, changed_tables, changed_terms, name_sku_drift, resolve_after_changes,
)
from tillmatch.plans.matching import MatchRun
from tillmatch.plans.resolve import Resolver
from tillmatch.sources.tables import Tables

DAY = datetime(2024, 3, 1)


def at(day):
    return DAY + timedelta(days=day)


def test_changes_are_replayed_in_order(spark):
    catalog = spark.createDataFrame([(1, "urea", "A"), (2, "za", None), (3, "kcl", "B")], "sku_id long, product_sku string, brand string")
    log = spark.createDataFrame([
        (1, 1, "urea 50", "A", at(2)), (2, 1, "urea 25", None, at(1)), (3, 2, None, None, at(3)), (4, 9, "new", "N", at(0)),
        (5, 8, None, None, at(0)), (6, 2, "za 50", "Z", at(5)), (7, 3, "kcl 1", "B", at(4)), (8, 3, "kcl 2", "B", at(4)),
    ], "change_id long, sku_id long, product_sku string, brand string, changed_at timestamp")
    rows = {until: {tuple(r) for r in changed_catalog(catalog, log, None if until is None else at(until)).collect()} for until in (None, 0, 4)}
    assert rows[None] == {(1, "urea 50", "A"), (2, "za 50", "Z"), (3, "kcl 2", "B"), (9, "new", "N")}
    assert rows[0] == {tuple(r) for r in catalog.collect()}
    assert rows[4] == {(1, "urea 50", "A"), (3, "kcl", "B"), (9, "new", "N")}


def test_rules_are_replayed_by_table(spark):
    terms = spark.createDataFrame([(1, "sabun"), (2, "tali")], "term_id long, term string")
    aliases = spark.createDataFrame([("a b", "ab", ["ab"]), ("c", "c", ["c"])], "brand string, pattern string, tokens array<string>")
    log = spark.createDataFrame([
        (1, "deny_terms", "2", None, at(1)), (2, "deny_terms", "7", "cat", at(1)), (3, "brand_aliases", "c", "cc|c1", at(2)),
        (4, "brand_aliases", "a b", None, at(2)), (5, "brand_aliases", "n", "nn", at(2)), (6, "brand_aliases", "x", None, at(2)),
    ], "change_id long, table_name string, row_key string, new_text string, changed_at timestamp")
    assert {tuple(r) for r in changed_terms(terms, log).collect()} == {(1, "sabun"), (7, "cat")}
    assert {(r.brand, r.pattern) for r in changed_aliases(aliases, log).collect()} == {("c", "cc|c1"), ("n", "nn")}


@pytest.fixture(scope="module")
def runs(spark, sf_small):
    t = Tables(spark, sf_small)
    before = Resolver.from_tables(spark, sf_small)
    tables = changed_tables(t)
    full = Resolver(MatchRun(t.pos_names(["line_id", "product_name"]), *tables))
    return before, tables, full


def test_equals_a_full_run(runs):
    before, tables, full = runs
    results, changed = resolve_after_changes(before, *tables)
    columns = ["product_id", "result_sku", "result_brand", "result_type", "result_formula", "method_label"]
    assert sorted(results.select(columns).collect(), key=str) == sorted(full.resolve().select(columns).collect(), key=str)
    old = {r.product_id: (r.result_sku, r.method_label) for r in before.resolve().collect()}
    rows = results.collect()
    assert all((r.previous_sku, r.previous_method) == old[r.product_id] for r in rows)
    assert all(r.is_changed == ((r.result_sku, r.method_label) != old[r.product_id]) for r in rows)
    assert 0 < changed.count() == sum(r.is_changed for r in rows) < len(rows)


def test_few_names_meet_the_whole_catalog_and_a_second_run_alters_nothing(runs):
    before, tables, _ = runs
    once = Resolver(ChangedRun(before.run, *tables))
    names = once.decisions_by_name
    n_keys = {"edit": once.run.edit_winners, "fuzzy": once.run.fuzzy_winners, "similarity": once.run.similarity_winners}
    for label, keys in once.run.searched.items():
        assert 0 < keys.count() < n_keys[label].count() / 3
    twice = Resolver(ChangedRun(once.run, *tables))
    assert sorted(twice.decisions_by_name.collect(), key=str) == sorted(names.collect(), key=str)
    assert all(keys.isEmpty() for keys in twice.run.searched.values())


def test_drift_compares_fractions(spark, runs):
    before, tables, full = runs
    after = Resolver(ChangedRun(before.run, *tables))
    lines = before.run.rows.select("product_id", "product_name", (F.col("product_id") % 3 == 0).alias("is_later"))
    decided = [{r.product_name: r for r in resolver.decisions_by_name.collect()} for resolver in (before, full)]
    counts, totals = defaultdict(Counter), [Counter(), Counter()]
    for line in lines.collect():
        r = decided[line.is_later][line.product_name]
        counts[r.product_clean_name, r.result_sku, r.method_label][line.is_later] += 1
        totals[line.is_later][r.product_clean_name] += 1
    want = {key: (n[False], n[True]) for key, n in counts.items() if all(t[key[0]] for t in totals)
            and Fraction(n[False], totals[0][key[0]]) != Fraction(n[True], totals[1][key[0]])}
    got = name_sku_drift(before, after, lines).collect()
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in got} == want and len(got) == len(want) > 0
    for r in got:
        assert (r.share_before, r.share_after) == (r.lines_before / totals[0][r.product_clean_name],
                                                   r.lines_after / totals[1][r.product_clean_name])
