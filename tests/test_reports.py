"""Reports, slices and reviews against plain Python over the lines and decisions of a small run."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillmatch.functions.packs import pack_grams
from tillmatch.plans import audit, packs, sketches, uploads
from tillmatch.plans.resolve import Resolver
from tillmatch.sources.tables import Tables


class Run:
    """One run over a folder of tables, with its lines and results also as plain rows."""

    def __init__(self, spark, folder):
        self.tables = Tables(spark, folder)
        self.resolver = Resolver.from_tables(spark, folder)
        self.run = self.resolver.run
        self.results = {r.product_id: r for r in self.resolver.resolve().collect()}
        self.evidence = {r.product_id: r for r in self.run.match_evidence().collect()}
        self.lines = {r.line_id: r for r in self.tables.pos_names().collect()}


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return Run(spark, sf_small)


def pairs(frame):
    return {tuple(r)[:-1]: tuple(r)[-1] for r in frame.collect()}


def accepted(r):
    """The six ways in which a match counts as trustworthy."""
    ratio = r.fuzzy_ratio if r.fuzzy_ratio is not None else -1
    near = [d is not None and d <= 2 for d in (r.lev_dist_fuzzy, r.lev_dist_lev)]
    return bool((r.is_name_token_present_in_sku_fuzzy and ratio >= 28) or ((r.cnt_common_tokens_fuzzy or 0) >= 2 and ratio >= 28)
                or ratio >= (61 if r.possible_brand is None else 55) or any(near))


def test_evidence_describes_its_winners(small):
    skus = {r.sku_id: r for r in small.run.catalog.collect()}

    def hit(name, text):
        long = {t for t in name.split() if (len(t) > 2 or t == "za") and t != "plus"}
        return bool(long & set(text.split()))

    for r in small.evidence.values():
        edit, fuzzy = skus[r.result_sku_id_lev], skus[r.result_sku_id_fuzzy]
        name = r.clean_name_alphanum
        assert (r.result_sku_lev, r.result_sku_fuzzy) == (edit.product_sku, fuzzy.product_sku)
        assert r.is_name_token_present_in_sku_lev == hit(name, edit.clean_sku)
        assert r.is_name_token_present_in_sku_fuzzy == hit(name, fuzzy.clean_sku)
        assert r.cnt_common_tokens_fuzzy == len(set(name.split(" ")) & set(fuzzy.clean_sku.split(" ")))


def test_slices_of_evidence(small):
    evidence = small.run.match_evidence()
    flags = evidence.select("product_id", audit.acceptance_flag().alias("accepted"))
    assert {r.product_id: r.accepted for r in flags.collect()} == {i: accepted(r) for i, r in small.evidence.items()}
    bands = defaultdict(set)
    for i, r in small.evidence.items():
        ratio = r.fuzzy_ratio
        for band, fits in {"token_hit": r.is_name_token_present_in_sku_fuzzy and ratio >= 20, "low": ratio <= 40,
                           "mid": 70 <= ratio <= 80, "edge": 61 <= ratio <= 62 and not accepted(r)}.items():
            if fits:
                bands[band].add((ratio, i))
    found = audit.score_bands(evidence)
    assert {(r.band, r.fuzzy_ratio, r.product_id) for r in found.collect()} == {(b, *x) for b, rows in bands.items() for x in rows}
    mid = sorted(bands["mid"])
    want = [(i, "low", s) for s, i in mid[:10]] + [(i, "high", s) for s, i in mid[:-11:-1]]
    assert sorted(map(tuple, audit.band_extremes(found).collect())) == sorted(want)
    assert [r.product_id for r in audit.lowest_k(evidence).collect()] == [i for _, i in sorted(bands["token_hit"])[:20]]
    best = sorted((-r.fuzzy_ratio, i) for i, r in small.evidence.items() if accepted(r))
    assert [r.product_id for r in audit.highest_k(evidence).collect()] == [i for _, i in best[:30]]


def latest(small):
    files = {}
    for r in small.tables.uploads().collect():
        files[r.file_name] = max(files.get(r.file_name, (r.received_at, r.upload_id)), (r.received_at, r.upload_id))
    kept = {upload for _, upload in files.values()}
    return [r for r in small.lines.values() if r.upload_id in kept]


def test_weight_by_region(spark, small):
    t = small.tables
    texts = {x for r in small.results.values() for x in (r.product_name, r.result_sku) if x is not None}
    grams = dict(spark.createDataFrame([(x,) for x in texts], "t string").select("t", pack_grams("t")).collect())
    region = {r.outlet_code: r.region_name for r in t.outlets().collect()}
    want, odd = defaultdict(lambda: [0, None, 0, 0]), set()
    for r in latest(small):
        result = small.results.get(r.line_id)
        if result is None or result.method_label == "Others":
            continue
        own = want[r.sold_at.strftime("%Y-%m"), region.get(r.outlet_code), result.result_type]
        name, sku = grams[r.product_name], grams.get(result.result_sku)
        pack = sku if name is None else name
        own[0] += 1
        if pack is None or r.qty is None:
            own[2] += 1
        else:
            own[1] = (own[1] or 0) + r.qty * pack / 1000
        if None not in (name, sku) and name != sku:
            own[3] += 1
            odd.add(r.line_id)
    report, conflicts = packs.region_weight(small.resolver, uploads.dedupe_redelivered_uploads(t.pos_names(), t.uploads()), t.outlets())
    got = {(r.month.strftime("%Y-%m"), r.region_name, r.result_type): r for r in report.collect()}
    assert {k: (r.lines, r.unweighed_lines, r.conflict_lines) for k, r in got.items()} == {k: (a, c, d) for k, (a, _, c, d) in want.items()}
    assert all(r.kg == (None if want[k][1] is None else pytest.approx(want[k][1])) for k, r in got.items())
    assert {r.line_id for r in conflicts.collect()} == odd


def test_gaps_in_the_catalog(small):
    names = {r.product_name: r for r in small.run.names.withColumn("g", pack_grams("product_name")).collect()}
    lines = Counter(r.product_name for r in small.results.values())
    counts = small.run.names.select("product_name", F.col("_n").alias("lines"), F.lit(1).alias("listings"))
    strict = Resolver(small.run)
    strict.cfg = small.run.cfg.with_(min_fuzzy_ratio=75.0)  # leaves more names open
    groups = defaultdict(lambda: [0, 0, Counter(), Counter()])
    for name, r in {r.product_name: r for r in strict.decisions_by_name.collect()}.items():
        if r.method_label == "Others" and not r.is_match_naive_regex:
            own = groups[names[name].clean_name_formula, names[name].g]
            own[0] += lines[name]
            own[1] += 1
            own[2][r.product_clean_name] += lines[name] + 1
            own[3][names[name].possible_brand] += lines[name] + 1
    got = packs.coverage_gaps(strict, counts).collect()

    def top(values):
        return min(((-n, v) for v, n in values.items() if v is not None), default=(0, None))[1]

    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: (a, b, len(c), top(c), top(d)) for k, (a, b, c, d) in groups.items()}
    assert len(got) == len(groups) > 3


def test_approximations(spark, small, sf_small):
    outlets = defaultdict(set)
    clean = {r.product_name: r.clean_name for r in small.run.names.collect()}
    for r in small.lines.values():
        outlets[r.outlet_code].add(clean.get(r.product_name))
    for r in sketches.approx_distinct_names(small.tables.pos_names()).collect():
        assert r.distinct_names == pytest.approx(len(outlets[r.outlet_code] - {None}), rel=0.05, abs=1)
    counts = Counter(clean[r.product_name] for r in small.results.values())
    assert pairs(sketches.approx_top_names(small.tables.pos_names())) == {(k,): n for k, n in counts.items() if n >= counts.total() / 100}
    near = {r.product_id: r.lev_dist_lev for r in sketches.approx_nearest_by_edit(small.run).collect()}
    exact = {i: r.lev_dist_lev for i, r in small.evidence.items()}
    assert near.keys() == exact.keys()
    # nine in ten lines get a SKU as near as the nearest, from less than a fifth of all pairs
    assert sum(near[i] == d for i, d in exact.items()) >= 0.9 * len(exact)
    texts = small.run.ranked_catalog.groupBy("clean_sku_alphanum").agg(F.min("_rank").alias("_rank"))
    keys = small.run.edit_winners.select("clean_name_alphanum")
    assert sketches.rare_gram_pairs(keys, texts, small.run, 5).count() < 0.2 * texts.count() * keys.count()


def test_names_are_grouped_by_region_not_by_outlet(small, monkeypatch):
    t, grouped = small.tables, []
    attach = uploads.attach

    def counted(rows, *args, **kwargs):
        grouped.append(rows.count())
        return attach(rows, *args, **kwargs)

    monkeypatch.setattr(uploads, "attach", counted)
    one_region = t.outlets().withColumn("region_name", F.lit("all"))
    known = t.pos_names().join(one_region.select("outlet_code"), "outlet_code", "left_semi")
    uploads.brand_region_share(small.resolver, known, one_region).collect()
    assert grouped == [known.where("product_name IS NOT NULL").select("product_name").distinct().count()]
