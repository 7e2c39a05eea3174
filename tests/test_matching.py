"""Best-match searches and the decision cascade against plain Python over every pair.

The tables are built here and made up for the test: a catalog with repeated
texts, missing brands and types, brand patterns, denylist terms and sales
lines with odd names (blank, symbols only, very long, accented, repeated).
"""

import re
from datetime import datetime

import pandas as pd
import pytest
from tillmatch.plans.matching import MatchRun
from tillmatch.plans.prepare import prepare_catalog, prepare_names
from tillmatch.plans.resolve import Resolver

T0 = datetime(2024, 1, 1)

CATALOG = [
    (1, "Urea Tunas Raya 50 Kg", "Tunas Raya", "Urea", None),
    (2, "NPK Tunas Raya 16-16-16 50 Kg", "Tunas Raya", "NPK", "16-16-16"),
    (3, "Urea 50 Kg", "Padi Emas", "Urea", None),
    (4, "Urea 50 Kg", "Tunas Raya", "Urea", None),
    (5, "ZA Padi Emas 25 Kg", "Padi Emas", "ZA", None),
    (6, "KCL  Mahkota 50 Kg ", None, "KCL", None),
    (7, "SP-36 Tirta/Agro 20 Kg", "Tirta/Agro", None, None),
    (8, None, "Padi Emas", "Urea", None),
    (9, "Urea 50 Kg", "Tunas Raya", "Urea", None),
]
ALIASES = [("tunas raya", "tunas|tnsraya", ["tunas", "tnsraya"]), ("padi emas", "padiemas|emas", ["emas"]),
           ("tirta agro", "tirta", ["tirta"]), ("ghost", "ghost", ["ghost"])]
DENY = [(1, "sabun"), (2, "^tali ")]
NAMES = [
    "UREA 50KG", "UREA 50KG", "urea tunas raya 50 kg", "NPK 16.16.16 TUNAS", "Npk 16-16-16 50kg",
    "za padi emas", "ZA 25KG", "kcl mahkota", "SP36 tirta 20kg", "sabun cuci", "tali rafia", "za", "x",
    "()", "  ", "-", "ürea 50 kg", "Ｕｒｅａ ５０ｋｇ", "pupuk " * 40 + "urea", "nan", None, "urea\t50 kg",
    "ghost urea", "emas npk", "tani makmur", "12345",
]


@pytest.fixture(scope="module")
def tables(spark):
    cat = spark.createDataFrame([(*r, T0) for r in CATALOG],
                                "sku_id long, product_sku string, brand string, sku_type string, formula string, "
                                "listed_at timestamp")
    aliases = spark.createDataFrame([(*r, T0) for r in ALIASES],
                                    "brand string, pattern string, tokens array<string>, updated_at timestamp")
    deny = spark.createDataFrame([(*r, T0) for r in DENY], "term_id long, term string, added_at timestamp")
    pos = spark.createDataFrame([(i * 10 + 7, n) for i, n in enumerate(NAMES)], "line_id long, product_name string")
    return pos, cat, aliases, deny


@pytest.fixture(scope="module")
def prepared(tables):
    pos, cat, aliases, _ = tables
    return prepare_names(pos, cat, aliases).toPandas(), prepare_catalog(cat).toPandas()


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def isnull(v):
    return v is None or (isinstance(v, float) and pd.isna(v))


WS = re.compile(r"\s+")


def sig(t):
    return {x for x in WS.split(t) if x and (len(x) > 2 or x == "za") and x != "plus"}


def words(t):
    return {x for x in WS.split(t) if x}


def expected_edit(names, cat):
    out = {}
    for r in names.itertuples():
        if isnull(r.clean_name_alphanum):
            continue
        cands = []
        for c in cat.itertuples():
            d = None if isnull(c.clean_sku_alphanum) else lev(r.clean_name_alphanum, c.clean_sku_alphanum)
            cands.append(((d is None, d or 0), (isnull(c.clean_sku_alphanum), c.clean_sku_alphanum or ""), c.sku_id, d))
        best = min(cands)
        out[r.product_id] = (best[2], best[3])
    return out


def test_nearest_by_edit_equals_every_pair(spark, tables, prepared):
    pos, cat, aliases, deny = tables
    names, pcat = prepared
    got = {r.product_id: (r.result_sku_id_lev, r.lev_dist_lev)
           for r in MatchRun(pos, cat, aliases, deny).nearest_by_edit().collect()}
    assert got == expected_edit(names, pcat)


def compact(s):
    return re.sub(r"[^\w]|_", "", s.lower())


def test_best_by_similarity_equals_every_pair(spark, tables):
    pos, cat, aliases, deny = tables
    got = {r.B_product_id: (r.Best_A_strings_raw, r.string_similarity)
           for r in MatchRun(pos, cat, aliases, deny).best_by_similarity().collect()}
    expected = {}
    for i, n in enumerate(NAMES):
        if n is None:
            continue
        key = compact(n)
        cands = [(lev(key, compact(t)), sid, t) for sid, t, *_ in CATALOG if t is not None]
        d, _, text = min(cands)
        longest = max(len(key), len(text))
        expected[i * 10 + 7] = (text, None if longest == 0 else 1 - d / longest)
    assert got.keys() == expected.keys()
    for k, (text, sim) in expected.items():
        assert got[k][0] == text
        assert (got[k][1] is None and sim is None) or abs(got[k][1] - sim) < 1e-12


def test_plans_do_not_depend_on_partitioning(spark, tables):
    pos, cat, aliases, deny = tables
    base = sorted(Resolver(MatchRun(pos, cat, aliases, deny)).resolve().collect())
    spread = sorted(Resolver(MatchRun(pos.repartition(7), cat.repartition(3), aliases, deny)).resolve().collect())
    assert base == spread


def test_no_row_at_a_time_python_udf(spark, tables):
    pos, cat, aliases, deny = tables
    plan = Resolver(MatchRun(pos, cat, aliases, deny)).resolve()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
