"""Names that share a token with the catalog, and names that share none."""

import pytest

from tillmatch.config import DEFAULT_CONFIG
from tillmatch.plans import audit


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(1, "UREA 50KG", "Tawon", "Urea", None), (2, "urea 50kg", None, None, None), (3, None, "Tawon", "Urea", None),
         (4, "NPK Plus 16-16-16", "Tawon", "NPK", "16-16-16")],
        "sku_id long, product_sku string, brand string, sku_type string, formula string")


@pytest.fixture(scope="module")
def lines(spark):
    names = ["Urea 25kg", "Urea 25kg", "UREA 25 KG", "Plus", "sprayer", "Sprayer", "sprayer", "", "  ", None]
    return spark.createDataFrame([*enumerate(names, 1), (5, "sprayer"), (None, "sprayer")], "line_id long, product_name string")


def test_each_name_is_cleaned_once_for_all_its_lines(lines, catalog):
    found = audit.unmatched_names(lines, catalog)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (4, "Plus", "plus"), (5, "sprayer", "sprayer"), (5, "sprayer", "sprayer"), (6, "Sprayer", "sprayer"),
        (7, "sprayer", "sprayer"), (8, "", ""), (9, "  ", " "), (None, "sprayer", "sprayer")], key=str)
    # lines are only read and joined: cleaned texts come with the table of different names
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_to_review_come_from_names_cleaned_once(lines, catalog):
    pairs = audit.token_overlap_join(lines, catalog)
    sample = audit.review_sample(pairs)
    assert sorted(map(tuple, sample.collect())) == [("urea 25 kg", "urea 50 kg")]
    # catalog texts are cleaned here, names are not
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan and "lower(product_name" not in plan


def test_names_are_spread_by_the_pairs_they_can_make(spark):
    names = spark.createDataFrame([(f"urea {i}",) for i in range(40)] + [("urea 1",), ("",), (None,)], "clean_name string")
    skus = spark.createDataFrame([(f"urea {i} kg",) for i in range(10)] + [("urea 1 kg",), (None,)], "clean_sku string")
    pairs = audit.token_overlap_pairs(names, skus, DEFAULT_CONFIG.with_(pairs_per_task=20))
    assert sorted(map(tuple, pairs.collect())) == sorted((f"urea {i}", f"urea {k} kg") for i in range(40) for k in range(10))
    # 43 rows of names with up to 10 pairs each, 20 in a task
    assert pairs.rdd.getNumPartitions() == 22
    shuffled = audit.token_overlap_pairs(names, skus, DEFAULT_CONFIG.with_(broadcast_max_rows=5))
    assert sorted(shuffled.collect()) == sorted(pairs.collect())
