"""Bounds that spare searches most comparisons, against plain scores of every pair of made-up texts."""

import random

import pytest
from pyspark.sql import functions as F
from tillmatch.functions.letters import least_distance, with_letters
from tillmatch.operators.candidates import best_bounded, best_packed, pack

WORDS = ["urea", "npk", "16x16x16", "50 kg", "padi", "emas", "aaaaaaa", "\u00fcrea", "za", "  ", "tunas raya"]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    names = sorted({" ".join(rng.choices(WORDS, k=rng.randint(1, 5))) for _ in range(60)})
    skus = sorted({" ".join(rng.choices(WORDS, k=rng.randint(1, 5))) for _ in range(60)})
    keys = with_letters(spark.createDataFrame([(n,) for n in names], "name string"), "name", "_name")
    rows = [(i, s) for i, s in enumerate([*skus, None])]
    return keys.cache(), with_letters(spark.createDataFrame(rows, "_rank long, sku string"), "sku", "_sku").cache()


def test_bounded_search_scores_few_pairs_and_finds_the_same_winners(spark, texts):
    keys, skus = texts
    scored = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count(distance):
        scored.add(1)
        return distance

    plain = F.coalesce(F.levenshtein("name", "sku"), F.lit(1000))
    want = best_packed(keys.crossJoin(skus), ["name"], pack(plain, F.col("_rank")))
    got = best_bounded(keys, ["name"], lambda some: some.crossJoin(skus), skus, count(plain),
                       F.coalesce(least_distance("_name", "_sku"), F.lit(1000)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert scored.value < keys.count() * skus.count() / 2
