"""Comparisons of whole blocks of texts, against plain comparisons of every pair of made-up texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG
from tillmatch.operators.blocks import near_pairs, nearest_texts, pair_blocks
from tillmatch.operators.candidates import best_packed

WORDS = ["urea", "npk", "16x16x16", "50 kg", "padi", "emas", "ürea", "za", "  ", "tunas raya"]


def made_up(rng, n, most):
    return sorted({" ".join(rng.choices(WORDS, k=rng.randint(1, most))) for _ in range(n)})


def test_near_pairs_keep_the_winner_and_drop_most_others(spark):
    rng = random.Random(8)
    names, texts = made_up(rng, 200, 5), made_up(rng, 200, 5)
    catalog = spark.createDataFrame(list(enumerate(texts)), "_rank long, sku string")
    known = spark.createDataFrame([(n,) for n in names], "name string").crossJoin(catalog).groupBy("name").agg(
        F.min(F.struct(F.levenshtein("name", "sku").alias("d"), "_rank")).alias("w")).select(
        "name", F.col("w.d").alias("_limit"), F.col("w._rank").alias("_limit_rank")).cache()
    # blocks of few pairs each, so that names and texts are spread over several
    blocks = pair_blocks(known, catalog, len(names), len(texts), cfg=DEFAULT_CONFIG.with_(pairs_per_task=1000))
    assert blocks.count() > 8
    kept = {tuple(r) for r in near_pairs(blocks, "name", "sku", 1 << 30).collect()}
    assert {(r["name"], r["_limit_rank"]) for r in known.collect()} <= kept
    assert len(kept) < len(names) * len(texts) / 10

def test_nearest_texts_are_those_of_a_comparison_with_every_text(spark):
    rng = random.Random(9)
    names, texts = [*made_up(rng, 150, 5), *made_up(rng, 10, 60), "", None], [*made_up(rng, 150, 5), "urea" * 40, "", None]
    catalog = spark.createDataFrame(list(enumerate(texts)), "_rank long, sku string")
    keys = spark.createDataFrame([(n,) for n in names], "name string")
    far = F.coalesce(F.levenshtein("name", "sku"), F.lit(1 << 30)).cast("long")
    want = keys.crossJoin(catalog).groupBy("name").agg(F.min(F.struct(far.alias("d"), "_rank")).alias("w"))
    # blocks of few pairs each, so that names and texts are spread over several
    blocks = pair_blocks(keys, catalog, len(names), len(texts), cfg=DEFAULT_CONFIG.with_(pairs_per_task=1000))
    best = best_packed(nearest_texts(blocks, "name", "sku", 1 << 30), ["name"], F.col("_p"))
    assert {tuple(r) for r in best.collect()} == {(r["name"], r["w"]["d"], r["w"]["_rank"]) for r in want.collect()}
