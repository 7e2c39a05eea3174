"""What the classifiers learn from, against plain choices and counts over small made-up texts."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tillmatch.llm.labelled import labelled_texts
from tillmatch.llm.language import ContextTrees, learn_languages
from tillmatch.llm.toxicity import MIN_DIFFERENCE, telling_grams, text_grams


def test_long_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000), (2, "b"), (3, None), (4, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    rows = labelled_texts(docs, labels, "toxic", F.lit(False), 10).collect()
    assert sorted((r.label, len(r.bytes)) for r in rows) == [(0, 1), (1, 0), (1, 300_000)]


def test_telling_grams(spark):
    rng = random.Random(8)
    rows = [(i % 2, " ".join(rng.choices(["stone", "river", "cloud"], k=5) + ["grobnik"] * (i % 2))) for i in range(120)]
    held = np.zeros((2, 1 << 20))
    for label, text in rows:
        held[label, text_grams(text.encode())[0]] += 1
    part = held.sum(axis=0) / 120
    want = np.flatnonzero(np.abs(held[1] - held[0]) / 60 > MIN_DIFFERENCE * np.sqrt(part * (1 - part) / 30))
    sample = spark.createDataFrame(rows, "label int, text string").select("label", F.col("text").cast("binary").alias("bytes"))
    got = telling_grams(sample)
    assert len(want) > 10 and (got == want).all()
    assert not len(telling_grams(sample.where("label = 1"))) and not len(telling_grams(sample.limit(0)))


def test_a_common_language_gives_its_first_texts_only(spark):
    rng = random.Random(9)
    rows = [(i, "bb" if i % 100 == 0 else "aa", "".join(rng.choices("abcdef ", k=30))) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    order = [r.doc_id for r in docs.orderBy(F.xxhash64("doc_id")).select("doc_id").collect()]
    lang = {i: name for i, name, _ in rows}
    first = [i for name in ("aa", "bb") for i in [i for i in order if lang[i] == name][:10]]
    got, want = learn_languages(docs, 10), learn_languages(docs.where(F.col("doc_id").isin(first)), 1_000)
    assert got.languages == want.languages == ["aa", "bb"]
    assert (got.state == want.state).all() and (got.bits == want.bits).all()


def test_scoring_needs_little_memory():
    gram = np.array([ord("a") << 8 | ord("b"), ord("b") << 8 | ord("a"), ord("a")])
    trees = ContextTrees.learn(np.array(["aa", "bb", "bb"], object), gram, np.array([60, 70, 80]))
    texts = [b"ab" * 2_000_000, b"ba" * 10]
    tracemalloc.start()
    bits = trees.code_lengths(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(bits[1] * 2, trees.code_lengths([texts[1], texts[1]]).sum(axis=0))
    assert peak < 8 * len(texts[0])
