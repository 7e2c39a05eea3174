"""Each corpus operator against a plain computation on small rows, odd ones included."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest

import corpus_pipeline
from tillmatch.llm.decontaminate import benchmark_passages, cut_passages
from tillmatch.llm.exact_dedup import exact_duplicates
from tillmatch.llm.language import drop_undetermined, identify_languages
from tillmatch.llm.mixing import mix_sources
from tillmatch.llm.quality import score_quality
from tillmatch.llm.repeats import remove_repeats, repeated_starts, repeated_windows
from tillmatch.llm.simhash import near_duplicates
from tillmatch.llm.toxicity import score_toxicity
from tillmatch.llm.url_filter import filter_urls
from tillmatch.llm.warc import archive_pages_job, normalise_archives, read_archives, records, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "web", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null and long ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ban", "dor", "fet", "gis", "pul", "tam")]
    plain = [sentence(rng, words, 60) for _ in range(12)]
    shared = sentence(rng, words, 50)
    return [*plain, plain[0], plain[0].upper(), "x " + shared + " y", "z " + shared + shared, "la " * 300, "", "", None,
            "a", "é" * 150, sentence(rng, words, 30_000)]


def test_exact_copies(spark, texts):
    got = by_id(exact_duplicates(documents(spark, texts)))
    folded = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    for i, text in enumerate(folded):
        same = [j for j, other in enumerate(folded) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))


def test_near_copies_form_groups(spark, texts):
    got = by_id(near_duplicates(documents(spark, texts)))
    prints = {i: int(row["fingerprint"], 16) if isinstance(row["fingerprint"], str) else row["fingerprint"] % 2**64
              for i, row in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: row["component_id"] for i, row in got.items()} == group


def test_repeated_starts_at_any_length():
    rng = random.Random(2)
    for size, letters in ((2, b"ab"), (3, b"ab\xff"), (4, b"ab\xff"), (5, b"a\0b"), (8, b"ab"), (9, b"ab\xff")):
        many = [bytes(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(10)] + [b"abab" * 9]
        seen = Counter(t[i:i + size] for t in many for i in range(len(t) - size + 1))
        want = [[i for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1] for t in many]
        assert [found.tolist() for found in repeated_starts(many, size)] == want
        long = [i for i, t in enumerate(many) if len(t) >= size]
        assert [found.tolist() for found in repeated_windows([many[i] for i in long], size)] == [want[i] for i in long]


def test_suffixes_are_sorted_by_two_bytes_at_once(monkeypatch):
    rng, sorts, argsort = random.Random(5), [], np.argsort
    passage = bytes(rng.choices(b"abcdefgh ", k=300))
    monkeypatch.setattr(np, "argsort", lambda *args, **kwargs: sorts.append(1) or argsort(*args, **kwargs))
    found = repeated_starts([b"1" + passage, passage + b"2", b"3" * 150], 200)
    assert [f.tolist() for f in found] == [[*range(1, 102)], [*range(101)], []]
    assert 100 <= len(sorts) < 150


@pytest.mark.parametrize("crowd", [10_000, 1])
def test_repeated_passages_are_cut(spark, texts, crowd):
    got = remove_repeats(documents(spark, texts), crowd=crowd).collect()
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    for row in got:
        text = raw[row["doc_id"]]
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
    assert len(got) == len(texts)


def test_benchmark_passages(spark, texts):
    item, short = " ".join(texts[3].split()[20:35]), "Only Three words"
    benchmark = spark.createDataFrame([("long", item), ("short", short), ("none", None), ("blank", " ")],
                                      "item_id string, text string")
    docs = documents(spark, [*texts, "so only three, words!", "only three other words"])
    found = {i for i, row in by_id(benchmark_passages(docs, benchmark)).items() if row["spans"]}
    assert found == {3, len(texts)}


def test_only_benchmark_passages_are_cut(spark, texts):
    item = "é" + " ".join(texts[3].split()[20:35])
    before, after = f"Añb, {texts[4]}: ", f"! {texts[5]} ü"
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    docs = documents(spark, [before + item + after + " " + item.upper().replace("É", "é"), "only " + item, texts[6], None, item + after])
    got = by_id(cut_passages(docs, benchmark))
    assert {i: row["text"] for i, row in got.items()} == {0: before + after + " ", 2: texts[6], 3: None, 4: after}
    assert all(row["n_chars"] == len(row["text"] or "") for row in got.values())


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "and"], "bb": ["keit", "sch", "ung", "der"]}
    langs = [("aa", "bb")[i % 2] for i in range(120)]
    made = [sentence(rng, parts[lang], 40) for lang in langs]
    got = by_id(identify_languages(documents(spark, [*made, None, "", "12 !"], [*langs, "aa", "aa", None])))
    held_out = [i for i in range(120) if got[i]["held_out"]]
    assert held_out and all(got[i]["lang_pred"] == langs[i] for i in held_out)
    assert {got[i]["lang_pred"] for i in (120, 121, 122)} == {"und"}


def test_missing_languages_are_named(spark):
    """Made-up words of two languages; two of ten texts come without their language."""
    rng = random.Random(6)
    parts = {"aa": ["tion", "the", "ing", "and"], "bb": ["keit", "sch", "ung", "der"]}
    langs = [("aa", "bb")[i % 2] for i in range(120)]
    made = [sentence(rng, parts[lang], 40) for lang in langs]
    docs = documents(spark, [*made, "12 !", None], [*[None if i % 10 < 2 else lang for i, lang in enumerate(langs)], None, "aa"])
    got = drop_undetermined(docs)
    assert got.columns == docs.columns
    assert {i: row["lang"] for i, row in by_id(got).items()} == dict(enumerate(langs)) and got.count() == 120


def test_classifiers_on_held_out_rows(spark):
    """Made-up insults end in a common stem; bad texts shout."""
    rng = random.Random(4)
    words = ["river", "stone", "light", "meadow", "cloud", "garden", "window", "letter"]
    made = [sentence(rng, words, 40) + (f" grobnik{rng.choice('aeiou')}{rng.choice('lmnr')}" * 3 if i % 4 == 0 else "")
            + (" !!! $$$ ###" * 9 if i % 5 == 1 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 4 == 0)) for i in range(600)] + [(None, 1, 1), (3, None, None)], LABELS)
    docs = documents(spark, [*made, None, ""])
    for score, truth in ((score_toxicity, lambda i: i % 4 == 0), (score_quality, lambda i: i % 5 != 1)):
        got = by_id(score(docs, labels))
        held_out = [i for i in range(600) if got[i]["held_out"]]
        assert sum(got[i]["predicted"] == truth(i) for i in held_out) > 0.95 * len(held_out) > 0
        assert len(got) == 602 and all(0 <= row["score"] <= 1 for row in got.values())


def test_url_rules_and_terms(spark):
    urls = ["http://a.EXAMPLE.net/en/1", "http://b.net/x", "http://b.net", "https://x.org/fr/?q", "http://y.com/sussex/essex",
            "http://y.com/poker/dating", "http://y.com/poker-poker", "http://y.com/%63asino", None, "casino", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {row["page_id"]: (row["rule"], row["verdict"]) for row in filter_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"),
        (None, "block"), (None, "allow"), (None, "block"), (None, "allow"), (None, "block"), (None, "allow")]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>\r\n\r\nWARC/1.1\r\n", "two\0é", "two\0é", None, "", "x" * 300_000]
    pages = [(i, "http://a/\n", h) for i, h in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {row["page_id"]: row for row in archive_pages_job(spark, str(tmp_path)).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), b32encode(sha1(payload).digest()).decode())
    assert {i: row["refers_to"] for i, row in got.items()} == {0: None, 1: 2, 2: None, 3: 4, 4: None, 5: None}


def test_large_archives_stay_whole(spark, tmp_path):
    """Tables come in many small row groups and read tasks, as those of large archives do."""
    rng = random.Random(8)
    pages = spark.createDataFrame([(i, "http://a/", rng.randbytes(400).hex()) for i in range(1500)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/streams")
    small_reads = {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "20000"}
    for name, value in small_reads.items():
        spark.conf.set(name, value)
    try:
        normalise_archives(spark, f"{tmp_path}/streams", str(tmp_path))
        got = read_archives(spark, str(tmp_path)).collect()
    finally:
        for name in small_reads:
            spark.conf.unset(name)
    assert sorted(row["page_id"] for row in got) == list(range(1500))
    assert len(list(tmp_path.glob("archives/*/part-*"))) == 1


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a/", f"{i:04}" * (1 + i % 3 * 100)) for i in range(300)] + [(300, "http://a/", "y" * 20_000)],
                                  "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/streams", per_archive=100, archive_bytes=10_000)
    sizes = [[len(payload) for _, payload, _ in records(gzip.open(file))] for file in tmp_path.glob("streams/*.gz")]
    assert sum(map(len, sizes)) == 301 and max(map(len, sizes)) == 100
    assert all(sum(size) <= 10_000 or len(size) == 1 for size in sizes)


def test_mix_reaches_its_size(spark):
    docs = documents(spark, [f"w{i} " * 50 for i in range(200)], ["en", "de"] * 100)
    mixed = mix_sources(docs, share=0.5, weights={"lang": {"en": 3.0, "de": 1.0}}).collect()
    words = Counter()
    for row in mixed:
        words[row["lang"]] += row["tokens"] * row["copies"]
    assert words["en"] == pytest.approx(3750, abs=50) and words["de"] == pytest.approx(1250, abs=50)


def test_production_mix_takes_every_language(spark):
    langs = ["en", "de", "es", "fr", "it", "", None]
    mixed = mix_sources(documents(spark, [f"w{i} " * 50 for i in range(700)], langs * 100)).collect()
    assert {row["lang"] for row in mixed} == set(langs)


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], LABELS)
    for result in (exact_duplicates(docs), near_duplicates(docs), remove_repeats(docs), identify_languages(docs),
                   score_quality(docs, labels), score_toxicity(docs, labels), mix_sources(docs)):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, texts, tmp_path):
    documents(spark, texts).drop("row").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", texts[3])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {row["doc_id"] for row in docs.collect()}
    assert 3 not in kept and 0 not in kept and set(range(4, 12)) <= kept
