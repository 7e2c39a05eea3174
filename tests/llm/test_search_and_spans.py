"""Ranked search, periodic runs and personal data against plain computations on small rows, odd ones included."""

import itertools
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from tillmatch.llm import ranked_search
from tillmatch.llm.periodic import LEAST_WORDS, PERIODS, collapse_runs, find_runs
from tillmatch.llm.personal_data import KINDS, LABELS, Field, find_personal_data, pattern_spans
from tillmatch.llm.ranked_search import RANKED_DOCUMENTS_SQL, search_documents, search_documents_job

DOCUMENTS = "doc_id long, text string, score long, rank string"
ITEMS = "item_id long, text string"


def terms_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top):
    texts = [(i, terms_of(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holders = Counter(term for _, t in texts for term in set(t))
    wanted = {}
    for item, text in dict.fromkeys(items):
        if item is not None:
            wanted.setdefault(item, []).extend(terms_of(text))
    for item, terms in wanted.items():
        found = []
        for doc, text in texts:
            m, has = 75 + 25 * len(text) * n_docs // max(n_terms, 1), Counter(text)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * has[t] // (1000 * has[t] + 12 * m)) for t in terms if has[t])
            if score > 0:
                found.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("postings", [1, 60, 1 << 20])
def test_search_finds_the_best(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    rng = random.Random(postings)
    words = [f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(4000)] + ["Ünd", "été"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, docs[3][1]), (3, docs[3][1]), (None, docs[4][1]), (204, "W1 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)]
    items += [items[0], (1, "w1 w1 w2"), (None, "w1"), (90, None), (91, "nowhere")]
    frame = spark.createDataFrame([(*d, 1, "clash") for d in docs], DOCUMENTS).repartition(3)
    frame = frame.withColumnRenamed("rank", "bytes")
    for block_bytes in (1 << 20, 300):
        got = search_documents(frame, spark.createDataFrame(items, ITEMS), 7, block_bytes).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_search(docs, items, 7)))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 0, "")], DOCUMENTS), spark.createDataFrame([(1, "a")], ITEMS)
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_search_equals_its_reference_query(spark, odd_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(odd_dir, table)}.parquet'")
    got = sorted(map(tuple, search_documents_job(spark, odd_dir).collect()))
    assert got == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def plain_runs(words):
    """Every stretch that agrees with itself some words on, kept if it has no smaller period."""
    found = {}
    for period in range(1, len(words) // PERIODS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(LEAST_WORDS, PERIODS * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(rng):
    size = rng.choice([0, 1, 5, 6, 7, 20, 60, 150])
    words = rng.choices(["a", "b", "cé", "D", "e"][:rng.randint(1, 5)], k=size)
    if size > 8:
        start = rng.randrange(size)
        period = rng.randint(1, (size - start) // 3 + 1)
        words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
        words[rng.randrange(size)] = rng.choice(["a", "z"])
    return words


def test_runs_in_many_texts_at_once():
    rng = random.Random(4)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 6))]
        number = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        start, end, period = find_runs(np.array([number[w] for t in texts for w in t], np.int64), np.array(list(map(len, texts))))
        want, first = [], 0
        for text in texts:
            want += [(first + s, first + s + n, p) for s, n, p in plain_runs(text)]
            first += len(text) + 1
        assert list(zip(start.tolist(), end.tolist(), period.tolist())) == sorted(want, key=lambda r: (r[0], r[2]))


def test_runs_collapse(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t ", "la " * 50_000, *(f" {'  '.join(repetitive(rng))}\n" for _ in range(60))]
    texts.append(texts[-1])
    frame = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], DOCUMENTS).withColumnRenamed("rank", "runs")
    got = {row.doc_id: row for row in collapse_runs(frame).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if i != 3 else [(0, 50_000, 1)]
        assert [tuple(r) for r in got[i].runs] == runs
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (got[i].longest and tuple(got[i].longest)) == best
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed.decode() == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert collapse_runs(frame.limit(0)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(part) < 256 for part in found.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["ab1.@ -_", "0123456789. -+()", "12.@a", "1 -2", "+123 ().-9"]), k=rng.randint(0, 40)))
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text)
                      if valid(kind, m[0]))
        assert pattern_spans(text) == want, text


def test_patterns_read_long_texts_once():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+" * 300_000, "+1" + "(" * 300_000):
        assert len(pattern_spans(text)) < 40_000


def test_messages_are_exact_without_loops():
    random_ = np.random.default_rng(0)
    field, own = Field(), random_.normal(size=(5, LABELS))
    field.pairs = random_.normal(size=field.pairs.shape)
    edges = np.array([[0, 1, 0], [1, 2, 2], [1, 3, 2], [3, 4, 0]])
    exact = np.zeros((5, LABELS))
    for labels in itertools.product(range(LABELS), repeat=5):
        score = sum(own[i, label] for i, label in enumerate(labels)) + sum(field.pairs[k, labels[a], labels[b]] for a, b, k in edges)
        exact[range(5), labels] += math.exp(score)
    assert np.allclose(field.beliefs(own, edges, 200), exact / exact.sum(1, keepdims=True), atol=1e-5)


def test_repeated_numbers_are_found_without_their_prefix(spark):
    """The numbers and addresses here are made up for the test."""
    rng = random.Random(1)

    def number():
        return f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = []
    for i in range(400):
        known = f"+1 {number()}"
        texts.append(f"on page {rng.randint(1, 99)} of 2024 {rng.choice('abcd')} {known} or x{i}@mail.example.com, again {known}")
    texts += [f"{rng.randint(1000, 9999)} pieces in {rng.randint(1900, 2030)}" for _ in range(200)]
    phone = number()
    more = [f"call +1 {phone} today; later only {phone[6:]} was written", "12 of 1950 pieces", None, "", "7 " * 20_000]
    rows = [(i, t, 0, "clash") for i, t in enumerate([*texts, *more])]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    found = [[more[0][s.start:s.end] for s in got[len(texts)].spans]]
    assert found == [[f"+1 {phone}", phone[6:]]]
    assert all(not got[len(texts) + i].spans for i in range(1, 5))
    assert all(set(r.certain) <= set(r.spans) for r in got.values())


def test_personal_data_in_an_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], DOCUMENTS)).count() == 0
