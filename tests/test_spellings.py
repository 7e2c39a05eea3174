"""Groups of spellings against a comparison of all pairs in plain Python."""

import random
import re
from collections import Counter

from tillmatch.plans.spellings import group_name_spellings
from tillmatch.sources.tables import Tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def grouped(names):
    lines = Counter(key for name in names if name is not None and (key := "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())))
    order = sorted(lines, key=lambda k: (-lines[k], k.encode()))
    lead = {}
    for i, key in enumerate(order):
        digits = re.sub(r"\D", "", key)
        parent = next((o for o in order[:i] if abs(len(o) - len(key)) <= 2 and re.sub(r"\D", "", o) == digits
                       and distance(o, key) <= min(2, max(len(o), len(key)) // 4)), None)
        lead[key] = key if parent is None else lead[parent]
    total = Counter()
    for key, n in lines.items():
        total[lead[key]] += n
    return {(key, n, lead[key], total[lead[key]]) for key, n in lines.items()}


def test_made_up_misspellings(spark):
    """The names are made up: short and long words with up to three random changes."""
    rng = random.Random(5)
    names = [None, "", "--", "Urea 50", "urea50", "UREA-50", "urea 05", "é" * 9, "é" * 8, "x" * 300, "x" * 299]
    for word in ("za", "urea", "phonska", "kompos 50 kg", "tunas raya 16 16 16"):
        for _ in range(60):
            text = list(word)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = rng.choice(["", "a", "k", "5"])
                text = text or ["a"]
            names.append("".join(text))
    got = group_name_spellings(spark.createDataFrame([(n,) for n in names], "product_name string")).collect()
    want = grouped(names)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len({r.group_key for r in got}) < len(got) / 2


def test_names_of_the_tables(spark, sf_small):
    names = Tables(spark, sf_small).pos_names(["product_name"])
    assert {tuple(r) for r in group_name_spellings(names).collect()} == grouped([r.product_name for r in names.collect()])
