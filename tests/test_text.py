"""Cleaning rules on hand-traced cases, including odd characters."""

import random

import pytest
from pyspark.sql import functions as F

from tillmatch.functions import text as T


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


CLEAN_CASES = [
    ("abc+c", "abc + c", "abc  c", "abc  c", None),
    ("12.9", "12.9", "129", None, None),
    ("100ml", "100 ml", "100 ml", None, None),
    ("4.5 - 3.6 - 2.1", "4.5x3.6x2.1", "45x36x21", None, "4.5x3.6x2.1"),
    ("NPK 16-16-16", "npk 16x16x16", "npk 16x16x16", "npk", "16x16x16"),
    ("16×16×16", "16x16x16", "16x16x16", None, "16x16x16"),
    ("NPK 15.15.15 @50kg", "npk 15x15x15 @ 50 kg", "npk 15x15x15  50 kg", "npk", "15x15x15"),
    ("NPK 15.15.15 50kg", "npk 15.15x15x50 kg", "npk 1515x15x50 kg", "npk", "15.15x15x50"),
    ("4,5-3,6-2,1", "4x5x3 , 6x2x1", "4x5x3  6x2x1", None, "4x5x3"),
    ("ZA(Petro)", "zapetro", "zapetro", "zapetro", None),
    ("KNO3+", "kno 3 + ", "kno 3  ", "kno", None),
    ("P.Tani", "p .tani", "p tani", "p tani", None),
    ("()", "", None, None, None),
]


@pytest.mark.parametrize("raw,clean,alnum,prefix,formula", CLEAN_CASES)
def test_fine_cleaning(spark, raw, clean, alnum, prefix, formula):
    df = spark.createDataFrame([(raw,)], "s string").select(T.clean_text("s").alias("c"))
    row = df.select(
        "c", T.alnum_text("c").alias("a"), T.name_prefix("c").alias("p"), T.extract_formula("c").alias("f")
    ).first()
    assert (row.c, row.a, row.p, row.f) == (clean, alnum, prefix, formula)


def test_blank_alnum_is_null(spark):
    # '-' leaves only spaces after the symbol is removed; white space collapses to one space
    assert run(spark, lambda c: T.alnum_text(T.clean_text(c)), ["-", "   ", "\t", "x"]) == [None, None, None, "x"]


def spaced(text, belongs, whole_runs=False):
    """Put a space on each side of every character that ``belongs``, or of every run of them."""
    out = []
    for i, c in enumerate(text):
        starts = belongs(c) and not (whole_runs and i and belongs(text[i - 1]))
        ends = belongs(c) and not (whole_runs and i + 1 < len(text) and belongs(text[i + 1]))
        out.append(" " * starts + c + " " * ends)
    return "".join(out)


def split_between(text, left, right):
    """Put a space wherever a character of ``left`` is followed by one of ``right``."""
    return "".join(c + " " * (i + 1 < len(text) and left(c) and right(text[i + 1])) for i, c in enumerate(text))


def number_ends(text, start):
    """Where a number from ``start`` may end, the longest choice of each of its parts first."""
    def run(i):
        while i < len(text) and text[i].isdecimal():
            i += 1
        return i

    for whole in range(run(start), start, -1):
        for point in (whole + 1, whole) if text[whole:whole + 1] == "." else (whole,):
            for comma in (point + 1, point) if text[point:point + 1] == "," else (point,):
                yield from range(run(comma), comma - 1, -1)


def gap_ends(text, start):
    end = start
    while end < len(text) and text[end] in "×x+,. |-":
        end += 1
    yield from range(end, start, -1)


def join_triples(text):
    """Write three numbers with gaps between them as AxBxC, from left to right."""
    out, i = "", 0
    while i < len(text):
        found = next(((a, b, c, d, e) for a in number_ends(text, i) for b in gap_ends(text, a) for c in number_ends(text, b)
                      for d in gap_ends(text, c) for e in number_ends(text, d)), None)
        if found:
            a, b, c, d, e = found
            out, i = f"{out}{text[i:a]}x{text[b:c]}x{text[d:e]}", e
        else:
            out, i = out + text[i], i + 1
    return out


def scanned(text):
    """The fine cleaning, character by character and without expressions."""
    def letter(c):
        return c.isascii() and c.isalpha()

    text = spaced(text.lower(), lambda c: c in "@-\"'")
    text = "".join(c for c in text if c not in "()")
    text = spaced(text, lambda c: not (c.isascii() and c.isalnum()) and c not in ".,+- ", whole_runs=True)
    text = spaced(text, lambda c: c in "+,")
    text = split_between(text, letter, lambda c: c == ".")
    text = split_between(text, letter, lambda c: c.isascii() and c.isdigit())
    text = join_triples(split_between(text, str.isdecimal, letter))
    return "".join(" " if c.isspace() else c for i, c in enumerate(text) if not (c.isspace() and i and text[i - 1].isspace()))


def test_fine_cleaning_equals_a_scan(spark):
    random.seed(5)
    alphabet = list("ab urea50KG-.,+@()'\"×x|") + ["\u00a0", "\u3000", "\t", "\x1c", "é", "５", "٣", "\n"]
    values = ["".join(random.choice(alphabet) for _ in range(random.randint(0, 25))) for _ in range(400)]
    values += ["urea\u00a050kg", "a\u3000b", "ZA\u00a0(Petro)  ", "NPK １６-１６-１６", "٣-٤-٥ npk"]
    # long runs of letters and digits, where a match could start inside a run
    pieces = ["a" * 40, "B" * 7, "1" * 30, "\u0663" * 5, ".", ",", "-", " x ", "+", "kg", "12.5", "3,"]
    values += ["".join(random.choice(pieces) for _ in range(random.randint(1, 30))) for _ in range(200)]
    got = run(spark, T.clean_text, values)
    assert got == [scanned(v) for v in values]


def test_coarse_cleaning(spark):
    assert run(spark, T.clean_text_coarse, ["Urea 50KG", "4,5-3,6-2,1"]) == [" urea 50 kg ", "4,5x3,6x2,1"]


def test_compact_key(spark):
    assert run(spark, T.compact_key, ["Urea-50 KG", "Ürea (5)", None]) == ["urea50kg", "ürea5", None]


def test_rewrite_rules(spark):
    rules = T.DEFAULT_REWRITE_RULES
    out = run(spark, lambda c: T.apply_rules(c, rules), ["250", "1234", "abc,.-()"])
    assert out == ["25 0", "12 34 ", "abc ,  .  -  (  ) "]


def test_flags(spark):
    df = spark.createDataFrame([("Urea 50",), ("Urea",), ("ürea",), ("",), ("a\tb",)], "s string")
    got = df.select(T.only_alnum_flag("s"), T.only_alpha_flag("s")).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, True), (False, False), (True, True), (False, False)]
