"""Positions and running totals over a distributed sort equal a plain Python sort."""

import random

from pyspark.sql import functions as F

from tillmatch.operators.ordering import running_total


def _rows(n, seed):
    rnd = random.Random(seed)
    # repeated keys, nulls and a hot key holding about a third of the rows
    out = []
    for i in range(n):
        k = 7 if rnd.random() < 0.33 else rnd.choice([None, 1, 2, 3, 50, -4])
        out.append((i, k, rnd.randint(0, 9)))
    return out


def _expected(rows, weighted):
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    total, out = 0, {}
    for r in ordered:
        out[r[0]] = total
        total += r[2] if weighted else 1
    return out


def test_positions_follow_the_order(spark):
    rows = _rows(5000, 1)
    df = spark.createDataFrame(rows, "id long, k int, w int").repartition(13)
    got = running_total(df, F.col("k"), F.col("id"))
    assert got.columns == ["id", "k", "w", "_pos"]
    assert {r.id: r._pos for r in got.collect()} == _expected(rows, weighted=False)


def test_weighted_running_total(spark):
    rows = _rows(3000, 2)
    df = spark.createDataFrame(rows, "id long, k int, w int").repartition(7)
    got = running_total(df, F.col("k"), F.col("id"), weight=F.col("w"), out_col="before")
    assert {r.id: r.before for r in got.collect()} == _expected(rows, weighted=True)


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "id long, k int, w int")
    assert running_total(empty, F.col("id")).count() == 0
    one = spark.createDataFrame([(5, None, 3)], "id long, k int, w int")
    assert [r._pos for r in running_total(one, F.col("k"), F.col("id")).collect()] == [0]
