"""Periods in UTC and denylist terms with groups."""

from pyspark.sql import functions as F
from tillmatch.operators.patterns import any_match_expr


def test_back_references_stay_within_their_term(spark):
    texts = spark.createDataFrame([("xx",), ("ab",), ("q",)], "t string")
    assert [r[0] for r in texts.select(any_match_expr(F.col("t"), ["(a)b", r"(x)\1"])).collect()] == [True, True, False]
