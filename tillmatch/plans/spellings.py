"""Group misspellings of product names under their commonest spelling, without a catalog.

Names are compared by their compact keys.  Two keys are spellings of one name if
their digits agree and few letters differ.  If a key of n segments differs from
another in fewer than n places, one segment is intact and sits at most that many
places away.  So each key goes to the segments it consists of and to all
segments that a longer or equal key may share, and only keys that meet there are
compared.  Each key then follows its commonest neighbour, that one its own, and
so on up to a key that no commoner one is close to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.text import compact_key
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables

# Edits that two spellings may differ by, and the length that the longer one needs for each edit.
MAX_EDITS = 2
LENGTH_PER_EDIT = 4


def allowed_edits(longer: Column) -> Column:
    return F.least(F.lit(MAX_EDITS), F.floor(longer / LENGTH_PER_EDIT).cast("int"))


def segment_key(digits: Column, length: Column, edits: int, segment: int, text: Column) -> Column:
    return F.xxhash64(digits, length, F.lit(edits), F.lit(segment), text)


def bounds(length: Column, edits: int, segment: int) -> tuple[Column, Column]:
    """Start, from 0, and size of a segment of a key that is cut into one segment more than ``edits``."""
    start, end = (F.floor(length * i / (edits + 1)).cast("int") for i in (segment, segment + 1))
    return start, end - start


def own_segments(keys: DataFrame) -> DataFrame:
    """Each key under the segments it consists of, for every number of edits that a longer key may allow it."""
    length, places = F.length("name_key"), []
    for edits in range(1, MAX_EDITS + 1):
        for segment in range(edits + 1):
            start, size = bounds(length, edits, segment)
            places.append(segment_key(F.col("_digits"), length, edits, segment, F.substring("name_key", start + 1, size)))
    return keys.select("name_key", "lines", F.explode(F.array_distinct(F.array(*places))).alias("_segment"))


def shared_segments(keys: DataFrame) -> DataFrame:
    """Each key under the segments that it may share with keys of its own length or shorter ones."""
    length, parts = F.length("name_key"), []
    for edits in range(1, MAX_EDITS + 1):
        places = []
        for shorter in range(edits + 1):
            other = length - shorter
            for segment in range(edits + 1):
                start, size = bounds(other, edits, segment)
                for shift in range(-edits, edits + 1):
                    at = start + shift
                    fits = (at >= 0) & (at + size <= length)
                    places.append(F.when(fits, segment_key(F.col("_digits"), other, edits, segment,
                                                           F.substring("name_key", at + 1, size))))
        own = keys.where(allowed_edits(length) == edits)
        parts.append(own.select("name_key", "lines", F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("_segment")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionAll(part)
    return both


def close_keys(keys: DataFrame) -> DataFrame:
    """Pairs of different keys that are spellings of one name, as a struct ``low`` that follows ``high``; pairs may repeat."""
    def ranked(side: DataFrame, name: str) -> DataFrame:
        # sorts the commonest key first, then the smaller text
        return side.select("_segment", F.struct((-F.col("lines")).alias("order"), "name_key").alias(name))

    met = ranked(shared_segments(keys), "a").join(ranked(own_segments(keys), "b"), "_segment").where("a.name_key <> b.name_key")
    edits = allowed_edits(F.length("a.name_key"))
    near = F.levenshtein("a.name_key", "b.name_key", MAX_EDITS).between(0, edits)
    return met.where(near).select(F.greatest("a", "b").alias("low"), F.least("a", "b").alias("high"))


def topmost(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` of each ``name_key`` to a key without one; each pass doubles the steps taken."""
    while True:
        following = parents.select(F.col("name_key").alias("parent"), F.col("parent").alias("_next"))
        stepped = cut_lineage(parents.join(following, "parent", "left").select(
            "name_key", F.coalesce("_next", "parent").alias("parent"), F.col("_next").isNotNull().alias("_moved")))
        parents = stepped.drop("_moved")
        if stepped.where("_moved").isEmpty():
            return parents


def group_name_spellings(pos_names: DataFrame) -> DataFrame:
    """One row per compact key of a product name: its lines, the key that leads its group, and the lines of the group.

    Null names and names without letters and digits are left out.
    """
    counted = pos_names.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(F.count("*").alias("_n"))
    keys = counted.groupBy(compact_key("product_name").alias("name_key")).agg(F.sum("_n").alias("lines")).where("name_key <> ''")
    keys = cut_lineage(keys)
    pairs = close_keys(keys.withColumn("_digits", F.regexp_replace("name_key", r"\P{Nd}", "")))
    parents = cut_lineage(pairs.groupBy(F.col("low.name_key").alias("name_key")).agg(F.min("high").alias("_high"))
                          .select("name_key", F.col("_high.name_key").alias("parent")))
    grouped = cut_lineage(keys.join(topmost(parents), "name_key", "left").select(
        "name_key", "lines", F.coalesce("parent", "name_key").alias("group_key")))
    totals = grouped.groupBy("group_key").agg(F.sum("lines").alias("group_lines"))
    return grouped.join(totals, "group_key").select("name_key", "lines", "group_key", "group_lines")


def group_name_spellings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_name_spellings(Tables(spark, base_dir).pos_names(["product_name"]))
