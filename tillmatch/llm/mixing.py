"""Mix sources to target weights: a token budget flows down a tree of domains, languages and sources.

Every node splits its budget among its children by weight.  A child can't take more than its texts repeated
``max_epochs`` times; what it leaves goes to its siblings by weight, and only what a whole family can't take goes back
to the siblings of its parent.  Each source then gives whole epochs of its texts and, for the rest of its budget, the
first texts of one more epoch in an order drawn from the seed.

All of it is DataFrame work.  The split is a window over one row per tree node; the last epoch is cut through sums
over ranges of a hash, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmatch.llm.documents import text_key, read_documents, small
from tillmatch.session import cut_lineage

LEVELS = ("domain", "lang", "source")
Weights = Mapping[str, Mapping[str | None, float]]
# The hash that orders an epoch is cut into 2**16 ranges; only texts in the range where a budget ends are sorted.
RANGE_BITS = 16

# Production mix: half as many tokens as the corpus has, mostly running prose, with smaller languages lifted.  None
# weighs each language that has no weight of its own, and texts whose language nobody named.
SHARE = 0.5
WEIGHTS: Weights = {
    "domain": {"prose": 0.9, "tables": 0.1},
    "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15, None: 0.05},
}


def words(text: Column) -> Column:
    """Size of a text, in words between whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def layout_domain(text: Column) -> Column:
    """``tables`` for texts with cells set apart by bars, else ``prose``."""
    return F.when(F.coalesce(F.contains(text, F.lit(" | ")), F.lit(False)), "tables").otherwise("prose")


def _weight(level: str, weights: Weights) -> Column:
    """Weight of a node's name: as given, else the one given for None or 0; 1 where a level has no weights."""
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    other = F.lit(float(given.get(None, 0)))
    named = [F.lit(x) for name, weight in given.items() if name is not None for x in (name, float(weight))]
    if not named:
        return other
    return F.coalesce(F.element_at(F.create_map(*named), F.coalesce(F.col(level), F.lit(""))), other)


def leaf_budgets(leaves: DataFrame, total: float, weights: Weights,
                 max_epochs: float) -> DataFrame:
    """Tokens that each leaf gives to the mix.

    ``leaves`` has domain, lang, source and their ``tokens``.  The column ``budget`` sums to ``total`` unless the
    leaves of weight above 0 can't give that much together.
    """
    # what a family can take in all, from the leaves up; branches of weight 0 take nothing
    family = leaves.select(*LEVELS, (F.col("tokens") * F.lit(float(max_epochs))).alias("room"))
    families: list[DataFrame] = []
    for depth in range(len(LEVELS), 0, -1):
        family = (family.groupBy(*LEVELS[:depth]).agg(F.sum("room").alias("room"))
                  .withColumn("weight", _weight(LEVELS[depth - 1], weights))
                  .withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)))
        families.insert(0, family)
    budgets = families[0].select(F.lit(float(total)).alias("parent"), "*")
    for depth in range(1, len(LEVELS) + 1):
        siblings = Window.partitionBy(*LEVELS[:depth - 1])
        # children fill up in the order of room for their weight; those that do leave the rest to the others
        order = siblings.orderBy(F.try_divide("room", "weight").asc_nulls_first(), LEVELS[depth - 1])
        filled_before = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room")
        weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        share = F.try_divide((F.col("parent") - filled_before) * F.col("weight"), weight_left)
        budgets = budgets.withColumn("full", (F.col("weight") <= 0) | (F.col("room") <= share))
        filled = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.try_divide((F.col("parent") - filled) * F.col("weight"), open_weight)
        budgets = budgets.select(*LEVELS[:depth], F.when(F.col("full"), F.col("room")).otherwise(share).alias("parent"))
        if depth < len(LEVELS):
            budgets = _join_nodes(families[depth], budgets, LEVELS[:depth])
    return budgets.withColumnRenamed("parent", "budget")


def _join_nodes(rows: DataFrame, nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Join tree nodes to rows by their names, of which any may be null."""
    named = nodes.withColumnsRenamed({c: f"node_{c}" for c in levels})
    same = [F.col(c).eqNullSafe(F.col(f"node_{c}")) for c in levels]
    return rows.join(named, reduce(Column.__and__, same)).drop(*[f"node_{c}" for c in levels])


def _place(seed: int) -> Column:
    """Where a text stands in the last epoch of its source, from 0 to 2**63; each epoch has an order of its own."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed), "epochs"), 1)


def epoch_plan(sizes: DataFrame, share: float, weights: Weights, max_epochs: float,
               seed: int) -> DataFrame:
    """For each leaf, its number of whole ``epochs`` and the ``last_place`` that still belongs to one more."""
    leaves = cut_lineage(sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    budgets = _join_nodes(leaves, leaf_budgets(leaves, total, weights, max_epochs), LEVELS)
    epochs = F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9)
    plan = cut_lineage(budgets.withColumn("epochs", epochs)
                       .select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")))
    placed = _join_nodes(sizes, plan.where("rest >= 1"), LEVELS).withColumn("place", _place(seed))
    placed = placed.withColumn("part", F.shiftright("place", 63 - RANGE_BITS))
    leaf_parts = Window.partitionBy(*LEVELS).orderBy("part")
    ends = (placed.groupBy(*LEVELS, "part", "rest").agg(F.sum("tokens").alias("tokens"))
            .withColumn("before", F.sum("tokens").over(leaf_parts) - F.col("tokens"))
            .where("before < rest AND before + tokens >= rest")
            .select(*LEVELS, F.col("part").alias("last_part"), "before"))
    in_part = Window.partitionBy(*LEVELS).orderBy("place")
    cut = (_join_nodes(placed, ends, LEVELS).where("part = last_part")
           .withColumn("sum", F.col("before") + F.sum("tokens").over(in_part))
           .where("sum - tokens / 2 <= rest").groupBy(*LEVELS).agg(F.max("place").alias("cut")))
    # where the first text of the range doesn't fit, the epoch ends with the range before
    ends = ends.select(*LEVELS, (F.shiftleft("last_part", 63 - RANGE_BITS) - 1).alias("end"))
    ends = ends.unionAll(cut).groupBy(*LEVELS).agg(F.max("end").alias("last_place"))
    whole = plan.select(*LEVELS, "epochs", F.lit(-1).cast("long").alias("last_place"))
    return cut_lineage(whole.unionAll(_join_nodes(ends, plan.select(*LEVELS, "epochs"), LEVELS)
                                      .select(*LEVELS, "epochs", "last_place"))
                       .groupBy(*LEVELS, "epochs").agg(F.max("last_place").alias("last_place")))


def mix_sources(docs: DataFrame, share: float = SHARE, weights: Weights = WEIGHTS,
                max_epochs: float = 4, seed: int = 0, domain: Column | None = None, with_texts: bool = True) -> DataFrame:
    """Documents of the mix, with the number of ``copies`` that each gives to it.

    ``share`` is the mix's size against that of all documents, in words.  ``weights`` maps a level (domain, lang,
    source) to the weights of its names: each name left out gets the weight given for None, or else nothing, and
    where a level has no weights, all names of a family weigh the same.  A null name counts as the empty name.
    ``domain`` is an expression over ``docs``, by default the layout of the text.  The result has the columns of
    ``docs``, or only doc_id, lang and source without ``with_texts``, then domain, tokens and copies, which replace
    columns of these names.  The text in which a source's budget ends is part of the mix if at least half of it fits.
    Rows that repeat both id and text get the same number of copies.
    Texts without words have no size: they come with the whole epochs of their source and may come with its last one.
    """
    measured = docs.withColumns({"domain": layout_domain(F.col("text")) if domain is None else domain,
                                 "tokens": words(F.col("text"))})
    sizes = measured.select("doc_id", text_key().alias("text_key"), *LEVELS, "tokens")
    sizes = cut_lineage(sizes)
    plan = epoch_plan(sizes, share, weights, max_epochs, seed)
    if with_texts:
        kept = [c for c in measured.columns if c.lower() not in {*LEVELS, "copies", "doc_id", "tokens"}]
        rows = measured.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "doc_id",
                               text_key().alias("text_key"), *LEVELS, "tokens")
    else:
        rows = sizes
    copies = (F.col("epochs") + (_place(seed) <= F.col("last_place")).cast("int")).cast("int").alias("copies")
    mixed = _join_nodes(rows, small(plan.where("epochs > 0 OR last_place >= 0")), LEVELS)
    return mixed.select("doc_id", *(["row.*"] if with_texts else []), *LEVELS, "tokens", copies).where("copies > 0")


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production mix of all documents: which ones it takes, and how often."""
    return mix_sources(read_documents(spark, base_dir), with_texts=False)
