"""Training sets for the text classifiers: a bounded sample of the labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmatch.llm.documents import text_bytes


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> DataFrame:
    """Whole texts (``bytes``) with their ``label`` 0 or 1, at most ``per_class`` labelled rows of each.

    The rows come first in the order of a hash of ``doc_id``.  Held-out documents and rows without a label or an id are
    not learned from.  Texts may have any length, so measure them in tasks rather than collect them.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out).select("doc_id", F.col(label).cast("int").alias("label"))

    def first(value: int) -> DataFrame:
        return known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)

    chosen = first(0).unionAll(first(1)).distinct()
    return docs.select("doc_id", text_bytes().alias("bytes")).join(F.broadcast(chosen), "doc_id").select("label", "bytes")
