"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import checkpointed


def known_labels(labels: DataFrame, label: str, usable: Column | None = None) -> DataFrame:
    """All labelled ids as (doc_id, y).

    An id with several labels takes the largest.  Rows without an id or a label
    are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    return known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("y"))


def label_sample(labels: DataFrame, label: str, limit: int, usable: Column | None = None) -> DataFrame:
    """Up to ``limit`` of the known labels: those with the lowest hash of the id, small enough to broadcast."""
    one = known_labels(labels, label, usable)
    return checkpointed(one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
