"""Type 2 slowly changing dimension history.

Two ways to build the same history:

* ``scd2_merge`` is one snapshot step (timestamp strategy): it merges the
  current state of every key into the stored history.  A new key opens a
  version at its ``updated_at``; a later ``updated_at`` closes the open
  version at that time and opens a new one; otherwise nothing changes.
  Attributes are never compared.  With ``close_missing`` an open key absent
  from the current state is closed at ``as_of``.
* ``scd2_history`` builds the history that repeated merges would leave
  after loading batches 1..n in order, in one pass, from observations that
  carry their batch number.

History columns: the key, the attribute columns, ``valid_from`` and
``valid_to`` (NULL while a version is open).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.functions.parsing import version_key
from staystar.operators.ranking import asc_nulls_last, latest_per_key


def empty_history(current: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """A history with no versions and the columns that ``current`` implies."""
    return (current.select(key, *attributes,
                           F.col("updated_at").alias("valid_from"),
                           F.col("updated_at").alias("valid_to"))
            .limit(0))


def scd2_merge(history: DataFrame, current: DataFrame, key: str, attributes: Sequence[str],
               as_of: Column | None = None, close_missing: bool = False) -> DataFrame:
    """Merge one load's current state (one row per key with ``updated_at``) into ``history``.

    Closed versions pass through untouched; only open versions are joined
    with the current state, on the key.
    """
    cols = [key, *attributes, "valid_from", "valid_to"]
    closed = history.where(F.col("valid_to").isNotNull()).select(*cols)
    open_ = history.where(F.col("valid_to").isNull()).select(
        key, *[F.col(a).alias(f"_h_{a}") for a in attributes], F.col("valid_from").alias("_h_from"))
    cur = current.select(key, *[F.col(a).alias(f"_c_{a}") for a in attributes],
                         F.col("updated_at").alias("_c_at"))
    j = open_.join(cur, key, "full_outer")

    has_open = F.col("_h_from").isNotNull()
    has_cur = F.col("_c_at").isNotNull()
    newer = has_open & has_cur & (F.col("_c_at") > F.col("_h_from"))

    # The open version, possibly closed now.
    if close_missing:
        if as_of is None:
            raise ValueError("close_missing needs an as_of time")
        end = F.when(newer, F.col("_c_at")).when(has_open & ~has_cur, as_of.cast("timestamp_ntz"))
    else:
        end = F.when(newer, F.col("_c_at"))
    kept = j.where(has_open).select(
        key, *[F.col(f"_h_{a}").alias(a) for a in attributes],
        F.col("_h_from").alias("valid_from"), end.cast("timestamp_ntz").alias("valid_to"))
    # A version opened by this load: for a new key, or after closing a stale one.
    opened = j.where(has_cur & (~has_open | newer)).select(
        key, *[F.col(f"_c_{a}").alias(a) for a in attributes],
        F.col("_c_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(kept).unionByName(opened)


def scd2_history(observations: DataFrame, key: str, attributes: Sequence[str],
                 batch: str = "file_order") -> DataFrame:
    """History left by merging each batch's cumulative current state in batch order.

    ``observations`` are the rows the current state would be computed from
    right after their own batch was loaded (already filtered to rows with a
    key and an ``updated_at``).  With cumulative loads, the current
    ``updated_at`` of a key after batch k is the running maximum, so batch k
    opens a version exactly when its latest row is later than every earlier
    batch's latest row; the version takes that row's attributes and is
    closed by the next opened version.

    Skew: the per-(key, batch) top-1 is a window-group limit, reduced
    map-side before its shuffle; the per-key window then sees at most one
    row per batch.
    """
    per_batch = latest_per_key(observations, [key, batch],
                               [F.col("updated_at").desc(), *asc_nulls_last(attributes)])
    by_key = Window.partitionBy(key).orderBy(batch)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    opened = (per_batch
              .withColumn("_prev_max", F.max("updated_at").over(earlier))
              .where(F.col("_prev_max").isNull() | (F.col("updated_at") > F.col("_prev_max"))))
    return (opened
            .withColumn("valid_to", F.lead("updated_at").over(by_key))
            .select(key, *attributes, F.col("updated_at").alias("valid_from"),
                    F.col("valid_to").cast("timestamp_ntz")))


def with_version_id(history: DataFrame, key: str, id_name: str) -> DataFrame:
    """Prefix the history with its surrogate id, MD5 of key '|' valid_from."""
    return history.select(version_key(key, "valid_from").alias(id_name), *history.columns)
