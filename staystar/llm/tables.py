"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staystar.session import new_workspace, publish, shared_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder: lineage is cut and nothing is computed again."""
    return publish(df, f"{new_workspace(df.sparkSession, purpose)}/table")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint, for the small state that a loop carries along."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def marked(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name``: false where ``doc_id`` is surely not in ``ids``, else most likely true.

    The ids set bits in a map of at most 8 MB, whatever their number.  Rows with long
    texts that it rules out needn't be shuffled for a join.
    """
    def place(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1 << 26))

    bits = (ids.select(place("doc_id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")))
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place("doc_id")) == F.col("_bucket"), "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias(name))


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``; hardly any others are shuffled."""
    return marked(rows, ids, "_likely").where("_likely").drop("_likely").join(ids, "doc_id", "left_semi")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``ids``; hardly any of them are shuffled."""
    found = marked(rows, ids, "_likely")
    sure, unsure = found.where("not _likely"), found.where("_likely")
    few = unsure.join(ids.hint("merge"), "doc_id", "left_anti")  # shuffled, few rows gather in few tasks
    return sure.unionByName(few).drop("_likely")


def content_key(text: Column) -> Column:
    """128 bits that stand for a text, so that copies are worked on once."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit("second")).alias("b"))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
