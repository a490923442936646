"""Fixity audit of web archive replicas with Merkle trees.

Records are hashed where they lie; hashes of records that start in the same
range of a file, in order of their offset, are hashed again, range by range up
to one root per file.  Two replicas are compared from the roots down, following
only branches whose hashes differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.llm.tables import stored


def warc_records(pages: DataFrame, per_file: int = 10_000, id_col: str = "page_id", url_col: str = "url",
                 body_col: str = "html") -> DataFrame:
    """Pages as WARC response records laid out in files: (warc_file, record_offset, record_id, record).

    Pages are dealt over files by hash, about ``per_file`` in each.  Null urls
    and bodies are written as empty.
    """
    files = max(1, -(-pages.count() // per_file))
    body = F.coalesce(F.col(body_col), F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(files)).alias("warc_file"), F.col(id_col).alias("record_id"),
        F.encode(F.concat(head, body, F.lit("\r\n\r\n")), "UTF-8").alias("record"))
    before = Window.partitionBy("warc_file").orderBy("record_id", F.xxhash64("record")).rowsBetween(
        Window.unboundedPreceding, -1)
    return records.select("warc_file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias(
        "record_offset"), "record_id", "record")


def _digest(values: Column) -> Column:
    return F.unhex(F.sha2(values, 256))


def merkle_tree(records: DataFrame, span: int = 1 << 18, fan_out: int = 16, levels: int = 6) -> DataFrame:
    """All nodes of the trees of all files: (warc_file, level, place, digest, record_id).

    Level 0 holds the records, with their offset as place.  At level 1 a place
    covers ``span`` bytes, and ``fan_out`` times more at each further level; the
    last level has one root per file.  A group holds only digests of records in
    one range of bytes, so its size is bounded.
    """
    leaves = records.select("warc_file", F.lit(0).alias("level"), F.col("record_offset").alias("place"),
                            _digest(F.coalesce("record", F.lit(b""))).alias("digest"), "record_id")
    nodes = [stored(leaves, "fixity-records")]
    for level in range(1, levels + 1):
        width = span if level == 1 else fan_out
        place = F.lit(0).cast("long") if level == levels else F.floor(F.col("place") / width)
        own = F.col("place").cast("string").cast("binary")  # a moved record changes the range it lies in
        ordered = F.sort_array(F.collect_list(F.struct("place", F.concat(own, F.lit(b":"), "digest").alias("d"))))
        joined = F.unhex(F.array_join(F.transform(ordered, lambda x: F.hex(x["d"])), ""))
        nodes.append(nodes[-1].groupBy("warc_file", place.alias("up")).agg(_digest(joined).alias("digest")).select(
            "warc_file", F.lit(level).alias("level"), F.col("up").alias("place"), "digest",
            F.lit(None).cast(records.schema["record_id"].dataType).alias("record_id")))
    return stored(reduce(DataFrame.unionByName, nodes), "fixity-tree")


def audit(tree: DataFrame, replica: DataFrame, span: int = 1 << 18, fan_out: int = 16, levels: int = 6) -> DataFrame:
    """Where a replica differs: (warc_file, record_offset, record_id, status).

    The status of a record is ``changed``, ``missing`` (not in the replica) or
    ``unexpected`` (only there).  Equal roots end the comparison of a file at
    once; two empty trees give no rows.  Both trees need the same shape.
    """
    suspects = None
    for level in range(levels, -1, -1):
        sides = [side.where(F.col("level") == level).select("warc_file", "place", "digest", "record_id")
                 for side in (tree, replica)]
        if suspects is not None:  # only children of branches that differ
            width = span if level == 0 else fan_out
            up = F.lit(0).cast("long") if level == levels - 1 else F.floor(F.col("place") / width)
            sides = [side.withColumn("up", up).join(suspects, ["warc_file", "up"], "left_semi").drop("up") for side in sides]
        a, b = (side.alias(name) for side, name in zip(sides, "ab", strict=True))
        same_place = F.col("a.warc_file").eqNullSafe(F.col("b.warc_file")) & (F.col("a.place") == F.col("b.place"))
        differ = a.join(b, same_place, "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select(
            F.coalesce("a.warc_file", "b.warc_file").alias("warc_file"), F.coalesce("a.place", "b.place").alias("up"),
            F.coalesce("a.record_id", "b.record_id").alias("record_id"),
            F.when(F.col("a.digest").isNull(), "unexpected").when(F.col("b.digest").isNull(), "missing")
            .otherwise("changed").alias("status"))
        suspects = differ if level == 0 else stored(differ.select("warc_file", "up"), "fixity-branches")
    return suspects.withColumnRenamed("up", "record_offset")
