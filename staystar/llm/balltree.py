"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards of bounded size and queries into blocks.  Within
a shard a ball tree groups near vectors; the inner product of a query with
anything in a ball is at most that with its centre plus the query's length
times the radius.  Balls are searched from the highest bound down, until no
bound reaches a query's current kth score.  The first shard's kth scores are
shared, so the others start with them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.llm.tables import stored

LEAF = 128


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x), from x as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))


def usable(vector: Column) -> Column:
    """Not null, and no component null, infinite or not a number."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(wrong, F.lit(True))


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf: a ball is split where its two far-off members divide it, down to ``leaf`` rows."""
    leaves, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        own = vectors[rows]
        first = own[((own - own.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        second = own[((own - first) ** 2).sum(axis=1).argmax()]
        side = own @ (second - first)
        half = np.argpartition(side, len(rows) // 2)
        todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
    return leaves


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows here, best first; -inf where fewer reach its floor.

    All numbers are whole and far below 2^53, so products in double are exact.
    """
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    leaves = build_tree(vectors)
    centres = np.stack([vectors[rows].mean(axis=0) for rows in leaves])
    radii = np.array([np.sqrt(((vectors[r] - c) ** 2).sum(axis=1).max()) for r, c in zip(leaves, centres, strict=True)])
    lengths = np.sqrt((queries**2).sum(axis=1))
    bounds = queries @ centres.T + lengths[:, None] * radii + 1e-3  # more than rounding can take away
    for leaf in np.argsort(-bounds.max(axis=0), kind="stable"):
        open_ = np.flatnonzero(bounds[:, leaf] >= np.maximum(best[:, -1], floors))
        if not len(open_):
            continue
        rows = leaves[leaf]
        scores = queries[open_] @ vectors[rows].T
        scores[query_ids[open_][:, None] == ids[rows]] = -np.inf
        better = (scores >= best[open_, -1:]).any(axis=1)
        open_, scores = open_[better], scores[better]
        scores = np.concatenate([best[open_], scores], axis=1)
        names = np.concatenate([found[open_], np.broadcast_to(ids[rows], (len(open_), len(rows)))], axis=1)
        order = np.lexsort((names, -scores), axis=1)[:, :k]
        best[open_], found[open_] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    return best, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, per_shard: int = 20_000, per_block: int = 2_000,
          id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k rows with the highest inner product for each query: (query_id, rank, vec_id, score).

    Components are first made whole numbers, so scores are exact; ties go to
    the smaller id.  Every row but those with the query's own id is a candidate.
    Rows with unusable vectors, without an id or of another length than the
    most are left out; a query with fewer than k candidates gets fewer rows.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), whole_components(F.col(vector_col), scale).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("q"))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = stored(rows.where(F.size("v") == lengths["n"]), "search-vectors")
    shards = max(1, -(-rows.count() // per_shard))
    queries = stored(rows.where("q").select("id", "v"), "search-queries")
    blocks = max(1, -(-queries.count() // per_block))
    data = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("id", "v", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def look(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = left["id"].to_numpy()
        scores, found = search(np.stack(left["v"]).astype(float), ids, left["floor"].to_numpy(float),
                               np.stack(right["v"]).astype(float), right["id"].to_numpy(), k)
        real = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real].astype(np.int64)})

    def run(questions: DataFrame, part: DataFrame) -> DataFrame:
        return (questions.groupBy("block", "shard").cogroup(part.select("id", "v", "shard", every_block).groupBy("block", "shard"))
                .applyInPandas(look, "query_id long, vec_id long, score long"))

    low = F.lit(-float("inf"))
    first = stored(run(asked.select("*", F.lit(0).alias("shard"), low.alias("floor")), data.where("shard = 0")), "search-first")
    found = first
    if shards > 1:
        floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(f"n = {k}")
        rest = (asked.join(floors, asked["id"] == floors["query_id"], "left")
                .select("id", "v", "block", F.coalesce(F.col("least").cast("double"), low).alias("floor"),
                        F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard")))
        found = first.unionByName(run(rest, data.where("shard > 0")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
