"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidate pairs come from fuzzy hashing with the binary Golay code: its 4096
codewords lie so that every 23-bit word is within three bits of exactly one.
Words that differ in one bit therefore share a codeword once one of the two
also looks up its neighbours, which gives it one to six keys.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.llm.components import connected_components
from staystar.llm.tables import stored, unused

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of the three parts of a fingerprint
MAX_BITS = 2  # the most differing bits for which one segment of three is sure to be equal


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text, unsigned; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, total, 1 << 18):  # bounds the memory that a very long text takes
        part = words[at:min(at + (1 << 18), total) + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """Column form of ``fingerprint_of``, as a signed long."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words_per_shingle) for t in texts], "u8").view("i8"))

    return simhash(text)


def _syndrome(word: np.ndarray) -> np.ndarray:
    rest = word.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = rest ^ (((rest >> bit) & 1) * (GENERATOR << (bit - 11)))
    return rest


@cache
def _errors() -> np.ndarray:
    """For each syndrome the one pattern of up to three wrong bits that causes it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def codeword(word: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the Golay codeword nearest to each 23-bit word."""
    return (word ^ _errors()[_syndrome(word)]) >> 11


def _keys(fingerprints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """A home key and the distinct lookup keys of each fingerprint for each pair of segments.

    One segment of three is equal if two bits differ; the next segment then
    differs in one bit at most.  A key is the equal segment and a codeword of
    the next one.
    """
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    home, lookups = [], []
    for i in range(3):
        base = (i << 34) | (parts[i] << 12)
        following, width = parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        near = np.stack([following, *(following ^ (1 << b) for b in range(width))], axis=1)
        found = np.sort(codeword(near), axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        home.append(base | codeword(following))
        lookups.append(np.where(new, base[:, None] | found, -1))
    found = np.concatenate(lookups, axis=1)
    return np.stack(home, axis=1), [row[row >= 0] for row in found]


@F.pandas_udf(T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("home", "lookup")]))
def _segment_keys(fingerprints: pd.Series) -> pd.DataFrame:
    home, lookup = _keys(fingerprints.to_numpy("i8").view("u8"))
    return pd.DataFrame({"home": list(home), "lookup": lookup})


def links(fingerprints: DataFrame, crowd: int = 50) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints with two or fewer differing bits.

    A key with more than ``crowd`` home entries, as near copies of one text
    make it, isn't joined with itself.  Its fingerprints meet through the words
    one bit away from them instead: two of them differ in two bits or fewer
    exactly if they share such a word, so an edge from each to the smallest
    that shares it connects the same ones with 65 rows each.
    """
    keyed = stored(fingerprints.select("fingerprint", _segment_keys("fingerprint").alias("k")), "simhash-keys")
    home = keyed.select(F.col("fingerprint").alias("a"), F.explode("k.home").alias("key"))
    lookup = keyed.select(F.col("fingerprint").alias("b"), F.explode("k.lookup").alias("key"))
    crowded = stored(home.groupBy("key").count().where(F.col("count") > crowd).select("key"), "simhash-crowds")
    pairs = (home.join(crowded, "key", "left_anti").join(lookup, "key")
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    within = lookup.join(crowded, "key", "left_semi").select(F.col("b").alias("fingerprint")).distinct()
    flips = F.array(*[F.lit(f) for f in (0, *(1 << b for b in range(63)), -(1 << 63))])
    near = within.select("fingerprint", F.explode(
        F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f.cast("long")))).alias("middle"))
    lowest = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = near.join(lowest, "middle").where(F.col("fingerprint") != F.col("a"))
    return pairs.unionByName(met.select("a", F.col("fingerprint").alias("b")))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and group: (doc_id, fingerprint, component_id).

    Two documents are linked if their fingerprints differ in two or
    fewer bits; a group is all that links reach, named by its smallest id.
    Equal fingerprints are merged before anything is compared.  A null text
    counts as empty, and all texts without words are copies of each other.
    Rows with an id that repeats keep one row each; rows without an id are
    grouped too but never name a group.  An empty table gives an empty result.
    """
    return _grouped(docs, words_per_shingle, id_col, text_col).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups with ``text_hash`` and ``component``, which tell apart rows and groups that share an id."""
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                fingerprint(F.col(text_col), words_per_shingle).alias("fingerprint")), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    found = connected_components(links(distinct.select("fingerprint")))
    placed = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(named, "component").select("fingerprint", "component", "component_id"), "simhash-groups")
    return marked.join(groups, "fingerprint")


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def first_of_each_group(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one that names it.

    Different texts under one ``doc_id`` are different documents.  Rows without
    a ``doc_id`` can't be told apart and all stay.
    """
    first = (_grouped(docs, words_per_shingle).where(F.col("doc_id") == F.col("component_id"))
             .groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first"))
    turn, mark = unused(docs, "turn"), unused(docs, "mark")
    marked = docs.withColumn(mark, F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")))
    order = Window.partitionBy(mark).orderBy(F.length("text"))
    one = (marked.join(first, F.col(mark) == first["first"], "left_semi")
           .withColumn(turn, F.row_number().over(order)).where(F.col(turn) == 1))
    return one.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
