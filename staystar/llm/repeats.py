"""Stretches of words that repeat with a fixed period, found in whole texts of any length.

A run of period p is a longest stretch in which words p apart are equal, at least
2p words long, with no smaller period.  Long texts are exploded into overlapping tiles,
larger ones for larger periods, so that no task needs a whole long text; tiles are
solved independently, and what they find of one run is stitched together again by
text and period.  A shorter text is a single tile, so it stays where it is.

In a tile, periods are tried by octave, [P, 2P).  Every repetition with such a period
passes one of the boundaries that lie P/2 apart and goes on for P/2 words there.  One
comparison of block fingerprints drops the periods that don't, for all boundaries at
once.  For the others the Z-values of the boundary, how far the text before and after
it equals the text one period later, give the repetition's extent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.llm.tables import unused

FIRST_PERIODS = 1024  # a power of two: tiles of the first level hold all periods below, each further level one octave
CHUNK = 400_000  # words solved at once
ONE_TILE = 50_000  # bytes of a text that is solved in one piece
LEAST = 12
FRAGMENT = "text_id binary, period int, start long, stop long"


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space; null has none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def text_id(text: Column) -> Column:
    """128 bits that name a text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


# --- tiles ------------------------------------------------------------------------------

def tiles(texts: DataFrame, first_periods: int) -> DataFrame:
    """(text_id, level, start, words) from (text_id, text): overlapping tiles of word fingerprints.

    A tile of level k covers the starts of repetitions over ``4 * most`` words, where
    ``most`` is the level's largest period, and two periods more; so each repetition
    appears with at least one whole period in every tile that is needed to cover it.
    """
    hashed = texts.select("text_id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("w"))
    n = F.size("w")
    top = F.ceil(F.log2(F.greatest(n / F.lit(2.0 * first_periods), F.lit(1.0)))).cast("int")

    def of_level(level: Column) -> Column:
        most = (F.lit(first_periods) * F.pow(F.lit(2.0), level)).cast("long")
        starts = F.sequence(F.lit(0).cast("long"), F.greatest(n - 1 - most, F.lit(0)), 4 * most)
        return F.transform(starts, lambda s: F.struct(level.alias("level"), s.alias("start"), F.slice(
            F.col("w"), (s + 1).cast("int"), (6 * most).cast("int")).alias("words")))

    made = F.flatten(F.transform(F.sequence(F.lit(0), top), of_level))
    return hashed.select("text_id", F.explode(made).alias("t")).select("text_id", "t.*")


# --- one tile ---------------------------------------------------------------------------

@lru_cache(maxsize=4)
def _least_factors(below: int) -> np.ndarray:
    """The smallest prime factor of each number."""
    least = np.arange(below)
    for p in range(2, int(below ** 0.5) + 1):
        if least[p] == p:
            multiples = least[p * p::p]
            multiples[multiples == np.arange(p * p, below, p)] = p
    return least


class Blocks:
    """Fingerprints of all blocks of 1, 2, 4, ... words of a word sequence."""

    def __init__(self, words: np.ndarray, longest: int):
        self.of_size = [words.astype(np.uint64)]
        with np.errstate(over="ignore"):
            while 2 ** len(self.of_size) <= min(longest, len(words)):
                half = self.of_size[-1]
                step = 2 ** (len(self.of_size) - 1)
                mixed = half[:-step] * np.uint64(0x9E3779B97F4A7C15)
                self.of_size.append((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + half[step:])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (a < b)."""
        at = b.copy()
        lag = b - a
        for k in reversed(range(len(self.of_size))):
            ids = self.of_size[k]
            inside = np.minimum(at, len(ids) - 1)
            at += ((at < len(ids)) & (ids[np.maximum(inside - lag, 0)] == ids[inside])) * 2 ** k
        return at - b

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (a < b)."""
        at = a.copy()
        lag = b - a
        for k in reversed(range(len(self.of_size))):
            ids = self.of_size[k]
            from_ = np.maximum(at - 2 ** k, 0)
            at -= ((at >= 2 ** k) & (ids[from_] == ids[np.minimum(from_ + lag, len(ids) - 1)])) * 2 ** k
        return a - at


def repetitions(words: np.ndarray, periods: tuple[int, int], longest: int, least: int = LEAST) -> np.ndarray:
    """Rows (start, period, length): words from start on equal those one period later, length times.

    Only periods in [low, high), both powers of two, that are the smallest of their
    stretch; ``longest`` bounds the length of any stretch.
    """
    blocks, found = Blocks(words, longest), []
    low = periods[0]
    while low < min(periods[1], longest):
        step = max(1, low // 2)
        ids = blocks.of_size[step.bit_length() - 1]
        # A row for each boundary, a column for each period; what would lie behind the end is left out.
        padded = np.concatenate([ids, np.zeros(3 * low, np.uint64)])
        later = np.lib.stride_tricks.sliding_window_view(padded, low)[low:low + len(ids):step]
        boundary, lag = np.nonzero(later == ids[::step, None])
        a, p = boundary * step, lag + low
        inside = a + p < len(ids)
        a, p = a[inside], p[inside]
        before = blocks.behind(a, a + p)
        first = before < step  # further boundaries of the same repetition add nothing
        a, p, before = a[first], p[first], before[first]
        rows = np.stack([a - before, p, before + blocks.ahead(a, a + p)], 1)
        rows = rows[rows[:, 2] >= np.maximum(p, least - p)]
        found.append(rows[_smallest_period(blocks, rows[:, 0], rows[:, 1])])
        low *= 2
    return np.concatenate([*found, np.empty((0, 3), np.int64)])


def _smallest_period(blocks: Blocks, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether a period isn't a multiple of a smaller one: no prime share of it is a period of its first words."""
    own = np.ones(len(start), bool)
    if not len(start):
        return own
    factors, rest = _least_factors(2 ** int(period.max()).bit_length()), period.copy()
    while (open_ := np.flatnonzero(own & (rest > 1))).size:
        factor = factors[rest[open_]]
        share = period[open_] // factor
        own[open_] = blocks.ahead(start[open_], start[open_] + share) < period[open_] - share
        rest[open_] //= factor
    return own


def _in_tiles(words: pa.ListArray, periods: tuple[int, int], least: int) -> np.ndarray:
    """Rows (tile, start, period, length) of the repetitions in each list of ``words``; tiles are solved side by side."""
    ends, values = words.offsets.to_numpy().astype(np.int64), words.values.to_numpy().view(np.uint64)
    size, every = np.diff(ends), []
    for chunk in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(size) // CHUNK)) + 1):
        # A number that no other place has ends each tile, so nothing repeats across.
        parts = [x for r in chunk for x in (values[ends[r]:ends[r + 1]], np.array([r], np.uint64))]
        begin = np.concatenate([[0], np.cumsum(size[chunk] + 1)])
        found = repetitions(np.concatenate([*parts, np.empty(0, np.uint64)]), periods, int(size[chunk].max(initial=0)), least)
        tile = np.searchsorted(begin, found[:, 0], "right") - 1
        every.append(np.column_stack([chunk[tile], found[:, 0] - begin[tile], found[:, 1:]]))
    return np.concatenate(every)


def _solved(batches: Iterator[pa.RecordBatch], first_periods: int, least: int) -> Iterator[pa.RecordBatch]:
    """The repetitions in batches of tiles, one level after the other."""
    for batch in batches:
        level = batch["level"].to_numpy()
        for k in np.unique(level):
            own = batch.take(pa.array(np.flatnonzero(level == k)))
            most = first_periods << int(k)
            tile, start, period, length = _in_tiles(own["words"], (1 if k == 0 else most // 2, most), least).T
            start = start + own["start"].to_numpy()[tile]
            yield pa.RecordBatch.from_arrays([own["text_id"].take(pa.array(tile)), pa.array(period.astype(np.int32)),
                                              pa.array(start), pa.array(start + length)], ["text_id", "period", "start", "stop"])


# --- whole texts ------------------------------------------------------------------------

def text_runs(texts: DataFrame, least: int = LEAST, first_periods: int = FIRST_PERIODS) -> DataFrame:
    """(text_id, runs) of the texts that have runs of at least ``least`` words, from (text_id, text).

    ``runs`` holds (start, length, period) in this order.  Repeated texts give one row.
    """
    fragments = tiles(texts, first_periods).mapInArrow(lambda batches: _solved(batches, first_periods, least), FRAGMENT)
    by_period = Window.partitionBy("text_id", "period").orderBy("start", "stop")
    before = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") > F.col("before"), 1).otherwise(0)).over(
        by_period.rowsBetween(Window.unboundedPreceding, 0))
    whole = (fragments.withColumn("before", before).withColumn("island", island)
             .groupBy("text_id", "period", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    run = F.struct("start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"),
                   F.col("period").cast("long").alias("period"))
    return whole.groupBy("text_id").agg(F.array_sort(F.collect_list(run)).alias("runs"))


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _runs_in_one_tile(least: int):
    @F.arrow_udf(RUNS)
    def solve(words: pa.Array) -> pa.Array:
        tile, start, period, length = _in_tiles(words, (1, ONE_TILE), least).T
        order = np.lexsort([period, start, tile])
        runs = pa.StructArray.from_arrays([pa.array(x[order]) for x in (start, length + period, period)], ["start", "length", "period"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(tile[order], np.arange(len(words) + 1)).astype(np.int32)), runs)

    return solve


@F.arrow_udf(T.StringType())
def _without_repeats(texts: pa.Array, words: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, own, found in zip(texts.to_pylist(), words.to_pylist(), runs.to_pylist(), strict=True):
        if found is None:
            kept.append(text)
            continue
        change = np.zeros(len(own) + 1, np.int64)
        np.add.at(change, [r["start"] + r["period"] for r in found], 1)
        np.add.at(change, [r["start"] + r["length"] for r in found], -1)
        kept.append(" ".join([own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]))
    return pa.array(kept, pa.string())


def with_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST, one_tile: int = ONE_TILE,
              first_periods: int = FIRST_PERIODS) -> DataFrame:
    """``docs`` with ``runs``: the periodic runs of each text as (start, length, period), by start and period.

    Words are counted from 0.  A text without runs, an empty and a null one have an
    empty list.  Rows are worked on by text, so ids may be null or repeat; rows of
    one text get the same runs.  Texts of more than ``one_tile`` bytes are tiled.
    """
    text, runs, key = F.col(text_col), unused(docs, "runs"), unused(docs, "text_id")
    long_ = F.coalesce(F.octet_length(text) > one_tile, F.lit(False))
    fingerprints = F.transform(words_of(text), lambda w: F.xxhash64(w))
    short = docs.where(~long_).withColumn(runs, _runs_in_one_tile(least)(fingerprints))
    tiled = docs.where(long_)
    found = text_runs(tiled.select(text_id(text).alias("text_id"), text.alias("text")), least, first_periods)
    joined = tiled.withColumn(key, text_id(text)).join(
        found.select(F.col("text_id").alias(key), F.col("runs").alias(runs)), key, "left").drop(key)
    return short.unionByName(joined.withColumn(runs, F.coalesce(runs, F.array().cast(RUNS))))


def collapsed(text: Column, runs: Column) -> Column:
    """The text's words, joined by single blanks, without those that only repeat a run's first period."""
    words = words_of(text)
    repeating = F.size(runs) > 0
    return _without_repeats(F.when(~repeating, F.array_join(words, " ")), F.when(repeating, words), F.when(repeating, runs))
