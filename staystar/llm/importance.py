"""Documents drawn so that they resemble a target collection, by importance weights of hashed words.

The features of a text are its words and pairs of neighbouring words, hashed into buckets.
A bucket's gain is the logarithm of how much more often the target uses it than the
corpus; a document's weight is the mean gain of its features, and random noise on top
of the weights turns the highest scores into a weighted draw without replacement.

Corpora repeat many lines.  Line breaks part words, so texts are cut there and the
features of each distinct line are worked out once: the corpus counts them times the
line's occurrences, and every document that has the line takes over its gain.  Only the
pairs of words across a line break are added for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staystar.llm.tables import stored

# Each byte of a text as it counts: letters in lower case, digits, line breaks and all but ASCII stay, others part words.
PLAIN = bytes(b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256)).lower()


@F.arrow_udf(T.ArrayType(T.StringType()))
def lines_of(texts: pa.Array) -> pa.Array:
    """The lines of a text that have words, as lower-case words joined by single blanks."""
    lines, ends = [], [0]
    for text in texts.cast(pa.binary()).to_pylist():
        split = map(bytes.split, (text or b"").translate(PLAIN).split(b"\n"))
        lines += [b" ".join(words) for words in split if words]
        ends.append(len(lines))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines, pa.binary()).cast(pa.string()))


def line_id(line: Column) -> Column:
    return F.unhex(F.md5(line.cast("binary")))


def _joints(lines: Column, buckets: int) -> Column:
    """The buckets of the word pairs across line breaks."""
    ends = F.transform(lines, lambda line: F.substring_index(line, " ", -1))
    return F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda line, i: (F.crc32(F.concat_ws(
        " ", F.get(ends, i), F.substring_index(line, " ", 1)).cast("binary")) % buckets).cast("int"))


def line_features(lines: DataFrame, buckets: int) -> DataFrame:
    """(line_id, occurrences, features) of each distinct line; ``features`` are buckets, repeats included."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = [], [0]
            for line in batch["line"].cast(pa.binary()).to_pylist():
                words = line.split(b" ")
                single = [zlib.crc32(w) for w in words]
                found += single
                found += [zlib.crc32(b" " + w, before) for w, before in zip(words[1:], single, strict=False)]
                ends.append(len(found))
            features = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((np.array(found, "u4") % buckets).astype("i4")))
            yield pa.RecordBatch.from_arrays([batch["line_id"], batch["occurrences"], features], ["line_id", "occurrences", "features"])

    distinct = lines.groupBy("line").agg(F.count("*").alias("occurrences"))
    return distinct.select(line_id(F.col("line")).alias("line_id"), "occurrences", "line").mapInArrow(
        hashed, "line_id binary, occurrences long, features array<int>")


def feature_counts(features: DataFrame, buckets: int) -> DataFrame:
    """(bucket, n) from rows of ``features`` that each count ``occurrences`` times; one row per bucket that occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            own = batch["features"]
            times = np.repeat(batch["occurrences"].to_numpy(), np.diff(own.offsets.to_numpy()))
            np.add.at(total, own.flatten().to_numpy(), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    return (features.select("occurrences", "features").mapInArrow(counted, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def corpus_counts(texts: DataFrame, buckets: int, purpose: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored (row, id, line_ids, joints) of each text, features of each distinct line, and counts of each bucket."""
    lines = texts.select("id", lines_of(F.col("text")).alias("lines"))
    rows = stored(lines.select(F.monotonically_increasing_id().alias("row"), "id", F.transform("lines", line_id).alias("line_ids"),
                               _joints(F.col("lines"), buckets).alias("joints")), f"{purpose}-rows")
    features = stored(line_features(lines.select(F.explode("lines").alias("line")), buckets), f"{purpose}-lines")
    both = features.select("occurrences", "features").unionByName(
        rows.where(F.size("joints") > 0).select(F.lit(1).cast("long").alias("occurrences"), F.col("joints").alias("features")))
    return rows, features, feature_counts(both, buckets)


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """For each bucket 1000 times the log ratio of its shares, one added to every count, rounded down."""
    every = corpus.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    both = (every.join(corpus.select("bucket", F.col("n").alias("s")), "bucket", "left")
            .join(target.select("bucket", F.col("n").alias("t")), "bucket", "left").fillna(0))
    s_all, t_all = (F.sum(c).over(Window.partitionBy()) for c in "st")  # a row per bucket, whatever the corpus
    ratio = ((F.col("t") + 1).cast("double") * (s_all + buckets)) / ((F.col("s") + 1).cast("double") * (t_all + buckets))
    rows = both.select("bucket", F.floor(1000 * F.ln(ratio)).alias("gain")).collect()
    gains = np.zeros(buckets, np.int64)
    gains[[r.bucket for r in rows]] = [r.gain for r in rows]
    return gains


def _gain_of(gains: np.ndarray):
    @F.arrow_udf(T.LongType())
    def total(features: pa.Array) -> pa.Array:
        ends = features.offsets.to_numpy()
        sums = np.concatenate([[0], np.cumsum(gains[features.values.to_numpy()])])
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return total


def ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` (id, row, score) with ``rank`` from 1 on for the highest ``percent`` of the eligible rows, else null.

    Scores are whole numbers in a narrow range, so counting them tells how many rows lie
    above each one; only rows of equal score are put in order, by id, nulls last.
    """
    able = scored.where(eligible)
    per_score = able.groupBy("score").agg(F.count("*").alias("n"))
    down = Window.orderBy(F.col("score").desc())  # a row per score, not per document
    above = per_score.select("score", (F.sum("n").over(down) - F.col("n")).alias("above"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    equal = Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last(), "row")
    placed = (able.select("id", "row", "score").join(above.where("above < drawn"), "score")
              .withColumn("rank", F.col("above") + F.row_number().over(equal)).where("rank <= drawn"))
    return scored.join(placed.select("row", "rank"), "row", "left")


def resampled(docs: DataFrame, target: DataFrame, percent: int, seed: int = 0, buckets: int = 10_000, min_words: int = 20,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; those drawn have a rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn.  A null or
    empty text has no features and weight 0.  Rows that repeat count and compete each on
    their own; equal scores go to the smaller id.  An empty table gives an empty one.
    """
    rows, lines, counts = corpus_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), buckets, "importance")
    wanted = corpus_counts(target.select(F.lit(None).alias("id"), F.col(text_col).alias("text")), buckets, "importance-target")[2]
    gain_of = _gain_of(bucket_gains(counts, wanted, buckets))

    known = lines.select("line_id", gain_of("features").alias("gain"), F.size("features").alias("n"))
    by_line = (rows.select("row", F.explode("line_ids").alias("line_id")).join(known, "line_id")
               .groupBy("row").agg(F.sum("gain").alias("line_gain"), F.sum("n").alias("line_n")))
    n = F.coalesce("line_n", F.lit(0)) + F.size("joints")
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                           1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))
    weighed = (rows.select("row", "id", "joints", gain_of("joints").alias("joint_gain")).join(by_line, "row", "left")
               .select("row", "id", n.cast("long").alias("n_features"), F.coalesce(
                   F.floor(F.try_divide(F.coalesce("line_gain", F.lit(0)) + F.col("joint_gain"), n)), F.lit(0)).alias("weight"))
               .withColumn("score", F.col("weight") + noise))
    scored = stored(weighed, "importance-scores")
    return ranked(scored, F.col("n_features") >= 2 * min_words - 1, percent).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
