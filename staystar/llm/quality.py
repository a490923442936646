"""Quality rules: statistics of each text, judged by boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staystar.llm import boosting
from staystar.llm.labelled import label_sample
from staystar.llm.tables import stored

WINDOW = 8
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper",
          "n_digits", "n_marks"]
#: Inputs of the trees and how good quality may depend on them: 1 rising, -1 falling, 0 free.
FEATURES = {"words": 1, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "distinct": 0,
            "capitals": -1, "digits": 0, "exclamations": -1, "line_words": 0}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, first finds included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(runs, twice)
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += starts
    covered[window:] -= starts
    return int((np.cumsum(covered) > 0).sum())


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all 0 for a null or blank text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    ascii_counts = np.bincount(np.frombuffer(text.encode("latin-1", "replace"), np.uint8), minlength=256)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(set(words)), int(ascii_counts[65:91].sum()), int(ascii_counts[48:58].sum()), text.count("!"))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts for each row of ``docs``, in one pass over the texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = pd.DataFrame([statistics_of(t) for t in batch["t"]], columns=COUNTS, dtype="int64")
            table.insert(0, "doc_id", batch["doc_id"].array)
            yield table

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t")).mapInPandas(
        measure, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def inputs(stats: pd.DataFrame) -> np.ndarray:
    """The ratios that the trees look at, in the order of ``FEATURES``."""
    s = {c: stats[c].to_numpy(float) for c in COUNTS}
    words, chars, lines = (np.maximum(s[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.minimum(s["n_words"], 50), chars / words, s["n_symbols"] / words, s["n_dup_lines"] / lines,
                     s["n_repeat_words"] / words, s["n_distinct"] / words, s["n_upper"] / chars, s["n_digits"] / chars,
                     s["n_marks"] / words, np.minimum(words / lines, 50)], axis=1)


def base_rules_fail(least_words: int = 20, most_repeated: int = 30):
    """Too few words, or too many of them (percent) in repeated runs."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judged(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """Counts of each document with ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    The trees learn the label ``quality`` from up to ``max_labelled`` documents.
    A document is kept if it passes the base rules and its score reaches the
    threshold.  A null text counts as empty and fails; without labels every
    text scores one half and only the base rules decide.
    """
    spark = docs.sparkSession
    stats = stored(statistics(docs), "quality-statistics")
    sample = label_sample(labels, "quality", max_labelled)
    known = (stats.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "y")
             .agg(*[F.max(c).alias(c) for c in COUNTS]).toPandas().sort_values("doc_id"))
    trees = boosting.fit(inputs(known), known["y"].to_numpy(float), list(FEATURES.values()))
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(table: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.probability(inputs(table)))

    return (stats.withColumn("base_failed", base_rules_fail())
            .withColumn("quality", score(F.struct(*COUNTS)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
