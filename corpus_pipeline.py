"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``,
with the same columns; the last returns the packed pieces.  Every stage's
result is written and read again, so a later one never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staystar.llm import mixing, packing, queries, simhash, surrogates, toxicity
from staystar.llm.tables import read, stored, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"), ~queries.held_out(F.col("doc_id")))
    score = unused(docs, "score")
    return (docs.withColumn(score, toxicity.scores(F.col("text"), model, docs))
            .where(F.col(score) < queries.TOXIC_FROM).drop(score))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    return surrogates.pseudonymised(docs, queries.SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), whole)
    targets = stored(mixing.shared_targets(sized, queries.MIX_WEIGHTS, queries.MIX_SHARE), "mix-targets")
    taken = mixing.mixed(sized, targets).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.packed_sequences(packing.token_pieces(docs, queries.ranks_file(), queries.SEQUENCE), queries.SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
