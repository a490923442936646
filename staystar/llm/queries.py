"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staystar.llm import (balltree, importance, mixing, packing, quality, repeats, secrets, simhash, surrogates, tokens,
                          toxicity, urls)
from staystar.llm.tables import read, stored

SURROGATE_KEY = "corpus"  # a deployment passes a key of its own
MIX_WEIGHTS, MIX_SHARE = (5.0, 2.0, 1.0), 1.5
SEQUENCE = 2048
TOXIC_FROM = 0.3
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, of which no label is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, so that texts can be shared."""
    docs = surrogates.pseudonymised(read(spark, folder, "documents"), SURROGATE_KEY)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix takes each document so that sources reach their share of words."""
    sizes = stored(read(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(mixing.shared_targets(sizes, MIX_WEIGHTS, MIX_SHARE), "mix-targets")
    return mixing.mixed(sizes, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials that must not be published."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    base = ("assign", "access", "hex")
    return found.select("doc_id", *[secrets.count_of(F.col("found"), k).alias(f"n_{k}") for k in base],
                        F.sha2(secrets.span_list(F.col("found"), base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels outside the held-out quarter."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit(docs, read(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.scores(F.col("text"), model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return balltree.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), ranks_file(), SEQUENCE)
    return packing.packed_sequences(pieces, SEQUENCE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether a document is good enough to train on."""
    judged = quality.judged(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept", "quality")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, by url rules that also reach aliases."""
    return urls.judged(read(spark, folder, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare tokenized corpora."""
    docs = read(spark, folder, "documents")
    ids = docs.select("doc_id", tokens.token_ids(spark, F.col("text"), tokenizer_file()).alias("ids"))
    decoded = tokens.text_of(spark, F.col("ids"), tokenizer_file())
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decoded, 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and the quarter drawn by that."""
    return importance.resampled(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25, seed=7)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of words that repeat with a fixed period in (doc_id, text), and digests of the texts without them."""
    found = repeats.with_runs(docs.select("doc_id", "text"))
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
        longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(repeats.collapsed(F.col("text"), runs), 256).alias("collapsed_sha256"))
