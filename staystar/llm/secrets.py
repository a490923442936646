"""Secrets in texts, found by patterns behind a trigram index.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import content_key, stored
from staystar.llm.trigrams import candidates, spans, trigram_query


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None  # of the text of a match


ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RULES = (
    Rule("assign", ASSIGNMENT, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp_|gho_|ghs_|glpat-)[A-Za-z0-9_-]{20,}"),
)
FOUND = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _found(text: Column, ranked: list[tuple[int, Rule]], names: Column | None = None) -> Column:
    """All spans of the rules in one array; with ``names``, only those of rules named there are looked for."""
    def here(rank: int, rule: Rule) -> Column:
        named = F.transform(spans(text, rule.pattern, rule.keep), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
        may = text.rlike(rule.pattern) if names is None else F.array_contains(names, rule.kind)
        return F.when(may, named).otherwise(F.array().cast(FOUND))

    return F.concat(F.array().cast(FOUND), *[here(rank, rule) for rank, rule in ranked])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's secrets: (doc_id, found), an array of (start, rank, kind, end) by start, then rule.

    Places count characters from 0, the end is exclusive.  Rules whose matches
    always hold some trigram search only texts that the index lists for it; the
    others scan all texts on the way.  A null text counts as empty.  Texts that
    are listed are the only ones that can move in a shuffle.
    """
    ranked = list(enumerate(rules))
    listed = {rule.kind: rule.pattern for rule in rules if trigram_query(rule.pattern)}
    behind = [(rank, rule) for rank, rule in ranked if rule.kind in listed]
    scanning = [(rank, rule) for rank, rule in ranked if rule.kind not in listed]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = texts.select("doc_id", content_key(F.col("text")).alias("key"), _found(F.col("text"), scanning).alias("found"))
    if not behind:
        return scanned.select("doc_id", F.array_sort("found").alias("found"))
    scanned = stored(scanned, "secrets-scanned")
    may_match = candidates(texts, listed)
    searched = (texts.withColumn("key", content_key(F.col("text"))).join(may_match, "key")
                .select("doc_id", F.concat(_found(F.col("text"), behind, F.col("names")),
                                           _found(F.col("text"), scanning)).alias("found")))
    rest = scanned.join(may_match, "key", "left_anti").select("doc_id", "found")
    return searched.unionByName(rest).select("doc_id", F.array_sort("found").alias("found"))


def span_list(found: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    if kinds is not None:
        found = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
