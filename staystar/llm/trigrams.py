"""A trigram index over texts, and the trigrams that a regular expression can't do without.

A text can only match ``token\\s*=`` if it holds ``tok``, ``oke`` and ``ken``.
The index lists the texts of each trigram, so most texts are never searched.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import content_key, stored

GAP = "\0"  # stands for text that the expression leaves open
MOST_FORMS = 64


def _forms(nodes) -> list[str]:
    """The literal texts that a parsed expression can match, with gaps."""
    forms = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            own = [chr(value).lower()]
        elif kind is op.AT:
            own = [""]
        elif kind is op.SUBPATTERN:
            own = _forms(value[-1])
        elif kind is op.BRANCH:
            own = [form for branch in value[1] for form in _forms(branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            own = [form + GAP * (value[1] > 1) for form in _forms(value[2])]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            own = ["", *_forms(value[2])]
        else:
            own = [GAP]
        forms = [a + b for a, b in product(forms, own)] if len(forms) * len(own) <= MOST_FORMS else [GAP]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which each match holds in full.

    Empty if some match may hold none: such an expression must scan every text.
    """
    sets = {frozenset(run[i:i + 3] for run in form.split(GAP) for i in range(len(run) - 2))
            for form in _forms(parser.parse(pattern))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def postings(texts: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """The index: (trigram, key) for each of ``trigrams`` in each distinct text."""
    lower = texts.select(content_key(F.col(text_col)).alias("key"), F.lower(text_col).alias("t"))
    present = F.array_compact(F.array(*[F.when(F.contains("t", F.lit(g)), F.lit(g)) for g in trigrams]))
    return lower.select("key", F.explode(present).alias("trigram")).distinct()


def candidates(texts: DataFrame, patterns: dict[str, str], text_col: str = "text") -> DataFrame:
    """Texts that may match: (key, names), with the names of the patterns.

    Patterns that need no trigram aren't listed.  The lists of a pattern's
    trigrams are intersected by counting how many of them hold a text.
    """
    queries = [(name, i, g, len(grams)) for name, pattern in patterns.items()
               for i, grams in enumerate(trigram_query(pattern)) for g in grams]
    spark = texts.sparkSession
    wanted = spark.createDataFrame(queries, "name string, form int, trigram string, needed int")
    index = postings(texts, sorted({q[2] for q in queries}), text_col)
    held = (index.join(F.broadcast(wanted), "trigram").groupBy("key", "name", "form", "needed").count()
            .where("count = needed"))
    return stored(held.groupBy("key").agg(F.collect_set("name").alias("names")), "trigram-candidates")


def spans(text: Column, pattern: str, keep=None) -> Column:
    """Where a pattern matches, leftmost and without overlap: an array of (start, end, hit), in characters.

    ``keep`` takes the text of a match and tells whether it counts.  The text
    between matches gives their places.
    """
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(between, 1, F.size(hits)), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("n"), hit.alias("hit")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + pair["n"]
        return F.struct(end.alias("at"), F.array_append(
            state["found"], F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))).alias("found"))

    found = F.aggregate(pairs, nothing, step, lambda state: state["found"])
    return F.filter(found, lambda s: keep(s["hit"])) if keep else found
