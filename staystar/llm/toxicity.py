"""Toxicity scores that see through disguised words.

A disguised word (``1d10t``, ``i d i o t``, ``idiiiot``) is read as the output
of a noisy channel: each written character allows a few letters, and a Viterbi
search finds the letters that a language model of the corpus finds likeliest.
Documents are then scored on the restored words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.labelled import known_labels
from staystar.llm.tables import marked, only, stored, without

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëíîïñóôöùúûü"
SIZE = len(LETTERS) + 1  # the letters and, as 0, whatever parts words
IDS = {c: i for i, c in enumerate(LETTERS, 1)}
LATIN = frozenset(LETTERS)
# What a written sign can stand for besides itself.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
EDGE = ".,;:!?\"'()[]{}|*#%$&<>/\\-_=~`"
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€]|.*[^\W\d_][._*-][^\W\d_])", re.DOTALL)
STRETCHED = re.compile(r"(.)\1{2,}", re.DOTALL)
DOUBLED = re.compile(r"([^\W\d_])\1+")
# Marks that can disguise a word or join two, and all others, which only part words.
JOINING = "._*-@$!|+€"
JOINED = re.compile(f"[{re.escape(JOINING)}]+")
PLAIN_EDGE = "".join(c for c in EDGE if c not in LEET)
PARTED = re.compile("[" + re.escape("".join(c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] in "PSZ"
                                            and c not in JOINING)) + "]+")
LONGEST = 24  # more characters than this hold several words
TOP = 3
FEATURES = 2 * TOP + 1
ENDS = [f"|{min(n, 12)}" for n in range(41)]  # a word's length, as its beginnings carry it
ODD = np.random.default_rng(1).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _letter_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, c in enumerate(LETTERS, 1):
        table[[ord(x) for x in (c, c.upper()) if len(x) == 1]] = i
    return table


def letter_triples(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letters follow each other in the words of all texts.

    Counted per batch in arrays of a fixed size, summed by Spark; what reaches
    the driver is bounded by the alphabet.
    """
    table = _letter_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            before = b""
            for first in range(0, len(batch), 100):  # a few texts at a time, so that little memory is needed
                joined = before + "  ".join(batch["t"].iloc[first:first + 100]).encode("latin-1", "replace")
                for at in range(0, len(joined), 1 << 18):
                    ids = table[np.frombuffer(joined[max(at - 2, 0):at + (1 << 18)], np.uint8)]
                    total += np.bincount((ids[:-2] * SIZE + ids[1:-1]) * SIZE + ids[2:], minlength=SIZE**3)
                before = joined[-2:] + b"  "
        at = np.flatnonzero(total)
        yield pd.DataFrame({"triple": at, "n": total[at]})

    texts = docs.select(F.col(text_col).alias("t")).where("t is not null")
    rows = texts.mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect()
    counts = np.zeros(SIZE**3)
    for triple, n in rows:
        counts[triple] = n
    return counts.reshape(SIZE, SIZE, SIZE)


def letter_model(triples: np.ndarray) -> np.ndarray:
    """Log probability of a letter after two others, backed by that after one."""
    pairs = triples.sum(axis=0) + 0.1
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((triples + 5 * after_one) / (triples.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


class Lexicon:
    """Log probabilities of common words, and all beginnings of these words."""

    def __init__(self, words: dict[str, int], total: int):
        self.words = {w: math.log(n / total) for w, n in words.items()}
        self.starts = {w[:k] for w in words for k in range(1, len(w) + 1)}


def common_words(docs: DataFrame, most: int = 50_000) -> Lexicon:
    """The words of Latin letters that all texts together have most often.

    ``most`` is the size of the vocabulary; rarer words are read by their letters alone.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["t"]:
                found.update(text.lower().split())
                if len(found) > 100_000:
                    yield table(found)
                    found = Counter()
        yield table(found)

    def table(found: Counter) -> pd.DataFrame:
        rows = [(w, n) for w, n in found.items() if len(w) <= LONGEST and LATIN.issuperset(w)]
        rows.append((None, sum(n for _, n in rows)))  # all words together
        return pd.DataFrame(rows, columns=["word", "n"], dtype=object)

    texts = docs.select(F.col("text").alias("t")).where("t is not null")
    words = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.where("n > 2 or word is null").orderBy(F.desc("n"), "word").limit(most + 1)
    found = {r.word: r.n for r in top.collect()}
    total = found.pop(None, 0) or 1
    return Lexicon(found, total)


def _text(link: tuple | None) -> str:
    letters = []
    while link:
        link, letter = link
        letters.append(letter)
    return "".join(reversed(letters))


def restore_word(written: str, model: np.ndarray | list) -> str:
    """The likeliest word behind a disguised one, by a Viterbi search over its letters.

    Each written character gives one of the letters that it can stand for, or
    none if it repeats the one before it or is a separator.  The state is the
    last two letters.
    """
    return _search(written, model, None)


def restore_words(written: str, model: np.ndarray | list, lexicon: Lexicon) -> list[str]:
    """The likeliest words behind characters without gaps: the search also places the ends of words.

    A word is as likely as its letters or, if it is a common one, as its count makes it.
    """
    return _search(written, model, lexicon).split()


def _search(written: str, model: np.ndarray | list, lexicon: Lexicon | None) -> str:
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    begun: dict[tuple[int, str], tuple[float, tuple | None]] = {}  # common words, by where they start and their letters so far
    before = ""
    for at, c in enumerate(written.lower()):
        allowed = [IDS[c]] if c in IDS else [IDS[x] for x in LEET.get(c, "")]
        skip = (0.5 if c == before else 2.0) if c == before or not allowed or c in "!|+$" else None
        if lexicon:
            for (a, b), (score, word) in list(best.items()):
                value = score + float(model[a][b][0])
                if b and ((b, 0) not in best or value > best[b, 0][0]):
                    best[b, 0] = (value, (word, " "))
            ends = [end for (_, b), end in best.items() if not b]
            if ends:
                begun[at, ""] = max(ends, key=lambda end: end[0])
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, word) in best.items():
            steps = [((b, x), score + float(model[a][b][x]), (word, LETTERS[x - 1])) for x in allowed]
            if skip:
                steps.append(((a, b), score - skip, word))
            for state, value, text in steps:
                if state not in following or value > following[state][0]:
                    following[state] = (value, text)
        if lexicon:
            longer: dict[tuple[int, str], tuple[float, tuple | None]] = {}
            for (start, letters), (score, word) in begun.items():
                if skip and letters:
                    longer[start, letters] = max(longer.get((start, letters), (-math.inf, None)), (score - skip, word),
                                                 key=lambda end: end[0])
                for x in allowed:
                    more = letters + LETTERS[x - 1]
                    if more in lexicon.starts and score > longer.get((start, more), (-math.inf, None))[0]:
                        longer[start, more] = (score, word)
            begun = longer
            for (_, letters), (score, word) in begun.items():
                value, state = score + lexicon.words.get(letters, -math.inf), (IDS[letters[-1]], 0)
                if value > following.get(state, (-math.inf, None))[0]:
                    following[state] = (value, (word, letters + " "))
        best, before = following, c
    return _text(max(((score + (float(model[a][b][0]) if b else 0), word) for (a, b), (score, word) in best.items()),
                     key=lambda end: end[0])[1])


class Reader:
    """Splits texts into the parts that a score looks at; remembers the words it has seen.

    With ``known`` given, only parts in it count.
    """

    def __init__(self, model: np.ndarray, lexicon: Lexicon, known: dict | None = None):
        self.model, self.lexicon = model.tolist(), lexicon
        self.known = None if known is None else {p: p for p in known}  # all words share one copy of each part
        self.seen: dict[str, tuple[str, ...]] = {}
        self.empty: set[str] = set()  # words seen that have no part that counts
        # The parts of one word share its first three letters and its length.
        self.begun = None if known is None else {p[:3] + (p[p.index("|"):] if "|" in p else ENDS[len(p)]) for p in known}
        q = np.arange(1, SIZE)
        twice = model[:, q, q][:, :, None] + model[q, q][None]
        signs = " " + LETTERS
        self.single = {signs[a] + LETTERS[b] + signs[c] for a, b, c in np.argwhere(model[:, 1:] - 0.5 > twice).tolist()}

    def parts(self, written: str) -> tuple[str, ...]:
        """Each word, and its beginnings together with its length: inflected forms share these."""
        found: list[str] = []
        begun, word = self.begun, written.strip(PLAIN_EDGE)
        alone = word.isalpha() and len(word) <= LONGEST and not DOUBLED.search(word)
        for word in (word,) if alone else self.words(written):
            size = len(word)
            if 2 < size <= 40:
                end = ENDS[size]
                if begun is None or word[:3] + end in begun or "|" in word:
                    found.append(word)
                    found += [word[:k] + end for k in (3, 4, 5, 6) if size > k]
        return tuple(found if self.known is None else [self.known[p] for p in found if p in self.known])

    def words(self, written: str) -> list[str]:
        """The words that something written without a gap, or as letters set apart by spaces, can mean."""
        if " " in written:
            letters = written.replace(" ", "")
            if not DISGUISED.match(letters) and not letters.isalpha():
                return []
            return [*self.words(letters), *restore_words(letters, self.model, self.lexicon)]
        word = written.strip(PLAIN_EDGE)
        if word.isalpha() and len(word) <= LONGEST:
            return self.plain(word)
        pieces = [piece for piece in PARTED.split(written) if piece]
        if len(pieces) > 2 and max(map(len, pieces)) == 1:  # letters set apart by other marks
            return self.words(" ".join(pieces))
        found = []
        for piece in pieces:
            found += self.meant(piece)
            joined = JOINED.split(piece.strip(EDGE))
            if len(joined) > 1:
                found += [word for x in joined if len(x) > 2 for word in self.meant(x)]
        return found

    def meant(self, written: str) -> list[str]:
        """A word as it is written, if it is one, and what it stands for if letters may be doubled or replaced."""
        word, short = written.strip(EDGE), STRETCHED.sub(r"\1\1", written)
        disguised = DISGUISED.match(written)
        if len(short) > LONGEST and (disguised or word.isalpha()):
            return [word, *restore_words(short, self.model, self.lexicon)]
        found = self.plain(word) if word.isalpha() else []
        return [*found, restore_word(short, self.model)] if disguised else found or [word]

    def plain(self, word: str) -> list[str]:
        """A word of letters, and what ``restore_word`` finds for it if some are doubled.

        Whether a letter stays double depends only on its neighbours, so no search is needed.
        """
        around = f" {word} "
        other = DOUBLED.sub(lambda m: m[1] if around[m.start()] + m[1] + around[m.end() + 1] in self.single else 2 * m[1], word)
        return [word] if other == word else [word, other]

    def read(self, text: str | None) -> set[str]:
        written = (text or "").lower().split()
        words = set(written)
        single = bytes(map((1).__eq__, map(len, written)))
        at = single.find(b"\1\1\1")
        while at >= 0:  # letters set apart, up to the next longer word
            end = single.find(b"\0", at)
            end = len(single) if end < 0 else end
            words.add(" ".join(written[at:end]))
            at = single.find(b"\1\1\1", end)
        found: set[str] = set()
        seen, empty = self.seen, self.empty
        for word in words - empty:
            parts = seen.get(word)
            if parts is None:
                parts = self.parts(word)
                if len(seen) > 250_000 or len(empty) > 300_000:
                    seen.clear()
                    empty.clear()
                if parts:
                    seen[word] = parts
                else:
                    empty.add(word)
            found.update(parts)
        return found


def _evidence(toxic: np.ndarray, clean: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier a part makes a toxic text, and how sure its counts make that; 0 if it doesn't."""
    odds = np.log((toxic + base) / (clean + 1 - base)) - math.log(base / (1 - base))
    n = np.maximum(toxic + clean, 1e-9)
    share = np.clip(toxic / n, 1e-9, 1 - 1e-9)
    sure = toxic * np.log(share / base) + clean * np.log((1 - share) / (1 - base))
    return np.maximum(odds, 0), np.where(share > base, np.maximum(sure, 0), 0)


def _columns(counts: dict[str, tuple[int, int]]) -> np.ndarray:
    return np.array(list(counts.values()), float).reshape(-1, 2).T


def _weighed(toxic: np.ndarray, clean: np.ndarray, base: float) -> list[tuple[float, float]]:
    """Both kinds of evidence of each part, worked out once for all texts."""
    return list(zip(*[np.log1p(x).tolist() for x in _evidence(np.maximum(toxic, 0), np.maximum(clean, 0), base)], strict=True))


def _summary(weighed: list[tuple[float, float]]) -> np.ndarray:
    """The strongest evidence in one document, as inputs of the last step."""
    row = np.zeros(FEATURES)
    row[-1] = 1
    for k, values in enumerate(zip(*weighed, strict=True)):
        top = sorted(values, reverse=True)[:TOP]
        row[k * TOP:k * TOP + len(top)] = top
    return row


def _shingles(text: str | None) -> np.ndarray:
    """Hashes of each three words in a row, without repeats; of all words if there are fewer."""
    words = (text or "").lower().encode().split()
    if len(words) < 3:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], "u8")
    each = np.array([xxhash.xxh64_intdigest(word) for word in words], "u8")
    return np.unique(each[:-2] * ODD[0] + each[1:-1] * ODD[1] + each[2:])


def _signature(shingles: np.ndarray) -> list[int]:
    """Sixteen values of four min-hashes each: texts with a similarity of 0.8 share one with a chance of 0.9998."""
    least = np.min([np.multiply.outer(ODD, shingles[at:at + 4096]).min(axis=1) for at in range(0, len(shingles), 4096)], axis=0)
    return [xxhash.xxh64_intdigest(row.tobytes(), k) >> 1 for k, row in enumerate(least.astype("<u8").reshape(16, 4))]


def near_copies(texts: DataFrame, similar: float = 0.8) -> DataFrame:
    """The ids of ``texts`` (doc_id, text) that are near copies of an earlier one, as a column ``doc_id``.

    A near copy has at least the share ``similar`` of both texts' shingles in
    common.  Each text is compared with the first one under each value of its
    signature, so the work grows with the texts and not with their pairs.  Only
    texts that share a value are read again for their shingles.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "s": [_signature(_shingles(t)) for t in batch.text]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "shingles": [
                np.unique((_shingles(t) >> np.uint64(32)).astype("<u4")).tobytes() for t in batch.text]})

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4"), similar) >= similar
                          for x, y in zip(a, b, strict=True)], dtype=bool)

    texts = texts.select("doc_id", "text")
    signed = stored(texts.mapInPandas(sign, "doc_id long, s array<long>"), "toxicity-signatures")
    values = signed.select("doc_id", F.explode("s").alias("value"))
    first = values.groupBy("value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    pairs = stored(values.join(first, "value").where("doc_id > first").select("doc_id", "first").distinct(), "toxicity-pairs")
    paired = pairs.select(F.explode(F.array("doc_id", "first")).alias("doc_id")).distinct()
    cuts = stored(only(texts, paired).mapInPandas(cut, "doc_id long, shingles binary"), "toxicity-shingles")
    earlier = cuts.select(F.col("doc_id").alias("first"), F.col("shingles").alias("others"))
    return pairs.join(cuts, "doc_id").join(earlier, "first").where(alike("shingles", "others")).select("doc_id").distinct()


def without_near_copies(texts: DataFrame, similar: float = 0.8) -> set[int]:
    """The ids of a few texts, except those that ``near_copies`` finds."""
    return {r.doc_id for r in without(texts, near_copies(texts, similar)).select("doc_id").collect()}


def _similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The Jaccard similarity of two sorted sets; 0 if their sizes alone keep it below ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


class ToxicityModel:
    """What ``fit`` learns: letters and words of the corpus, counts of telling parts, and the last step's weights."""

    def __init__(self, letters: np.ndarray, lexicon: Lexicon, counts: dict[str, tuple[int, int]], base: float,
                 beta: np.ndarray):
        self.letters, self.lexicon, self.counts, self.base, self.beta = letters, lexicon, counts, base, beta

    def scorer(self):
        reader = Reader(self.letters, self.lexicon, self.counts)
        weighed = dict(zip(self.counts, _weighed(*_columns(self.counts), self.base), strict=True))

        def score(text: str | None) -> float:
            return float(1 / (1 + math.exp(-_summary([weighed[p] for p in reader.read(text)]) @ self.beta)))

        return score


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic",
        least_share: float = 1e-4) -> ToxicityModel:
    """Learn from all labelled documents (those that ``usable`` allows) and from the letters and words of all.

    Near copies among the labelled count once, else the words of one text with
    many copies would look telling.  A part tells something if toxic texts have it
    more often than chance would explain among so many parts, and if their number is
    at least two and ``least_share`` of the labelled: parts then stay few however many
    texts there are.  With no toxic or no clean document among them every text scores
    the share of toxic ones.
    """
    spark = docs.sparkSession
    letters = letter_model(letter_triples(docs))
    words = spark.sparkContext.broadcast(common_words(docs))
    known = known_labels(labels, label, usable)
    # Labels are as many as texts: merged at every size, neither side has to fit into memory.
    likely = marked(docs.select("doc_id", "text"), known, "likely").where("likely").drop("likely")
    labelled = stored(likely.join(known.hint("merge"), "doc_id"), "toxicity-labelled")
    texts = without(labelled, stored(near_copies(labelled), "toxicity-near-copies"))
    toxic, n = texts.agg(F.count_if(F.col("y") == 1), F.count("*")).first()
    base = (toxic + 0.5) / (n + 1)
    if not 0 < toxic < n:
        return ToxicityModel(letters, words.value, {}, base, np.r_[np.zeros(FEATURES - 1), math.log(base / (1 - base))])

    def parts(of: DataFrame, name: str, among: Broadcast | None = None) -> DataFrame:
        """In how many texts each part occurs; only parts in ``among``, if given."""
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader, found = Reader(letters, words.value, among and among.value), Counter()
            for batch in batches:
                for text in batch.text:
                    found.update(reader.read(text))
                    if len(found) > 200_000:
                        yield table(found)
                        found = Counter()
            yield table(found)

        def table(found: Counter) -> pd.DataFrame:
            return pd.DataFrame({"part": pd.Series(list(found), dtype=object), name: list(found.values())})

        return of.select("text").mapInPandas(count, f"part string, {name} long").groupBy("part").agg(F.sum(name).alias(name))

    # Toxic texts are few and decide which parts can tell something; only these are counted in the many clean ones.
    is_toxic = F.col("y").eqNullSafe(1)
    often = stored(parts(texts.where(is_toxic), "toxic").where(F.col("toxic") >= max(2, math.ceil(least_share * n))), "toxicity-parts")
    candidates = spark.sparkContext.broadcast(dict.fromkeys(r.part for r in often.select("part").collect()))
    totals = (often.join(parts(texts.where(~is_toxic), "clean", candidates), "part", "left").fillna(0, ["clean"])
              .where(F.col("toxic") > 1.5 * base * (F.col("toxic") + F.col("clean"))))
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    sure = F.col("toxic") * F.ln(share / base) + F.when(share < 1, F.col("clean") * F.ln((1 - share) / (1 - base))).otherwise(0)
    totals = totals.where(sure >= math.log(n) / 2)
    counts = {r.part: (r.toxic, r.clean) for r in totals.collect()}
    model = spark.sparkContext.broadcast(counts)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(letters, words.value, model.value)
        toxic, clean = _columns(model.value)
        # Without a text's own share of the counts, else it would vouch for itself.
        others = [dict(zip(model.value, _weighed(*x, base), strict=True)) for x in ((toxic, clean - 1), (toxic - 1, clean))]
        for batch in batches:
            rows = []
            for text, y in zip(batch.text, batch.y, strict=True):
                weighed = others[y == 1]
                rows.append((float(y == 1), _summary([weighed[p] for p in reader.read(text)])[:-1]))
            yield pd.DataFrame(rows, columns=["y", "x"])

    rows = stored(texts.select("text", "y").mapInPandas(summarise, "y double, x array<double>"), "toxicity-evidence")
    last = LogisticRegression(featuresCol="x", labelCol="y", regParam=0.1 / n, standardization=False).fit(
        rows.select("y", array_to_vector("x").alias("x")))
    # Sums in floating point depend on the order of tasks; rounded weights don't.
    return ToxicityModel(letters, words.value, counts, base, np.round(np.r_[last.coefficients.toArray(), last.intercept], 6))


def scores(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """The toxicity of each text, from 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared.value.scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=float)

    return score(text)
