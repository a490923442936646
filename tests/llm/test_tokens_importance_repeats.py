"""Token ids, importance resampling and periodic runs against plain recomputation, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from staystar.llm import importance, packing, repeats, tokens

LONG = "one two three four five six seven eight nine ten " * 4000
ODD_TEXTS = [None, "", " \t\n ", "word", "same same", "same same", "a\nb\nA b\n\nb a\n", "Été 漢字 ß　x", LONG]


def table(spark, texts):
    """Texts with ids, of which some are null or repeat, and columns named like those that operators add."""
    rows = [(None if i % 11 == 10 else i // 2, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, text_id string, row long")


# --- tokens -----------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_fragments_give_the_ids_of_the_whole_text(tokenizer_file):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file)
    own = tokens.Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    signs = [*"abcst'lrevS \n\t  09.,!(<|>é\xa0　漢ß\x85\x1c\x00", "<|endoftext|>", "'s", "'ll", " 's", "🎉"]
    pick = random.Random(1)
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(20_000)]
    for text in [*texts, LONG, " " * 1_000_000 + "x", "漢" * 50_000, "a" * 100_000]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert own.encode(text.encode()).tolist() == ids, text[:50]
        assert own.decode(ids) == whole.decode(ids, skip_special_tokens=False)


def test_texts_of_a_table_survive_the_round_trip(spark, tokenizer_file):
    df = table(spark, ODD_TEXTS).withColumn("ids", tokens.token_ids(spark, F.col("text"), tokenizer_file))
    rows = df.withColumn("back", tokens.text_of(spark, F.col("ids"), tokenizer_file)).collect()
    assert Counter(r.back for r in rows) == Counter(t or "" for t in ODD_TEXTS)
    assert df.where("false").count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        tokens.Codec('{"model": {"type": "WordPiece"}, "normalizer": null, "pre_tokenizer": null}')


def test_packing_takes_very_long_blanks(spark, tokenizer_file):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file)
    ranks = str(Path(tokenizer_file).with_suffix(".tiktoken"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 20_000, "x" + "\r\n \t" * 5_000 + "y\n", " " * 9_000 + "\x1c" + " " * 12_000]
    pieces = packing.token_pieces(table(spark, texts), ranks, id_col="row", text_col="text").groupBy("doc_id").agg(F.sum("length"))
    assert pieces.first()[1] == sum(len(whole.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    encode = packing.encoder(Path(ranks).read_bytes())
    assert all(encode(t).tolist() == whole.encode(t, add_special_tokens=False).ids for t in texts)


# --- importance -------------------------------------------------------------------------

def features(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [zlib.crc32(f.encode()) % 50 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_scores_and_ranks_equal_a_plain_recomputation(spark):
    pick = random.Random(3)
    texts = [*ODD_TEXTS, *(" \n,"[i % 3].join(pick.choices(["Aa", "b", "c9", "é", "d\ne"], k=pick.randint(0, 30))) for i in range(80))]
    target = ["aa b aa b", None, "c9 é"]
    docs = table(spark, texts)
    got = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, 7, buckets=50, min_words=5)

    s, t = Counter(f for x in texts for f in features(x)), Counter(f for x in target for f in features(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = []
    for r in docs.collect():
        own = features(r.text)
        h = int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        want.append((r.doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    rows = got.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == Counter(want)
    able = sorted((w for w in want if w[1] >= 9), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) * 25 // 100 + 1))
    assert [(r.score, r.doc_id) for r in drawn] == [(w[3], w[0]) for w in able[:len(drawn)]]


def test_nothing_is_drawn_from_nothing(spark):
    docs = table(spark, ["a b"])
    assert importance.resampled(docs.where("false"), docs, 25).count() == 0
    assert importance.resampled(docs, docs.where("false"), 25).first()["rank"] is None


# --- periodic runs ----------------------------------------------------------------------

def runs_of(words):
    """Every run by trying each period at each place."""
    found = []
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            stop = start
            while stop + p < len(words) and words[stop] == words[stop + p]:
                stop += 1
            inside = any(s <= start and s + n >= stop + p and p % q == 0 for s, n, q in found)
            if stop - start + p >= max(12, 2 * p) and not inside:
                found.append((start, stop - start + p, p))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    rng = np.random.default_rng(1)
    for i in range(60):
        words = rng.integers(0, 3 if i % 5 else 1000, int(rng.integers(0, 500)))
        if i % 3 == 0 and len(words):
            start, period = rng.integers(len(words)), rng.integers(1, len(words) + 1)
            words = np.concatenate([words[:start], np.resize(rng.integers(0, 9, period), len(words) - start)])
        yield " \n"[i % 2].join(map(str, words))


@pytest.mark.parametrize("sizes", [{"one_tile": 0, "first_periods": 16}, {"one_tile": 500, "first_periods": 64}, {}])
def test_runs_equal_those_of_a_search_by_brute_force(spark, sizes):
    texts = [*ODD_TEXTS[:-1], *periodic_texts()]
    found = repeats.with_runs(table(spark, texts), **sizes)
    rows = found.select("text", "text_id", "runs", repeats.collapsed(F.col("text"), F.col("runs")).alias("left")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        want = runs_of(words)
        assert [tuple(x) for x in r.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.left == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_runs_are_stitched_across_tiles(spark):
    texts = [LONG, "la " * 100_000, LONG + "end " + LONG, " ".join(map(str, range(9000))) + " " + " ".join(map(str, range(9500)))]
    rows = {len(r.text): [tuple(x) for x in r.runs] for r in repeats.with_runs(table(spark, texts)).collect()}
    assert rows == {len(texts[0]): [(0, 40_000, 10)], len(texts[1]): [(0, 100_000, 1)],
                    len(texts[2]): [(0, 40_000, 10), (40_001, 40_000, 10)],
                    len(texts[3]): [(0, 18_000, 9_000)]}
    assert repeats.with_runs(table(spark, texts).where("false")).count() == 0
