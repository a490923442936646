"""Byte-pair encoding of whole texts in fragments that no token can span.

Two neighbouring bytes that stand next to each other in no token of the vocabulary
always end up in different tokens.  A text is cut at such pairs, each fragment is
encoded on its own, and the results are put one after the other.  Fragments are
mostly words, so few of them are new and long texts cost no more than short ones.

The encoder first splits a text by a pattern, so a cut must leave that split as it
is.  It does between two ASCII characters of which the first isn't white space
(white space looks ahead to what follows it) and the second isn't an apostrophe
(which would begin a contraction).
"""

from __future__ import annotations

import json
import zlib
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BREAKS = b"\t\n\x0b\x0c\r"
LONGEST_KEPT, MOST_KEPT = 64, 400_000  # bytes of a fragment worth remembering, and how many are
_codecs: dict[int, Codec] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the others for the letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with one byte-level tokenizer file; keeps the ids of frequent fragments."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" \
                or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers can be cut at byte pairs")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        letters = byte_letters()
        self.letter_of = {b: c for c, b in letters.items()}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.forced = self._forced_pairs()
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit integers side by side

    def _forced_pairs(self) -> np.ndarray:
        """For each pair of bytes, as first * 256 + second, whether a text is cut between them."""
        cut = np.zeros((256, 256), bool)
        cut[:128, :128] = True
        cut[[*BREAKS, ord(" ")]] = False
        cut[:, ord("'")] = False
        for token in self.bytes_of.values():
            for a, b in pairwise(token):
                cut[a, b] = False
        return cut.ravel()

    def _fragment(self, raw: bytes) -> bytes:
        text = raw.decode("utf-8", "replace")
        word = text.removeprefix(" ")
        if word.isalpha() and (word.isascii() or max(word) < "\u0250"):  # Latin letters stay one part: merges alone decide
            ids = [t.id for t in self.merges.tokenize(raw.decode("latin-1").translate(self.letter_of))]
        elif raw[0] in BREAKS and raw[1:2].isalpha():  # so does a single line break before a word, which stands alone
            return self._ids(raw[:1]) + self._ids(raw[1:])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = array("i", ids).tobytes()
        if len(raw) <= LONGEST_KEPT:
            if len(self.known) >= MOST_KEPT:
                self.known.clear()
            self.known[raw] = found
        return found

    def _ids(self, raw: bytes) -> bytes:
        return self.known.get(raw) or self._fragment(raw)

    def encode(self, raw: bytes) -> np.ndarray:
        """The ids of a text given in UTF-8."""
        if not raw:
            return np.empty(0, np.int32)
        data = np.frombuffer(raw, np.uint8)
        cuts = np.flatnonzero(self.forced[data[:-1].astype(np.uint16) * 256 + data[1:]]) + 1
        parts = [raw[start:end] for start, end in pairwise([0, *cuts.tolist(), len(raw)])]
        known, new = self.known.get, self._fragment
        return np.frombuffer(b"".join([known(part) or new(part) for part in parts]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; ids outside the vocabulary give nothing."""
        table = self.bytes_of
        return b"".join([table.get(i, b"") for i in ids]).decode("utf-8", "replace")


def codec(definition: str) -> Codec:
    """The codec of a tokenizer file's text; one per Python process."""
    key = zlib.crc32(definition.encode())
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def shared_definition(spark: SparkSession, tokenizer_file: str):
    """The text of a tokenizer file, sent to the executors once."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The token ids of each whole text, as the tokenizer gives them without adding special tokens.

    A null or empty text has no ids.  Texts may be of any length.
    """
    definition = shared_definition(spark, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(definition.value)
        ids, ends = [], [0]
        for raw in texts.cast(pa.binary()):
            ids.append(own.encode(raw.as_py() or b""))
            ends.append(ends[-1] + len(ids[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode.asNondeterministic()(text)  # or ids that are used twice would be worked out twice


def text_of(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for, special tokens included; null for null."""
    definition = shared_definition(spark, tokenizer_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        own, ids, ends = codec(definition.value), rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        return pa.array([own.decode(ids[start:end].tolist()) if known else None for (start, end), known in zip(
            pairwise(ends), rows.is_valid().to_pylist(), strict=True)], pa.string())

    return decode(ids)
