"""Packing tokenised documents into training sequences of a fixed length.

Pieces are packed by best-fit decreasing in parallel partitions.  A lower bound
from dual feasible functions certifies a partition whose sequences can't be
fewer; the others exchange their documents and are packed again.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import stored, unused

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE = "piece int, start long, length long, ids_crc32 long"
WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The part that SPLIT makes of a run of white space, for runs that are too long for it.
LONG_BLANK = re.compile(rf"(?<!{WHITE}){WHITE}{{10000,}}(?:(?={WHITE}(?!{WHITE}).)|\Z)", re.DOTALL)
_encoders: dict[int, Callable[[str], np.ndarray]] = {}


def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A byte-pair encoder from the text of a rank file; one per Python process.

    ``SPLIT`` takes a run of white space up to its last sign as one part.  Very long
    runs are taken out as such parts first, so texts may hold any number of blanks.
    """
    import tiktoken

    key = zlib.crc32(ranks)
    if key not in _encoders:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        parts = tiktoken.Encoding("parts", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

        def encode(text: str) -> np.ndarray:
            found, at = [], 0
            for run in LONG_BLANK.finditer(text):
                found += [parts.encode_to_numpy(text[at:run.start()], allowed_special="all"), blanks.encode_to_numpy(run[0])]
                at = run.end()
            return np.concatenate([*found, parts.encode_to_numpy(text[at:], allowed_special="all")])

        _encoders[key] = encode
    return _encoders[key]


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Documents as token ids, cut into pieces of at most ``capacity``: (doc_id, piece, start, length, ids_crc32).

    Every document ends with ``end_id``.  Only longer ones are cut, so that all
    pieces but the first are full.  A null text counts as empty: one piece with
    the end id alone.  ``keep_ids`` adds the ids themselves as ``ids``.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["t"], strict=True):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    length = (len(ids) - start) % capacity or capacity
                    part = ids[start:start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part.tobytes()), *([part] if keep_ids else [])))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t")).mapInPandas(
        cut, f"doc_id {kind}, {PIECE}" + ", ids array<int>" * keep_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins.

    The free space of open bins is a bit set, so the fullest bin that still
    takes an item is found at once.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, found, used = capacity, used, used + 1
        bins[item], offsets[item] = found, capacity - room
        if left := room - size:
            with_room[left].append(found)
            open_rooms |= 1 << left
    return bins, offsets, used


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, from two families of dual feasible functions.

    Such a function maps sizes so that whatever fits into one bin adds up to at
    most 1; the sum over all items then bounds the number of bins.  One family
    rounds large items up to a whole bin and drops small ones, the other rounds
    every size to steps of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, volume = np.cumsum(count), np.cumsum(count * sizes)
    small = np.arange(capacity // 2 + 1)  # items under this size are dropped, over capacity less it rounded up
    middle = volume[capacity - small] - np.where(small > 0, volume[small - 1], 0)
    whole = number[-1] - number[capacity - small]
    bounds = [-int((-(whole * capacity + middle) // capacity).min())]
    for k in range(1, 21):
        steps = sizes * (k + 1)
        scaled = np.where(steps % capacity == 0, sizes * k, steps // capacity * capacity)  # in units of 1 / (k * capacity)
        bounds.append(int(-(-(count * scaled).sum() // (k * capacity))))
    return max(bounds)


def _packed(pieces: DataFrame, partitions: int, capacity: int, attempt: int) -> DataFrame:
    """Each partition packed on its own; ``spare`` is how far it is above its bound."""
    part = unused(pieces, "part")

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        lengths = table["length"].to_numpy(np.int64)
        bins, table["offset"], used = best_fit_decreasing(lengths, capacity)
        table["sequence_id"] = (((attempt << 24) + table[part].to_numpy(np.int64)) << 32) + bins
        table["spare"] = used - least_bins(lengths, capacity)
        return table.drop(columns=part)

    rest = [f for f in pieces.schema if f.name not in ("offset", "sequence_id", "spare")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    dealt = pieces.select(*[f.name for f in rest], F.pmod(
        F.xxhash64(F.monotonically_increasing_id(), F.lit(attempt)), F.lit(partitions)).alias(part))
    return dealt.groupBy(part).applyInPandas(pack, schema + ", offset long, sequence_id long, spare long")


def _bins(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def packed_sequences(pieces: DataFrame, capacity: int = 2048, per_partition: int = 50_000, attempts: int = 2) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one lies.

    Offsets leave no gap from 0 on, and no sequence exceeds ``capacity``.
    Partitions above their lower bound deal their pieces out anew and are
    packed again, up to ``attempts`` times, and the better result stays.
    Pieces may carry more columns; an empty table stays empty.
    """
    current = stored(pieces, "packing-pieces")
    partitions = max(1, -(-current.count() // per_partition))
    best = stored(_packed(current, partitions, capacity, 0), "packing-0")
    done = best.where("spare = 0")
    open_ = best.where("spare > 0")
    for attempt in range(1, attempts + 1):
        count = open_.count()
        if not count:
            break
        again = stored(_packed(open_, max(1, -(-count // per_partition)), capacity, attempt), f"packing-{attempt}")
        if _bins(again) >= _bins(open_):
            break
        done, open_ = done.unionByName(again.where("spare = 0")), again.where("spare > 0")
    return done.unionByName(open_).drop("spare")
