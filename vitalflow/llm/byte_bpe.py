"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Token ids are held as packed little-endian unsigned 32-bit integers, the layout of
training shards, so a text of any length is one compact binary value.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which a long text is cut at the next safe boundary.
PIECE_CHARS = 1 << 16

#: White space as the split pattern takes it; Python's own ``\\s`` has four characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# No match of the split pattern reaches from a visible character into white space, and
# none looks back, so a cut between the two leaves every match as it is.
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

# A long run of white space is one match, up to the last character before a visible one. The
# library can't find such a match in very long runs, so they are cut out for it.
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{10000,}}(?=[{_SPACE}]|\Z)")
_ALL_AS_ONE = r"[\s\S]+"


def read_ranks(path: str) -> bytes:
    """The rank file's content: one ``base64-token rank`` pair a line."""
    with open(path, "rb") as lines:
        return lines.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in consecutive pieces of about ``size`` characters, cut at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(ranks: bytes, text: str, size: int = PIECE_CHARS) -> bytes:
    """The packed token ids of a whole text."""
    found, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        found += [encoding(ranks).encode_ordinary(p) for p in pieces(text[start : run.start()], size)]
        found.append(encoding(ranks, _ALL_AS_ONE).encode_ordinary(run[0]))
        start = run.end()
    found += [encoding(ranks).encode_ordinary(p) for p in pieces(text[start:], size)]
    return b"".join(np.array(ids, dtype="<u4").tobytes() for ids in found)


def decode_ids(ranks: bytes, packed: pa.Array) -> pa.Array:
    """The bytes that each array of packed token ids stands for."""
    codec = encoding(ranks)
    return pa.array((codec.decode_bytes(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed), pa.binary())


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Packed token ids of each whole text; a null text encodes like an empty one.

    The driver reads the rank file (under a megabyte) and broadcasts it, so executors need
    no copy. Strings that look like special tokens are ordinary text.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array((encode_text(ranks.value, t.as_py() or "") for t in texts), pa.binary())

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The raw bytes that packed token ids stand for; null ids decode to no bytes.

    Bytes, not text: a cut sequence of ids may end inside a character.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def raw(packed: pa.Array) -> pa.Array:
        return decode_ids(ranks.value, packed)

    return raw(ids)


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """What ``encode`` makes of each text and ``decode`` of that: a struct of ``ids`` and ``raw``.

    One Python worker per task does both, so a task holds one vocabulary and one batch of texts.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("ids binary, raw binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = pa.array((encode_text(ranks.value, t.as_py() or "") for t in texts), pa.binary())
        return pa.StructArray.from_arrays([ids, decode_ids(ranks.value, ids)], ["ids", "raw"])

    return both(text)
