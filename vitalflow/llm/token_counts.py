"""Token counts by byte-pair merging, without building the tokens.

A word's symbols form a linked list and its mergeable neighbours a heap ordered by merge
rank, then position. Each pop merges one pair; the count is the initial symbols less the
merges. The vocabulary comes from a ``tokenizers`` JSON file of a byte-level BPE.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How a byte-level pre-tokenizer splits text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Symbols are numbered in this many bits, places in a word in 40.
_BITS = 24
_NUMBER, _PLACE = (1 << _BITS) - 1, (1 << 40) - 1

#: Distinct words whose counts a Python worker remembers, and the characters of the longest.
REMEMBERED_WORDS, REMEMBERED_CHARS = 1 << 18, 64


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take, in order, the
    letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Counts by word, worked out when first asked for. Once full, it starts afresh."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        n = self._count(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


class MergeCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE without normalizer or prefix space is needed")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        numbers = _byte_letters()
        self._merges: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            merged = numbers.setdefault(left + right, len(numbers))
            self._merges[numbers[left] << _BITS | numbers[right]] = rank << _BITS | merged
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.words = _Remembered(self._word)

    def _word(self, word: str) -> int:
        merges = self._merges.get
        symbols = list(word.encode())
        end = len(symbols)
        if end == 1:
            return 1
        # Heap entries are a merge's rank, then the place of its left symbol.
        heap = [(merge >> _BITS) << 40 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (merge := merges(pair[0] << _BITS | pair[1])) is not None]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        left_over = end
        while heap:
            entry = heappop(heap)
            i = entry & _PLACE
            right = after[i]
            # An entry is stale once either side was merged into something else.
            if symbols[i] < 0 or right == end:
                continue
            merge = merges(symbols[i] << _BITS | symbols[right])
            if merge is None or merge >> _BITS != entry >> 40:
                continue
            symbols[i], symbols[right] = merge & _NUMBER, -1
            left_over -= 1
            after[i] = following = after[right]
            if following < end:
                before[following] = i
                if (merge := merges(symbols[i] << _BITS | symbols[following])) is not None:
                    heappush(heap, (merge >> _BITS) << 40 | i)
            if (left := before[i]) >= 0 and (merge := merges(symbols[left] << _BITS | symbols[i])) is not None:
                heappush(heap, (merge >> _BITS) << 40 | left)
        return left_over

    def text(self, text: str) -> int:
        """Tokens of ``text``; each added token's string counts as one."""
        parts = self._added.split(text)
        count = self.words.__getitem__
        return len(parts) - 1 + sum(sum(map(count, WORDS.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def merge_counter(definition: bytes) -> MergeCounter:
    return MergeCounter(definition)


def count_tokens(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens of each whole text; a null text has as many as an empty one, none.

    The driver reads the tokenizer file (a few megabytes) and broadcasts it.
    """
    with open(tokenizer_path, "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = merge_counter(definition.value)
        return pa.array((counter.text(t.as_py() or "") for t in texts), pa.int64())

    return counts(text)
