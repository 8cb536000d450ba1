"""Packing of tokenized documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words that a worker remembers before it starts again.
REMEMBERED = 1 << 19
#: Characters of the longest word that is remembered; longer ones are encoded each time.
LONGEST = 64
#: Documents that are packed together; they bound a task's memory.
TOGETHER = 1 << 13

#: The words that the tokenizer takes apart a text into, after lower-casing it.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: How byte-level words write the characters up to U+00FF.
_BYTES = {i: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0] for i in range(256)}
_known: dict[int, WordIds] = {}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids (little-endian 32-bit) of what stands between white space, worked out when first asked for."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.words.clear()
        if not chunk.isprintable() or "<|" in chunk or not (chunk.isascii() or max(chunk) <= "\u00ff"):
            ids = self.whole(chunk)
        elif chunk.isalpha():
            ids = self.word(chunk.lower())
        else:
            ids = b"".join(map(self.word, _WORDS.findall(chunk.lower())))
        if len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = packed([t.id for t in self.model.tokenize(word.translate(_BYTES))])
            if len(word) <= LONGEST:
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class OpenWindows:
    """Open windows by their free room, in a segment tree that finds the tightest one for a piece."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room that holds ``length``, if there is one."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) for each length, longest first into the tightest open window of ``size``."""
    windows, placed, count = OpenWindows(size), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take(lengths[i])
        if found is None:
            found, count = (count, size), count + 1
        window, room = found
        placed[i] = window, size - room
        if room > lengths[i]:
            windows.add(window, room - lengths[i])
    return placed


def pack(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences of at most ``size`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. Documents longer than ``size`` are first cut
    into full windows, which are sequences of their own. What remains is packed best-fit decreasing: the longest piece
    first, into the window with the least room that holds it.

    Returns a row for each piece: doc_id, start (the document's tokens before it), length, ids, ids_crc32 (of the ids
    as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the sequence). Without ``with_ids``, the ids
    themselves are left out. A null or empty text is
    one piece that holds only ``end_id``. Rows that repeat an id, or have none, are documents of their own.

    Nothing is shuffled: each task packs what it has read, some thousand documents at a time. The tokenizer must split
    texts at white space, put them in lower case and have byte-level words.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = packed([end_id])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids, "sequence_id", "offset"]
    schema = ", ".join(f"{c} {'binary' if c == 'ids' else 'bigint'}" for c in columns)

    def placed(pieces: list[tuple], first: int) -> pd.DataFrame:
        places = best_fit_decreasing([p[2] for p in pieces], size)
        rows = [(*p, first + window, offset) for p, (window, offset) in zip(pieces, places)]
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(tokenizer.value)
        words = _known.get(key) or _known.setdefault(key, WordIds(tokenizer.value))
        pieces, sequence = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = words.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start:4 * (start + size)]
                    pieces.append((doc_id, start, len(part) // 4, zlib.crc32(part), total, *[part] * with_ids))
                if len(pieces) >= TOGETHER:
                    yield (out := placed(pieces, sequence))
                    sequence, pieces = int(out["sequence_id"].max()) + 1, []
        if pieces:
            yield placed(pieces, sequence)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, schema)
