"""Tokenize texts by way of their distinct white-space chunks.

Tokens never cross the white space between words, so each distinct chunk is
tokenized once for a worker and its ids are joined back by position. Tables live
as long as the Python worker and start afresh when they are full, so their memory
is bounded however large the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Chunks that a worker keeps: about 100 MB.
TABLE_CHUNKS = 500_000
#: Texts that are worked on at once; bounds what a worker holds beside one Arrow batch.
ROWS = 500

ID_TYPE = np.dtype("<u4")

#: Marks after a word that the tokenizer splits from it.
MARKS = ".,;:!?#*$%&"


class ChunkTable(dict):
    """Chunk of text -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = TABLE_CHUNKS):
        self._encode, self._limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[chunk] = self._encode(chunk)
        return ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


@lru_cache(maxsize=4)
def word_encoder(path: str) -> Callable[[str | None], bytes]:
    """Encoder of whole texts with a word-end BPE file of the ``tokenizers`` library.

    For tokenizers that drop white space and split letters from other characters.
    Plain words go straight to the merges; anything else takes the full tokenizer.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges = tokenizer.model

    def encode(chunk: str) -> bytes:
        return packed(tokenizer.encode(chunk, add_special_tokens=False).ids)

    def plain(word: str) -> bytes:
        return packed([t.id for t in merges.tokenize(word)])

    words, others = ChunkTable(plain), ChunkTable(encode)

    def split(chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        # Accented letters up to U+017F are single characters, but lower-casing can add a mark that joins the next one.
        if not word.lower().isalpha() or max(word) > "\u017f":
            return encode(chunk)
        ids = words[word.lower()] if word.isascii() else others[word]
        return ids + others[chunk[len(word):]] if len(word) < len(chunk) else ids

    table = ChunkTable(split)
    return lambda text: b"".join(map(table.__getitem__, (text or "").replace("\n", " ").split(" ")))


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
