"""Exact SentencePiece ids of whole texts, and their decoding."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventmart.llm.chunks import ID_TYPE, TABLE_CHUNKS, ChunkTable, packed, slices

#: SentencePiece writes this character for a space.
SPACE = "▁"


@lru_cache(maxsize=4)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> Callable[[list[str | None]], list[bytes]]:
    """Encoder of whole texts, equal to the library's ``encode``.

    Needs a model whose pieces hold spaces only at their start, that puts a space before
    each text and leaves characters as they are. Runs of spaces stay with the word that
    follows them, as their merges depend on each other.
    """
    model = _processor(path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError(f"{path} has pieces that cross a space")

    def encode(chunk: str) -> bytes:
        # The model adds the first space itself, but not to an empty text.
        return packed(model.encode(chunk) if chunk else [model.piece_to_id(SPACE)])

    table = ChunkTable(encode)

    def split(text: str | None) -> list[str]:
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if text[0] != " " and "  " not in text:
            return text.split(" ")
        return [chunk[1:] for chunk in re.findall(" +[^ ]*", " " + text)]

    def encode_texts(texts: list[str | None]) -> list[bytes]:
        # One call for all new chunks takes a quarter of the time of single calls.
        new = [*{chunk for text in texts for chunk in split(text) if chunk and chunk not in table}]
        if len(table) + len(new) > TABLE_CHUNKS:
            table.clear()
        table.update(zip(new, map(packed, model.encode(new, num_threads=1))))
        return [b"".join(map(table.__getitem__, split(text))) for text in texts]

    return encode_texts


def _with_column(df: DataFrame, name: str, kind: T.DataType, values: Callable, source: str) -> DataFrame:
    """The columns of ``df`` and ``name``, made from ``source`` in Arrow batches."""
    df = df.drop(name) if name != source else df
    at = df.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, values(batch.column(at))], [*batch.schema.names, name]
            )

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def encode_pieces(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``pieces``: the ids of each whole text, without begin or end ids.

    NULL and empty texts get an empty array. Other columns stay; one named ``pieces``
    is replaced. ``model`` is a path that every worker can open.
    """

    def ids(texts: pa.Array) -> pa.Array:
        rows = piece_encoder(model)(texts.to_pylist())
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(rows), ID_TYPE).astype(np.int32)))

    return _with_column(df, "pieces", T.ArrayType(T.IntegerType()), ids, text)


def decode_pieces(df: DataFrame, model: str, pieces: str = "pieces") -> DataFrame:
    """Add ``decoded``: the text of each array of ids. NULL and empty arrays give an empty text."""

    def texts(ids: pa.Array) -> pa.Array:
        decode = _processor(model).decode
        return pa.array([decode(row) if row else "" for row in ids.to_pylist()], pa.string())

    return _with_column(df, "decoded", T.StringType(), texts, pieces)
