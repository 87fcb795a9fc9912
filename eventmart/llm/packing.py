"""Harmonic packing: documents cut into full sequences with hardly any padding."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventmart.llm.chunks import slices, word_encoder

#: Shorter rests than capacity / CLASSES aren't sorted into classes.
CLASSES = 32

PIECES = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class HarmonicPacker:
    """Sequences of at most ``capacity`` ids from the documents of one task.

    Class k takes pieces of exactly capacity // k ids, so k of them fill a sequence. A
    document is cut from the front into the largest classes that fit; its short rest
    joins a stream that tops up sequences and is packed in order of arrival. At the end
    the pieces of unfinished sequences join that stream as well, and what is left is
    cut into sequences whose lengths are powers of two. The ids held at any time are
    bounded by ``CLASSES`` sequences and the stream of one.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.rests: deque = deque()
        self.rest_ids = 0

    def _close(self, pieces: list, length: int) -> Iterator[tuple]:
        """One sequence of the pieces, topped up from the stream to ``length`` ids."""
        gap = length - sum(len(p[2]) // 4 for p in pieces)
        while gap and self.rests:
            doc, start, ids, total = self.rests.popleft()
            if len(ids) // 4 > gap:
                self.rests.appendleft((doc, start + gap, ids[4 * gap:], total))
                ids = ids[:4 * gap]
            pieces.append((doc, start, ids, total))
            gap -= len(ids) // 4
            self.rest_ids -= len(ids) // 4
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.next_sequence, offset
            offset += len(ids) // 4
        self.next_sequence += 1

    def _add_rest(self, piece: tuple) -> None:
        self.rests.append(piece)
        self.rest_ids += len(piece[2]) // 4

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        total, start, capacity = len(ids) // 4, 0, self.capacity
        while (left := total - start) >= max(1, capacity // CLASSES):
            k = 1 if left >= capacity else -(-capacity // left)
            while capacity // k > left:
                k += 1
            length = capacity // k
            self.waiting[k].append((doc, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(self.waiting[k]) == k:
                yield from self._close(self.waiting.pop(k), capacity)
        if left:
            self._add_rest((doc, start, ids[4 * start:], total))
            if self.rest_ids >= capacity:
                yield from self._close([], capacity)

    def finish(self) -> Iterator[tuple]:
        for k in sorted(self.waiting):
            for piece in self.waiting[k]:
                self._add_rest(piece)
                if self.rest_ids >= self.capacity:
                    yield from self._close([], self.capacity)
        self.waiting.clear()
        while self.rest_ids:
            yield from self._close([], 1 << (self.rest_ids.bit_length() - 1))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` ids.

    Each text is tokenized, ends with ``end_id``, and is cut into pieces: ``doc_id``,
    ``start`` (ids of the document before the piece), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every id lies in exactly one piece. A sequence is full or its length is a power of
    two; only one that closes before its worker has a short rest may lack a few ids. Workers fill their sequences on their own: nothing is
    shuffled, and a repeated task gives the same sequences.

    NULL and empty texts give the end id alone; repeated rows are packed each; an empty
    table gives no pieces. Other columns are left out. ``tokenizer`` is the path of a
    word-end BPE file that every worker can open.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def table(rows: list) -> pa.RecordBatch:
            doc, start, ids, total, sequence, offset = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip((doc, start, ids, total, sequence, offset), types)], names
            )

        for batch in slices(batches):
            rows: list = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.extend(packer.add(doc, encode(body) + end))
            if rows:
                yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(pack, PIECES)
