"""Token files: ids of whole texts under one length-limited canonical Huffman code.

A token set is a folder of two Parquet tables. ``code`` has the bit length of every id
in use, from which reader and writer build the same code. ``blocks`` has independent
blocks of whole documents in ascending key order: their ids as one bit string, and the
bit offset of every 256th id, from which decoding can begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.chunks import ID_TYPE, slices, word_encoder
from eventmart.session import new_run_dir

#: Longest code word: the decoding table has 2 ** MAX_BITS entries.
MAX_BITS = 18
#: Ids between two checkpoints.
STRIDE = 256
#: A block ends with the document that reaches so many ids.
BLOCK_IDS = 1 << 18

ID_BLOCKS = "part int, block int, doc_ids array<long>, counts array<long>, ids binary"
BLOCKS = (
    "part int, block int, doc_ids array<long>, counts array<long>, n_ids long, "
    "checkpoints array<long>, bits binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bit lengths of an optimal prefix code with words of at most ``max_bits``.

    Package-merge: each level pairs the cheapest items of the last one and sorts the
    pairs among the symbols. ``counts`` are positive; a single symbol takes one bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    symbols = np.asarray(counts)[order].astype(np.int64)
    items, levels = symbols, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(items) // 2 * 2
        pairs = items[0:even:2] + items[1:even:2]
        items = np.concatenate([symbols, pairs])
        by_cost = np.argsort(items, kind="stable")
        items = items[by_cost]
        levels.append(by_cost < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_symbol in reversed(levels):
        chosen = int(is_symbol[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class CanonicalCode:
    """Code words in order of length, then id; built from the lengths alone."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        width = np.int64(1) << (self.bits - lengths)  # table entries that start with the word
        starts = np.concatenate([[0], np.cumsum(width)])[:-1].astype(np.int64)
        size = int(ids.max(initial=0)) + 1
        self.words, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.words[ids] = starts >> (self.bits - lengths)
        self.lengths[ids] = lengths
        self.table_ids = np.zeros(1 << self.bits, np.uint32)
        self.table_lengths = np.ones(1 << self.bits, np.int64)
        used = int(width.sum())
        self.table_ids[:used] = np.repeat(ids, width)
        self.table_lengths[:used] = np.repeat(lengths, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string, and the bit offset of every ``STRIDE``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        total = int(ends[-1]) if len(ids) else 0
        out = np.zeros(total // 64 + 2, np.uint64)
        word, free = starts >> 6, 64 - (starts & 63) - lengths
        code = self.words[ids]
        fits = code << np.maximum(free, 0).astype(np.uint64) >> np.maximum(-free, 0).astype(np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.bitwise_or.reduceat(fits, first)
            over = np.flatnonzero(free < 0)
            out[word[over] + 1] |= code[over] << (64 + free[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: -(-total // 8)], starts[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """All ids; every stretch between checkpoints advances at the same time."""
        raw = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, out = np.array(checkpoints, np.int64), np.empty((len(checkpoints), STRIDE), ID_TYPE)
        last = 8 * (len(window) - 1)
        for i in range(min(STRIDE, n_ids)):
            np.minimum(at, last, out=at)  # the last stretch may end early
            entry = window[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.bits)
            out[:, i] = self.table_ids[entry]
            at += self.table_lengths[entry]
        return out.reshape(-1)[:n_ids]


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))


def tokenize_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of whole documents in ascending order of ``doc_id``, with their ids as 32-bit integers."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = word_encoder(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        block, keys, bodies, size = 0, [], [], 0

        def row() -> pa.RecordBatch:
            counts = pa.array([[len(b) // 4 for b in bodies]], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([keys], pa.list_(pa.int64())),
                 counts, pa.array([b"".join(bodies)])],
                ["part", "block", "doc_ids", "counts", "ids"],
            )

        for batch in slices(batches):
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(doc)
                bodies.append(encode(body) + end)
                size += len(bodies[-1]) // 4
                if size >= BLOCK_IDS:
                    yield row()
                    block, keys, bodies, size = block + 1, [], [], 0
        if keys:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(tokenize, ID_BLOCKS)


def count_ids(blocks: DataFrame) -> DataFrame:
    """``id`` and ``n`` for each token id in the blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in slices(batches, 1):
            found = np.bincount(np.frombuffer(batch.column(0)[0].as_buffer(), ID_TYPE), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["id", "n"])

    return blocks.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _code(spark: SparkSession, folder: str) -> CanonicalCode:
    """The code of a token set. Its rows are bounded by the tokenizer's vocabulary."""
    rows = spark.read.parquet(f"{folder}/code").toPandas()
    return CanonicalCode(rows["id"].to_numpy(np.int64), rows["length"].to_numpy(np.int64))


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of each whole text, ended by ``end_id``, to a new token set.

    Documents lie in ascending order of ``key`` over the numbered blocks. NULL keys come
    first, repeated keys are all kept, and NULL texts give the end id alone. An empty
    table gives an empty set. ``tokenizer`` is a word-end BPE file that every worker can
    open; ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    # Texts are tokenized once: their ids wait in the shared folder until all are counted.
    staged = new_run_dir(spark, "token-ids")
    tokenize_blocks(_texts(docs, key, text), tokenizer, end_id).write.option("compression", "zstd").parquet(staged)
    blocks = spark.read.schema(ID_BLOCKS).parquet(staged)
    counts = count_ids(blocks).toPandas()  # bounded by the vocabulary
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(
        [*zip(counts["id"].tolist(), lengths.tolist())], "id int, length int"
    ).coalesce(1).write.parquet(f"{folder}/code")
    code = spark.sparkContext.broadcast(_code(spark, folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids = np.frombuffer(batch.column(4)[0].as_buffer(), ID_TYPE)
            bits, checkpoints = code.value.encode(ids)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([len(ids)]), pa.array([checkpoints], pa.list_(pa.int64())), pa.array([bits])],
                ["part", "block", "doc_ids", "counts", "n_ids", "checkpoints", "bits"],
            )

    blocks.mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of a token set.

    ``ids`` are little-endian unsigned 32-bit integers. Blocks are decoded on their own,
    in any order.
    """
    code = spark.sparkContext.broadcast(_code(spark, folder))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # Totals of parts are one row for each file; blocks then only look within their part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", "n_ids").join(F.broadcast(parts), "part").select(
        "part", "block", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = {name: batch.column(i)[0] for i, name in enumerate(batch.schema.names)}
            counts = row["counts"].values.to_numpy()
            ends = np.cumsum(counts)
            ids = code.value.decode(
                row["bits"].as_py(), row["checkpoints"].values.to_numpy(), row["n_ids"].as_py()
            )
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
            body = pa.Array.from_buffers(
                pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - counts), body.cast(pa.binary())],
                ["doc_id", "start", "ids"],
            )

    return blocks.join(F.broadcast(starts), ["part", "block"]).select(
        "doc_ids", "counts", "n_ids", "checkpoints", "bits", "start"
    ).mapInArrow(decode, "doc_id long, start long, ids binary")
