"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.chunks import ID_TYPE, ChunkTable, packed, slices

#: Labelled texts that are compared; a larger set is sampled by hash.
MAX_EXAMPLES = 20_000
#: Terms with extra weight: those most tied to the label.
MAX_TERMS = 1_000
#: Least chi-square of such a term; chance stays below it among millions of terms.
MIN_CHI_SQUARE = 30.0
#: Weight of the tied terms' cosine beside that of all words.
TIED_WEIGHT = 1.0
#: Examples that vote on a text; ties with the last one vote too.
NEIGHBOURS = 25
#: Words in at least this share of the examples are compared by a matrix product.
COMMON = 0.05
#: Chunks of text that a worker remembers, beside the index.
CHUNKS = 200_000
#: Texts that are compared with the examples at once.
TEXTS = 100
#: Weight of the share of toxic examples in every vote.
PRIOR_VOTES = 1.0

LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(chunk: str) -> set[str]:
    """The words of a chunk and their beginnings of 4 to 6 letters (``*`` marks those)."""
    words = LETTERS.findall(chunk)
    return {*words, *(w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) >= n)}


def _chunks(text: str | None) -> list[str]:
    return (text or "").lower().split()


class Vocabulary:
    """Places of the terms in a vector: those tied to the label, then every word of the examples."""

    def __init__(self, tied: list[str], words: list[str]):
        self.tied, self.words = tied, words

    def __len__(self) -> int:
        return len(self.tied) + len(self.words)

    @cached_property
    def _table(self) -> ChunkTable:
        tied = {t: i for i, t in enumerate(self.tied)}
        words = {w: i for i, w in enumerate(self.words, len(tied))}
        return ChunkTable(limit=CHUNKS, encode=lambda chunk: packed(
            [tied[t] for t in word_terms(chunk) if t in tied] + [words[w] for w in LETTERS.findall(chunk) if w in words]
        ))

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms in a text, in order, and how often it has each."""
        found = b"".join(map(self._table.__getitem__, _chunks(text)))
        return np.unique(np.frombuffer(found, ID_TYPE), return_counts=True)


def learn_vocabulary(examples: DataFrame) -> Vocabulary:
    """All words of the examples, and the terms whose presence says most about ``toxic``, by chi-square."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        table = ChunkTable(word_terms)
        for batch in slices(batches):
            for text, labels, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                terms = set().union(*map(table.__getitem__, set(_chunks(text))))
                for kind, n in ((0, labels - toxic), (1, toxic)):
                    if n:
                        seen[kind].update(dict.fromkeys(terms, n))
        terms = [*{*seen[0], *seen[1]}]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([seen[i][t] for t in terms], pa.int64()) for i in (0, 1))],
            ["term", "clean", "toxic"],
        )

    rows = examples.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (rows.toxic or 0) / max(rows.n or 0, 1)
    counted = examples.select("text", "n", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy(
        "term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist()
    try:
        words = counted.where(~F.col("term").endswith("*")).select("term").toArrow().column(0).to_pylist()
        if not 0 < share < 1:
            return Vocabulary([], sorted(words))
        expected = (F.col("clean") + F.col("toxic")) * share
        best = (
            counted.withColumn("chi", (F.col("toxic") - expected) ** 2 / (expected * (1 - share)))
            .where((F.col("toxic") > expected) & (F.col("chi") >= MIN_CHI_SQUARE))
            .orderBy(F.desc("chi"), "term").limit(MAX_TERMS)
        )
        return Vocabulary([r.term for r in best.select("term").collect()], sorted(words))
    finally:
        counted.unpersist()


def document_frequencies(docs: DataFrame, vocabulary: Broadcast[Vocabulary], text: str = "text") -> tuple[np.ndarray, int]:
    """Documents of the whole corpus that hold each term, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        found = np.zeros(len(terms) + 1, np.int64)  # the last one counts documents
        for batch in slices(batches):
            found[-1] += batch.num_rows
            for body in batch.column(0).to_pylist():
                found[terms.count(body)[0]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(found[held])], ["t", "n"])

    rows = docs.select(text).mapInArrow(count, "t int, n long").groupBy("t").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(vocabulary.value) + 1)
    found[rows.column("t").to_numpy()] = rows.column("n").to_numpy()
    return found[:-1], int(found[-1])


def _places(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of the chosen lists lie, one list after the other, and the lists' sizes."""
    first = starts[chosen]
    sizes = starts[chosen + 1] - first
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0), sizes


class ExampleIndex:
    """Examples as TF-IDF vectors of all their words, and the exact search for the nearest.

    Examples with equal counts share one entry, so copies cost nothing. Common words are
    compared by a matrix product and others by lists of the entries that have them; both
    in single precision. The entries that can be among the nearest are then compared in
    double precision.
    """

    def __init__(self, vocabulary: Vocabulary, idf: np.ndarray, examples: Iterable[tuple[int | None, int, int, bytes, bytes]]):
        """``examples`` are key, labels, toxic labels, places and counts, the last two packed."""
        self.vocabulary, self.idf = vocabulary, idf
        entries: dict[tuple[bytes, bytes], list] = {}  # places, counts -> [examples, toxic ones, least key]
        for key, labels, toxic, places, counts in examples:
            entry = entries.setdefault((places, counts), [0, 0, key])
            entry[0] += labels
            entry[1] += toxic
            entry[2] = key if entry[2] is None else entry[2] if key is None else min(entry[2], key)
        n, toxic = (sum(x[i] for x in entries.values()) for i in (0, 1))
        self.share = toxic / n if n else 0.5
        plain = entries.pop((b"", b""), [0, 0, None])
        self.plain = (plain[1] + PRIOR_VOTES * self.share) / (plain[0] + PRIOR_VOTES)

        order = sorted(entries)
        self.votes = np.array([entries[x][:2] for x in order], float).reshape(-1, 2)
        self.keys = [entries[x][2] for x in order]
        self.starts = np.cumsum([0, *(len(places) // ID_TYPE.itemsize for places, _ in order)])
        self.terms, counts = (np.frombuffer(b"".join(x[i] for x in order), ID_TYPE) for i in (0, 1))
        self.counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        """Weights of the entries, and the same by term; each worker makes them, so little is sent.

        ``row`` is the place of a common word in ``matrix`` and -1 for others, which have
        the lists ``owners`` and ``values`` from ``lists`` on.
        """
        n, spans = len(self.keys), [*zip(self.starts.tolist(), self.starts[1:].tolist())]
        weights = np.concatenate([
            np.zeros(0, np.float32), *(self.vector(self.terms[a:b], self.counts[a:b].astype(float)).astype(np.float32) for a, b in spans)
        ])
        held = np.bincount(self.terms, minlength=len(self.vocabulary))
        common = np.flatnonzero(held >= max(1, COMMON * n))
        row = np.full(len(self.vocabulary), -1, np.int32)
        row[common] = np.arange(len(common))
        entries, rows = np.repeat(np.arange(n), np.diff(self.starts)), row[self.terms]
        matrix = np.zeros((len(common), n), np.float32)
        matrix[rows[rows >= 0], entries[rows >= 0]] = weights[rows >= 0]
        others = np.flatnonzero(rows < 0)
        others = others[np.argsort(self.terms[others], kind="stable")]
        lists = np.concatenate([[0], np.cumsum(np.where(row < 0, held, 0))])
        return weights, row, matrix, lists, entries[others].astype(np.int32), weights[others]

    def vector(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of length 1: all words, beside them the tied terms with a length of their own."""
        weights = (1 + np.log(counts)) * self.idf[places]
        cut = np.searchsorted(places, len(self.vocabulary.tied))
        for part, size in ((weights[:cut], TIED_WEIGHT ** 0.5), (weights[cut:], 1.0)):
            if len(part):
                part *= size / np.sqrt(part @ part)
        return weights / np.sqrt(weights @ weights) if len(weights) else weights

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Nearest entries and their cosines for each query, until ``NEIGHBOURS`` examples are found."""
        entry_weights, row, matrix, lists, owners, values = self._tables
        common = np.zeros((len(queries), len(matrix)), np.float32)
        for i, (places, weights) in enumerate(queries):
            rows = row[places]
            common[i, rows[rows >= 0]] = weights[rows >= 0]
        full, n = np.zeros(len(self.vocabulary)), len(self.keys)
        for (places, weights), rough in zip(queries, common @ matrix):
            rare = row[places] < 0
            at, sizes = _places(lists, places[rare])
            rough = rough + np.bincount(owners[at], values[at] * np.repeat(weights[rare], sizes), n)
            least = np.partition(rough, n - NEIGHBOURS)[n - NEIGHBOURS] if n > NEIGHBOURS else 0
            near = np.flatnonzero((rough > 0) & (rough >= least - 1e-4))  # far more than rounding can move them
            if not len(near):
                yield near, np.zeros(0)
                continue
            full[places] = weights
            at, sizes = _places(self.starts, near)
            products = full[self.terms[at]] * entry_weights[at]
            full[places] = 0
            cosines = np.round(np.add.reduceat(products, np.cumsum(sizes) - sizes), 6)
            order = np.lexsort((near, -cosines))
            near, cosines = near[order], cosines[order]
            last = min(int(np.searchsorted(np.cumsum(self.votes[near, 0]), NEIGHBOURS)), len(near) - 1)
            yield near[cosines >= cosines[last]], cosines[cosines >= cosines[last]]

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[int], list[float]]]:
        """Share of toxic votes weighted by cosine; keys and cosines of the closest entries.

        A text without any known word is as toxic as the examples without words.
        """
        counts = [self.vocabulary.count(text) for text in texts]
        found = self.nearest([(places, self.vector(places, n)) for places, n in counts if len(places)])
        for places, _ in counts:
            if not len(places):
                yield self.plain, [], []
                continue
            near, cosines = next(found)
            votes = self.votes[near]
            score = (cosines @ votes[:, 1] + PRIOR_VOTES * self.share) / (cosines @ votes[:, 0] + PRIOR_VOTES)
            shown = [(self.keys[i], c) for i, c in zip(near[:5].tolist(), cosines.tolist()) if self.keys[i] is not None]
            yield float(score), [k for k, _ in shown], [c for _, c in shown]


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Examples for ``score_toxicity`` from documents and a table of their labels (``key``, ``toxic``).

    Labels meet hashes of the texts first. Only the ``MAX_EXAMPLES`` distinct texts that are
    used are then read, so no other text is shuffled. Copies of a text add up their labels.
    """
    hashed = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    known = labels.select(F.col(f"`{key}`").alias("key"), "toxic").where(F.col("toxic").isNotNull())
    chosen = hashed.select("key", "hash").join(known, "key").groupBy("hash").agg(
        F.min("key").alias("key"), F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    ).orderBy("hash").limit(MAX_EXAMPLES)
    texts = hashed.select("hash", "text").join(F.broadcast(chosen), "hash")
    return texts.groupBy("hash", "key", "n", "toxic").agg(F.first("text").alias("text")).drop("hash")


def index_examples(docs: DataFrame, labelled: DataFrame, text: str = "text") -> ExampleIndex:
    """Index of labelled texts (see ``score_toxicity``), with term statistics of all ``docs``.

    At most ``MAX_EXAMPLES`` distinct texts are indexed, those with the smallest hashes; each
    has the labels of all its copies. Rows without a label are left out; NULL texts count as empty.
    """
    labels = F.col("n") if "n" in labelled.columns else F.lit(1)
    examples = labelled.where(F.col("toxic").isNotNull()).select(
        F.col("key").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        labels.cast("long").alias("n"), F.col("toxic").cast("long"),
    ).withColumn("hash", F.xxhash64("text"))
    # Only hashes are sorted and sent; they then pick the texts.
    chosen = examples.select("hash").distinct().orderBy("hash").limit(MAX_EXAMPLES)
    examples = examples.join(F.broadcast(chosen), "hash", "left_semi").groupBy("hash").agg(
        F.min("key").alias("key"), F.first("text").alias("text"), F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    ).drop("hash").persist()
    try:
        vocabulary = docs.sparkSession.sparkContext.broadcast(learn_vocabulary(examples))
        frequencies, n = document_frequencies(docs, vocabulary, text)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms = vocabulary.value
            for batch in slices(batches):
                found = [[part.astype(ID_TYPE).tobytes() for part in terms.count(body)] for body in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *batch.columns[2:], *(pa.array([f[i] for f in found], pa.binary()) for i in (0, 1))],
                    ["key", "n", "toxic", "places", "counts"],
                )

        rows = examples.select("key", "text", "n", "toxic").mapInArrow(
            count, "key long, n long, toxic long, places binary, counts binary"
        ).toArrow()  # at most MAX_EXAMPLES vectors
    finally:
        examples.unpersist()
    idf = np.log((n + 1) / (frequencies + 1)) + 1
    return ExampleIndex(vocabulary.value, idf, zip(*(column.to_pylist() for column in rows.columns)))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and its ``evidence`` to each document.

    ``labelled`` has ``key``, ``text`` and ``toxic`` (0 or 1) of the examples; with a column
    ``n`` a row stands for so many labels, and ``toxic`` is their sum. A text is
    a vector of all its words that examples have, weighted by TF-IDF over all documents;
    terms that tell toxic examples from others have extra weight. Its nearest examples by
    cosine vote with their cosine as weight. ``evidence`` has up to five of them as arrays
    ``keys`` and ``cosines``.

    NULL and empty texts score as examples without words; equal texts score the
    same; without labels every score is 0.5. An empty table gives no rows. Other columns
    stay; those named like the added ones are replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_examples(docs, labelled, text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = index.value
        for batch in slices(batches, TEXTS):
            scores, keys, cosines = zip(*examples.score(batch.column(at).to_pylist()))
            evidence = pa.StructArray.from_arrays(
                [pa.array(keys, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))], ["keys", "cosines"]
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), evidence], [*batch.schema.names, "score", "evidence"]
            )

    docs = docs.drop("score", "evidence")
    at = docs.columns.index(text)
    added = T.StructType.fromDDL("score double, evidence struct<keys: array<bigint>, cosines: array<double>>")
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added.fields]))
