"""Periodic runs: stretches of a text that say the same words over and over."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.chunks import slices

#: Start (word number from 0), length and smallest period, all in words.
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """One number for each word, equal for equal words of one text only.

    Every text is followed by a number of its own, so no repeat reaches beyond a text.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, len(text))
    words = np.empty(len(text) + len(texts), np.int64)
    words[np.arange(len(text)) + text] = text * len(numbers) + ids
    words[np.cumsum(sizes + 1) - 1] = len(texts) * len(numbers) + np.arange(len(texts))
    return words


def _firsts(new: np.ndarray) -> np.ndarray:
    """For each place the last place up to it where ``new`` is true."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places in the order of the texts that start there, and their ranks by 1, 2, 4, ... words.

    Only places that still tie with another are sorted again, so ordinary prose ends
    after a few rounds over few places.
    """
    places = np.argsort(words, kind="stable")
    new = np.r_[True, np.diff(words[places]) != 0]
    rank = np.empty(len(words), np.int64)
    rank[places] = _firsts(new)
    ranks, reach = [rank.copy()], 1
    tied = places[~(new & np.r_[new[1:], True])]
    while len(tied):
        keys = rank[tied] * len(words) + rank[tied + reach]
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        old = rank[tied]
        new = np.r_[True, np.diff(keys) != 0]
        rank[tied] = old + _firsts(new) - _firsts(np.r_[True, np.diff(old) != 0])
        tied = tied[~(new & np.r_[new[1:], True])]
        ranks.append(rank.copy())
        reach *= 2
    order = np.empty(len(words), np.int64)
    order[rank] = np.arange(len(words))
    return order, ranks


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the texts at places ``a`` and ``b`` have in common at their start."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][a + length] == ranks[level][b + length]
        length += same * (1 << level)
    return length


def repeated_groups(
    words: np.ndarray, least: int, repeats: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Subtrees of the LCP-interval tree that can hold runs: sorted suffixes, shared lengths.

    All suffixes of a group share at least ``least`` words. Groups whose closest places
    are too far apart for their longest repeat hold no run and are left out.
    """
    order, ranks = sort_suffixes(words)
    level = min(least.bit_length(), len(ranks)) - 1
    after = 1 + np.flatnonzero(ranks[level][order[:-1]] == ranks[level][order[1:]])
    shared = shared_words(ranks, order[after - 1], order[after])
    after, shared = after[shared >= least], shared[shared >= least]
    if not len(after):
        return
    starts = np.flatnonzero(np.r_[True, np.diff(after) != 1])
    ends = np.r_[starts[1:], len(after)]
    members = np.repeat(np.arange(len(starts)), ends - starts + 1)
    places = order[after[starts[members]] - 1 + np.arange(len(members)) - (starts + np.arange(len(starts)))[members]]
    by_place = places[np.lexsort((places, members))]
    gaps = np.r_[np.diff(by_place), 0]
    gaps[ends + np.arange(len(ends))] = len(words)  # from one group to the next
    closest = np.minimum.reduceat(gaps, starts + np.arange(len(starts)))
    longest = np.maximum.reduceat(shared, starts)
    for i in np.flatnonzero((repeats - 1) * closest <= longest):
        first = starts[i] + i
        yield places[first:ends[i] + i + 1].tolist(), shared[starts[i]:ends[i]].tolist()


def maximal_pairs(
    places: list[int], shared: list[int], left: np.ndarray, least_words: int, repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Start, length and distance of the maximal pairs close enough to be runs.

    The tree is built from its leaves up. An interval holds its places in order, each with
    the class of its left word. Two places from different children share exactly the
    interval's length, so they can't be extended to the right; of different left classes,
    they can't be extended to the left either. Of all pairs only neighbours can stand one
    smallest period apart, so each place of the smaller child looks at two places of the
    larger one, and long repetitions take no more than n log n steps.
    """
    def join(a: list[int], b: list[int], length: int) -> Iterator[tuple[int, int, int]]:
        small, large = sorted((a, b), key=len)
        for x in small:
            at = bisect_left(large, x)
            for y in large[max(at - 1, 0):at + 1]:
                gap = abs(x - y)
                if (repeats - 1) * gap <= length and gap + length >= least_words and left[x] != left[y]:
                    yield min(x, y), gap + length, gap
        for x in small:
            insort(large, x)
        intervals.append(large)

    intervals, links = [[places[0]]], []
    for place, length in zip(places[1:], shared):
        while links and links[-1] > length:
            yield from join(intervals.pop(), intervals.pop(), links.pop())
        intervals.append([place])
        links.append(length)
    while links:
        yield from join(intervals.pop(), intervals.pop(), links.pop())


def text_runs(texts: list[list[bytes]], least_words: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text, by start and then period."""
    words = number_words(texts)
    least = min(max(least_words - q, (repeats - 1) * q) for q in range(1, least_words + 1))
    left = np.r_[-1, words[:-1]]  # the mark after the text before is a class of its own
    periods: dict[tuple[int, int], int] = {}
    for places, shared in repeated_groups(words, least, repeats):
        for start, length, gap in maximal_pairs(places, shared, left, least_words, repeats):
            # A run is also found at multiples of its period.
            periods[start, length] = min(gap, periods.get((start, length), gap))
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in periods.items():
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without the repeats: of each run its first period stays."""
    if runs:
        steps = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def _add_runs(batches: Iterator[pa.RecordBatch], least_words: int, repeats: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUNS.elementType.fields]))
    for batch in slices(batches):
        texts = [(text or b"").split() for text in batch.column("body").to_pylist()]
        found = text_runs(texts, least_words, repeats)
        rows = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
        collapsed = [collapse(words, runs).decode() for words, runs in zip(texts, found)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(rows, kind), pa.array(collapsed, pa.string())],
            ["doc", "runs", "collapsed"],
        )


def find_runs(docs: DataFrame, text: str = "text", least_words: int = 6, repeats: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with each run cut down to its first period.

    Words are what stands between ASCII white space. A run is a stretch of at least
    ``least_words`` words with a smallest period that fits ``repeats`` times or more, as
    long as it goes. Runs may overlap. Texts are worked on by themselves where they lie,
    without a shuffle. NULL and empty texts give no runs and an empty ``collapsed``;
    repeated rows are treated alike; input columns named ``runs`` or ``collapsed`` are
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(f"`{text}`").cast("binary").alias("body"))
    schema = T.StructType([rows.schema["doc"], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    work = partial(_add_runs, least_words=least_words, repeats=repeats)
    return rows.mapInArrow(work, schema).select("doc.*", "runs", "collapsed")
