"""Sets of word shingles as sorted 64-bit hashes, and their PartEnum signatures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from eventmart.llm.chunks import ChunkTable

#: Sizes of a band grow by this factor at most.
BAND_GROWTH = 1.5
#: Cells of a partition; a signature leaves out one of them.
CELLS = 3

#: The lowest bits of a signature tell its band from its neighbours.
BAND_BITS = np.uint64(3)

#: Odd constants that spread bits when multiplied modulo 2 ** 64.
FACTOR, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * STEP
    return h ^ h >> np.uint64(29)


class ShingleSets:
    """Turns texts into sets of ``words``-word shingles.

    Only A-Z are lower-cased and words end at ASCII white space. A text with fewer words
    is one shingle; a text without words is the empty set.
    """

    def __init__(self, words: int):
        self.words = words
        self.table = ChunkTable(lambda word: xxhash.xxh64_digest(word))

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.frombuffer(b"".join(map(self.table.__getitem__, words)), np.uint64)
        n = min(self.words, len(words))
        shingles = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            shingles = (shingles + hashes[i:len(words) - n + 1 + i]) * FACTOR
            shingles ^= shingles >> np.uint64(31)
        return np.unique(mix(shingles))


def set_id(elements: np.ndarray) -> int:
    """A 64-bit digest of a set; equal sets have equal ids."""
    return int(np.uint64(mix(elements + FACTOR).sum(dtype=np.uint64) + np.uint64(len(elements))).astype(np.int64))


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    percent: int

    def links(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def most_apart(self, sizes: int) -> int:
        """Most elements in just one of two linked sets that have ``sizes`` elements together."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def least_shared(self, size: int, high: int, parts: int) -> int:
        """Fewest signatures that a set of ``size`` shares with any set it links with, in a band up to ``high``.

        A partition without differences shares all ``CELLS`` signatures and one with a single
        differing cell shares one: the first difference in a partition costs two, the second one.
        """
        apart = self.most_apart(size + min(high, 100 * size // self.percent))
        return max(1, CELLS * parts - 2 * min(apart, parts) - max(0, apart - parts))

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """Number, first and last size of the bands in which a set can meet an equal or larger one."""
        number, low, found = 0, 1, []
        while low * self.percent <= 100 * size:
            high = max(low, int(low * BAND_GROWTH) - 1)
            if high >= size:
                found.append((number, low, high))
            number, low = number + 1, high + 1
        return found


def signatures(elements: np.ndarray, similarity: Similarity) -> list[dict]:
    """PartEnum signatures of a set in each of its bands: ``buckets``, the ``least`` number
    of them that it shares with a linked set, and the ``band`` in their lowest bits.

    In a band, linked sets differ in at most k elements. The domain is cut into
    (k + 1) / 2 partitions, so some partition holds at most one difference, and each
    partition into ``CELLS`` cells, so all but one of its cells agree. A signature
    hashes the elements in all cells of a partition but one, for each cell left out.
    """
    out = []
    mixed = mix(elements)
    for number, low, high in similarity.bands(len(elements)):
        band = np.uint64(number) & BAND_BITS
        k = similarity.most_apart(2 * high)
        if k == 0:
            whole = mix(mixed.sum(dtype=np.uint64, keepdims=True) * FACTOR + np.uint64(low))
            out.append({"buckets": (whole & ~BAND_BITS | band).view(np.int64), "least": 1, "band": int(band)})
            continue
        parts = (k + 2) // 2
        cell = (elements >> np.uint64(32)) * np.uint64(parts * CELLS) >> np.uint64(32)
        first = np.flatnonzero(np.diff(cell, prepend=np.uint64(parts * CELLS)))
        sums = np.zeros(parts * CELLS, np.uint64)
        sums[cell[first]] = np.add.reduceat(mixed, first)
        sums = sums.reshape(parts, CELLS)
        rest = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        place = np.arange(parts * CELLS, dtype=np.uint64).reshape(parts, CELLS) + np.uint64(low << 32)
        found = mix(rest * FACTOR + mix(place * STEP + FACTOR)).ravel() & ~BAND_BITS | band
        least = similarity.least_shared(len(elements), high, parts)
        out.append({"buckets": found.view(np.int64), "least": least, "band": int(band)})
    return out


class SeenSignatures:
    """Tells repeated signatures from those that occur once, block by block.

    Each different signature is kept once, with the set that had it first.
    """

    def __init__(self):
        self.values, self.owners, self.alone = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def repeated(self, ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets and their signatures that are known to be repeated since this block.

        A signature's first set is returned when the second one comes.
        """
        order = np.argsort(values, kind="stable")
        ids, values = ids[order], values[order]
        found, first, count = np.unique(values, return_index=True, return_counts=True)
        at = np.searchsorted(self.values, found)
        known = np.zeros(len(found), bool)
        inside = at < len(self.values)
        known[inside] = self.values[at[inside]] == found[inside]
        again = np.repeat(known | (count > 1), count)
        late = at[known][self.alone[at[known]]]
        self.alone[late] = False
        out = np.concatenate([ids[again], self.owners[late]]), np.concatenate([values[again], self.values[late]])
        new = ~known
        self.values = np.insert(self.values, at[new], found[new])
        self.owners = np.insert(self.owners, at[new], ids[first[new]])
        self.alone = np.insert(self.alone, at[new], count[new] == 1)
        return out


def differences(center: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Elements in just one of two sets, those that the center lacks first."""
    return np.concatenate([
        np.setdiff1d(other, center, assume_unique=True), np.setdiff1d(center, other, assume_unique=True)
    ])


def rarest_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Each set as numbers that stand for its elements, ascending; common elements have high numbers."""
    _, element, count = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ends = np.cumsum([len(s) for s in sets])
    return [np.sort(part) for part in np.split(rank[element], ends[:-1])] if sets else []


def links_beside_center(
    center: int, sizes: list[int], apart: list[np.ndarray], linked: list[bool], similarity: Similarity
) -> list[tuple[int, int]]:
    """Links among sets that were compared with one center, as pairs of positions.

    ``center`` and ``sizes`` count elements, ``apart`` has the ``differences`` from the
    center, ``linked`` tells which sets link with it. Pairs that other links connect
    already are left out, so there are fewer links than sets.

    Let D be a set's differences and b = (100 - percent) / (100 + percent). If y doesn't
    link with the center and x links with y, they share more than
    (|Dx| - b (|x| - |center|)) / 2 differences. By the prefix rule they then meet on the
    first |Dx| - that many differences of x, in one order for all sets: the rarest come
    first, so that few unrelated sets meet. Where x links
    with the center, y may need more of its own: those left by (|Dy| - b (|y| + |center|)) / 2.
    """
    less, more = 100 - similarity.percent, 100 + similarity.percent
    apart = rarest_first(apart)
    parent = list(range(len(sizes) + 1))  # the last one stands for the center

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def keys(i: int, size: int) -> list[int]:
        shared = (len(apart[i]) * more - less * size) // (2 * more) + 1
        return apart[i][: max(0, len(apart[i]) - max(1, shared) + 1)].tolist()

    near: dict[int, list[int]] = {}
    free: dict[int, list[int]] = {}
    for i, joined in enumerate(linked):
        if joined:
            parent[i] = len(sizes)
            for key in keys(i, sizes[i] - center):
                near.setdefault(key, []).append(i)
    found = []
    for i in (i for i, joined in enumerate(linked) if not joined):
        first = keys(i, sizes[i] - center)
        partners = {j for key in first for j in free.get(key, ())}
        partners.update(j for key in keys(i, sizes[i] + center) for j in near.get(key, ()))
        for j in partners:
            if root(i) == root(j):
                continue
            common = len(np.intersect1d(apart[i], apart[j], assume_unique=True))
            distance = len(apart[i]) + len(apart[j]) - 2 * common
            if similarity.links((sizes[i] + sizes[j] - distance) // 2, sizes[i], sizes[j]):
                parent[root(i)] = root(j)
                found.append((i, j))
        for key in first:
            free.setdefault(key, []).append(i)
    return found
