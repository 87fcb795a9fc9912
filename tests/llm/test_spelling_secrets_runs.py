"""Spelling variants, secret scans and periodic runs against plain-Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from eventmart.llm import secrets
from eventmart.llm.periodic_runs import find_runs, text_runs
from eventmart.llm.secrets import ALLOWED, ALPHABET, LEAST_ENTROPY, WINDOW, find_secrets

DOCS = "doc_id long, text string"


def plain_near(words: set[str]) -> dict[str, set[str]]:
    letters = sorted(set("".join(words)))
    near = {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b}
        edits |= {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = (edits & words) - {w}
    return near


def entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def plain_secrets(text: str | None) -> list[tuple[int, int, str]]:
    text, found = text or "", []
    for m in re.finditer(secrets.PATTERNS["assign"], text):
        if len(m.group(1)) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    for m in re.finditer("[A-Za-z0-9+/_-]+", text):
        s = m[0]
        if re.fullmatch("AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}", s) or any(re.search(a, s) for a in ALLOWED):
            continue
        if re.search("[0-9]", s) and re.search("[A-Za-z]", s):
            least = LEAST_ENTROPY["hex" if re.fullmatch("[0-9A-Fa-f]+", s) else "other"]
            at = [i for i in range(len(s) - WINDOW + 1) if entropy(s[i:i + WINDOW]) >= least - 1e-9]
            found += [(m.start() + at[0], 3, m.start() + at[-1] + WINDOW, "random")] if at else []
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_equal_a_plain_scan(spark):
    dice = random.Random(3)
    # Made-up credentials and fragments of them, for this test only.
    parts = ["password", "Secret", "api_key", "=", ":", " ", '"', "AKIA", "😀", "é", "\n", "abcdef12",
             "0123456789abcdef", "XYZ9", "word ", "/", "-", "2024-01-02", "example", "ABCDEFGH", "Qx7", "zP3k", "m9Lw"]
    texts = [None, "", "token token " * 500 + "token=abcdef"]
    texts += ["".join(dice.choice(parts) for _ in range(dice.randrange(60))) for _ in range(800)]
    texts += ["".join(dice.choice(ALPHABET) for _ in range(dice.randrange(15, 60))) for _ in range(200)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    kinds = Counter()
    for row in found:
        assert [tuple(s) for s in row.secrets] == plain_secrets(texts[row.doc_id]), texts[row.doc_id]
        kinds.update(s.kind for s in row.secrets)
    assert min(kinds[k] for k in ("assign", "access", "hex", "random")) > 2


def plain_runs(words: list[bytes], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(least, repeats * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,repeats", [(6, 4), (4, 2), (10, 3)])
def test_runs_equal_all_periods_tried(least, repeats):
    dice = random.Random(5)
    texts = []
    for _ in range(800):
        words: list[bytes] = []
        while len(words) < dice.choice([0, 5, 30, 80]):
            unit = [b"%d" % dice.randrange(dice.choice([1, 2, 3, 5])) for _ in range(dice.randrange(1, 7))]
            words += unit * dice.choice([1, 1, 2, 4, 9])
            words = words[:len(words) - dice.randrange(2)]
        texts.append(words)
    assert text_runs(texts, least, repeats) == [plain_runs(t, least, repeats) for t in texts]


def test_runs_collapse_to_their_first_period(spark):
    # Made-up rows: missing and empty texts, a repeated row, a very long run, white space that doesn't part words.
    rows = [(1, "say it once and ha ha ha ha ha ha then stop"), (2, None), (3, " \n "), (3, " \n "),
            (4, "a b " * 50_000), (5, "x y " * 7)]
    found = find_runs(spark.createDataFrame(rows, DOCS).selectExpr("*", "'own' as runs", "1 as `a.b`")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 6 and by_id[1]["a.b"] == 1
    assert by_id[1].collapsed == "say it once and ha then stop"
    assert [tuple(r) for r in by_id[1].runs] == [(4, 6, 1)]
    assert (by_id[2].runs, by_id[2].collapsed, by_id[3].runs, by_id[3].collapsed) == ([], "", [], "")
    assert (by_id[4].collapsed, [tuple(r) for r in by_id[4].runs]) == ("a b", [(0, 100_000, 2)])
    assert by_id[5].collapsed == "x y"
