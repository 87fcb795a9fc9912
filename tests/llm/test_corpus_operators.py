"""Corpus operators against plain-Python versions on small rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from eventmart.llm import (
    fixity,
    near_duplicates,
    packing,
    quality,
    queries,
    sentencepieces,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filters,
)
from eventmart.llm.chunks import ID_TYPE, word_encoder
from eventmart.llm.shingles import SeenSignatures
from eventmart.session import new_run_dir

DOCS = "doc_id long, text string, shard string"
WORDS = "alpha beta gamma delta épée Straße zeta eta theta iota kappa lambda".split()


def passage(seed: int, words: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + str(dice.randrange(50)) for _ in range(words))


# Made-up rows: missing keys and texts, copies, a repeated key, odd white space, a long text.
ROWS = [
    (3, passage(1, 60), "a"), (1, passage(1, 60), "b"), (2, None, None), (4, "", "x"), (4, passage(2, 30), "y"),
    (None, "one two", None), (9, "  two  spaces\n\ttab ▁ <s> ", None), (12, passage(3, 3000), ""),
    (5, passage(1, 60) + " end", None), (6, "don't... STOP中文😀 x", None),
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_ids(text: str | None) -> bytes:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    return np.array(whole.encode(text or "", add_special_tokens=False).ids, ID_TYPE).tobytes()


def test_chunked_ids_equal_whole_text_ids():
    encode = word_encoder(tokenizer("word_bpe_49k.json"))
    for _, text, _ in ROWS:
        assert encode(text) == plain_ids(text)


def test_token_files_round_trip(spark, docs, empty):
    for rows in (docs, empty):
        folder = new_run_dir(spark, "tokens-test")
        token_files.write_tokens(rows, folder, tokenizer("word_bpe_49k.json"), end_id=1)
        got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in got] == sorted((r.doc_id for r in rows.collect()), key=lambda i: (i is not None, i or 0))
        start = 0
        for r in got:
            assert r.start == start
            start += len(r.ids) // 4
        end = (1).to_bytes(4, "little")
        want = sorted(plain_ids(r.text) + end for r in rows.collect())
        assert sorted(bytes(r.ids) for r in got) == want


def test_length_limited_code_is_complete_and_decodes():
    dice = np.random.default_rng(5)
    counts = np.array([2**i for i in range(30)])  # unlimited words would take 29 bits
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and (0.5**lengths).sum() == 1
    assert (np.diff(lengths) <= 0).all()
    code = token_files.CanonicalCode(np.arange(30) * 7, lengths)
    for n in (0, 1, 255, 256, 257, 5000):
        ids = dice.integers(0, 30, n) * 7
        bits, checkpoints = code.encode(ids)
        assert code.decode(bits, checkpoints, n).tolist() == ids.tolist()


def test_packing_places_every_id_once(docs, empty):
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=256, end_id=2).collect()
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for s in sequences.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= 256 and (at > 250 or at & (at - 1) == 0)
    ids = sum(len(plain_ids(t)) // 4 + 1 for _, t, _ in ROWS)
    assert sum(len(p.ids) // 4 for p in pieces) == ids
    long = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 12)
    assert long == plain_ids(ROWS[7][1]) + (2).to_bytes(4, "little")


def test_sentencepieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=path)
    for r in sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, path), path).collect():
        ids = whole.encode(r.text or "")
        assert r.pieces == ids and r.decoded == whole.decode(ids)


def test_simhash_edits_and_neighbours(spark, docs, empty):
    assert simhash.compare_with_next(empty).count() == 0
    rows = sorted(((-(2**63) if i is None else i, t or "") for i, t, _ in ROWS))
    got = {(r.doc_id, r.n_chars, r.edited_sha256) for r in simhash.compare_with_next(docs).collect()}
    for at, (key, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(at + 1) % len(rows)][1]
        edited = text[: len(text) - half] + after[:half]
        assert (None if key < 0 else key, len(text), hashlib.sha256(edited.encode()).hexdigest()) in got
    prints = spark.createDataFrame([("0" * 32,), ("0" * 31 + "7",), ("0" * 31 + "f",), ("1" + "0" * 31,), (None,)], "fingerprint string")
    near = {tuple(r) for r in simhash.near_fingerprints(prints.limit(1), prints, radius=3).collect()}
    assert near == {("0" * 32, "0" * 32), ("0" * 32, "0" * 31 + "7"), ("0" * 32, "1" + "0" * 31)}


def test_shards_are_contiguous_and_even(spark, empty):
    assert sharding.contiguous_shards(empty.selectExpr("doc_id", "1L size"), "doc_id", "size", 4).count() == 0
    dice = random.Random(2)
    rows = [(i // 2 if i else None, dice.randrange(100)) for i in range(500)]
    got = sharding.contiguous_shards(spark.createDataFrame(rows, "k long, size long").repartition(4), "k", "size", 7).collect()
    got.sort(key=lambda r: (r.shard, r.slot))
    assert [r.k or -1 for r in got] == sorted(r.k or -1 for r in got)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 200
    for s in range(7):
        assert [r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got)))


def test_quality_measures(spark, empty):
    assert quality.judge_quality(empty).count() == 0
    eight = "a b c d e f g h"
    texts = [f"{eight} x {eight}\nsame #1\nsame #1\n\n", None, passage(4, 100), passage(4, 100).replace(" ", "$$ ")]
    rows = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].n_dup_lines, rows[0].n_symbols) == (21, 16, 1, 2)
    assert [rows[i].kept for i in range(4)] == [False, False, True, False]
    assert rows[1].n_words == 0 and rows[3].rejected_by == "symbols"


def test_cascade_order_follows_rejections(spark):
    from pyspark.sql import functions as F

    rules = {"never": F.col("id") < 0, "often": F.col("id") % 2 == 0}
    assert quality.order_rules(spark.range(5000), rules) == ["often", "never"]


def test_documents_find_near_documents(spark, tmp_path):
    # Made-up texts: copies and longer versions of one text, far apart in the table.
    rows = [(i, passage(5, 3000) + " end more" * (i // 10) if i % 5 == 0 else passage(i, 40)) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.fingerprint_documents(spark, str(tmp_path)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    apart = {i: [(p ^ q).bit_count() for j, q in prints.items() if j != i] for i, p in prints.items()}
    assert {0, 1} <= {d for i in range(0, 100, 20) for d in apart[i]}  # both copies and edited versions are near
    assert {r.doc_id: r.near_documents for r in got} == {
        i: sum(d <= 3 for d in apart[i]) if i % 20 == 0 else None for i in range(100)
    }


def test_toxicity_learns_terms(spark, empty):
    # Made-up examples: the word "grumble" stands for an insult.
    rows = [(i, passage(i, 20) + (" grumble" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(120)]
    labelled = spark.createDataFrame(rows, "key long, text string, toxic int")
    tests = spark.createDataFrame([(1, "You grumble, alpha1"), (2, "alpha1 beta2"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(tests, labelled).collect()}
    assert got[1].score > 0.7 > 0.3 > got[3].score > got[2].score
    assert got[3].score == 0.25  # no words: as toxic as the examples are
    assert set(got[1].evidence["keys"]) <= {i for i, _, toxic in rows if toxic}
    assert {r.score for r in toxicity.score_toxicity(tests, labelled.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(empty, labelled).count() == 0


def test_toxicity_compares_all_words(spark):
    # Made-up texts whose labels don't depend on any word.
    dice = random.Random(7)
    rows = [(i, " ".join(dice.choice("abcdefgh") + dice.choice("klmnopqr") for _ in range(15)), int(i % 5 == 0)) for i in range(60)]
    tests = [(i, text) for i, text, _ in rows[:10]] + [(10, "ak bl cm")]
    held = Counter(w for _, text in tests for w in set(text.split()))

    def vector(text):
        weights = {w: (1 + math.log(n)) * (math.log((len(tests) + 1) / (held[w] + 1)) + 1) for w, n in Counter(text.split()).items()}
        return {w: x / math.sqrt(sum(y * y for y in weights.values())) for w, x in weights.items()}

    vectors = [vector(text) for _, text, _ in rows]
    scored = toxicity.score_toxicity(
        spark.createDataFrame(tests, "doc_id long, text string"), spark.createDataFrame(rows, "key long, text string, toxic int")
    )
    got = {r.doc_id: r for r in scored.collect()}
    for i, text in tests:
        own = vector(text)
        cosines = sorted((sum(x * v.get(w, 0) for w, x in own.items()) for v in vectors), reverse=True)
        assert got[i].evidence["cosines"] == pytest.approx(cosines[:5], abs=1e-5)
        assert i == 10 or got[i].evidence["keys"][0] == i


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block")], "host string, path string, action string")
    cases = {
        "http://A.org/x/yes?q=1": ("a.org/x/y", "allow"), "http://b.a.org/x/y": ("a.org/x/y", "allow"),
        "http://c.org": (None, "allow"), "https://c.org/#/": ("org/", "block"), "a.org/x/y": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()} == cases


def jaccard_groups(rows, words: int, percent: int) -> list:
    """Components by comparing every pair."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    return [min(rows[k][0] for k in range(len(rows)) if root[k] == root[i]) for i in range(len(rows))]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, empty, words, percent):
    assert near_duplicates.near_duplicate_groups(empty, words, percent).count() == 0
    dice, rows = random.Random(words), [(0, ""), (1, None), (2, "Solo"), (3, "solo")]
    for base in range(4):
        text = passage(base, 25 * (base + 1)).split()
        for _ in range(40):
            edited = list(text)
            for _ in range(dice.randrange(5)):
                edited[dice.randrange(len(edited))] = dice.choice(["new", "words", "", "x y"])
            rows.append((len(rows), " ".join(edited)))
            text = edited if dice.random() < 0.2 else text
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame, words, percent).collect()}
    want = jaccard_groups(rows, words, percent)
    assert [got[i] for i in range(len(rows))] == want
    kept = near_duplicates.keep_one_of_each_group(frame, words, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_groups_without_own_key_keep_one_row_each(spark):
    # Made-up rows: unrelated texts without a key or under one key, with copies.
    rows = [(None, passage(i, 30)) for i in (1, 2, 3, 1)] + [(7, passage(i, 30)) for i in (4, 5, 5)] + [(8, passage(2, 30))]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, passage(i, 30)) for i in (1, 2, 3)] + [(7, passage(i, 30)) for i in (4, 5)])


def test_repeated_signatures_are_found_in_any_block():
    dice = random.Random(3)
    pairs = [(i, dice.randrange(400)) for i in range(500)]
    seen, found = SeenSignatures(), []
    for start in range(0, 500, 70):
        ids, values = np.array(pairs[start:start + 70], np.int64).T
        found += zip(*(a.tolist() for a in seen.repeated(ids, values)))
    times = Counter(value for _, value in pairs)
    assert sorted(found) == sorted(p for p in pairs if times[p[1]] > 1)


def test_only_large_groups_store_their_differences(spark, monkeypatch):
    text = passage(5, 120).split()
    # Made-up copies, each with another word at the end or changed words in the middle.
    rows = [(i, " ".join(text[: 60 - i % 7] + [f"x{i}"] + text[60 + i % 5:])) for i in range(30)]
    docs, tables = spark.createDataFrame(rows, "doc_id long, text string"), {}

    def stored(df, folder, store=near_duplicates.stored):
        tables[folder.rpartition("/")[2]] = store(df, folder)
        return tables[folder.rpartition("/")[2]]

    def groups():
        found = near_duplicates.near_duplicate_groups(docs, 3, 80).collect()
        return sorted((r.doc_id, r.component_id) for r in found), tables["compared"].where("apart is not null").count()

    monkeypatch.setattr(near_duplicates, "stored", stored)
    small, differences = groups()
    assert differences == 0
    monkeypatch.setattr(near_duplicates, "GROUP_ELEMENTS", 20)
    large, differences = groups()
    assert differences > 0 and large == small


def test_fixity_audit_finds_the_damage(spark):
    rows = [("a", i * 9000, f"record {i}") for i in range(60)] + [("b", 0, "x"), (None, None, None)]
    bad = [r for r in rows if r[1] != 18000]
    bad[5] = (*bad[5][:2], "flipped")
    bad.append(("c", 7, "new"))
    frame = lambda r: spark.createDataFrame(r, "archive string, offset long, record string")
    got = {(r.archive, r.offset, r.status) for r in fixity.audit_replica(frame(rows), frame(bad)).collect()}
    assert got == {("a", 18000, "missing"), ("a", 54000, "changed"), ("c", 7, "extra")}
    assert fixity.audit_replica(frame(rows), frame(rows)).count() == 0


def test_fixity_audit_compares_all_records_at_an_offset(spark):
    # Made-up records without an offset; the replica has two damaged and one repeated in place of another.
    frame = lambda r: spark.createDataFrame(r, "archive string, offset long, record string")
    rows, bad = ([("a", None, x) for x in text.split()] for text in ("r0 r1 r2 r3", "r0 x1 r2 x3"))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {(r.status, r.expected, r.found) for r in fixity.audit_replica(frame(rows), frame(bad)).collect()}
    assert got == {("missing", digest(x), None) for x in ("r1", "r3")} | {("extra", None, digest(x)) for x in ("x1", "x3")}
    twice = [[("b", 5, x) for x in text] for text in ("ppq", "pqq")]
    assert [(r.status, r.expected, r.found) for r in fixity.audit_replica(*map(frame, twice)).collect()] == [
        ("changed", digest("p"), digest("q"))
    ]


def test_near_copies_without_keys_and_with_clashing_columns(spark):
    # Made-up near copies: none has a key, and their columns are named like the operator's own.
    words = passage(40, 60).split()
    texts = [" ".join(words[:i] + [f"edit{i}"] + words[i + 1:]) for i in range(0, 60, 2)] * 10 + [passage(41, 60)]
    rows = spark.createDataFrame([(None, t, True, "own") for t in texts], "doc_id long, text string, again boolean, kept_key string")
    kept = near_duplicates.keep_one_of_each_group(rows).collect()
    assert len(kept) == 2 and {r.kept_key for r in kept} == {"own"}


def test_word_ids_equal_the_tokenizer_on_odd_letters():
    from tokenizers import Tokenizer

    path, dice = tokenizer("word_bpe_49k.json"), random.Random(8)
    encode, whole = word_encoder(path), Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0xC0, 0x180)] + list("İIıBELEDs.,;!?'-_0 9\t\ṅ́­​中ß")
    for _ in range(3000):
        text = "".join(dice.choice(letters) for _ in range(dice.randrange(1, 14)))
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes(), ascii(text)


def test_labels_of_equal_texts_add_up(spark):
    # Made-up labels: copies of one text that disagree, in both orders of their ids.
    docs = spark.createDataFrame([(i, passage(i % 4, 20)) for i in range(12)], "doc_id long, text string")
    for flip in (0, 1):
        labels = spark.createDataFrame([(i, int((i < 4) != bool(flip)) if i % 4 == 0 else 0) for i in range(8)], "doc_id long, toxic int")
        examples = {r.key: (r.n, r.toxic) for r in toxicity.labelled_texts(docs, labels).collect()}
        assert examples == {0: (2, 1), 1: (2, 0), 2: (2, 0), 3: (2, 0)}
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.labelled_texts(docs, labels)).collect()}
        assert scores[0] == scores[4] == scores[8]
