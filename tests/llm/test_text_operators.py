"""Corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tideline.llm import byte_pairs, hamming_index, licences, main_text, packing, spot_signatures, toxicity
from tideline.llm.jaccard_join import jaccard_classes
from tideline.llm.repeated_passages import without_repeats

SCHEMA = "doc_id BIGINT, text STRING, n BIGINT, key STRING"


def _texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice((3, 40, 200)))) for _ in range(25)]
    texts = [None, "", "  \t", "one", "One", "two words", "x" * 400, *base]
    for text in base[:12]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words), text.upper(), "front " + text[:120]]
    return [(i * 3, t, None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = _texts()
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_jaccard_classes_equal_brute_force(docs):
    rows = [(r.doc_id, _set(r.text)) for r in docs.collect()]
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in itertools.combinations(rows, 2):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_classes(docs).collect())
    assert got == sorted((i, len(s), least[i]) for i, s in rows)


def test_repeated_passages_equal_brute_force(docs):
    rows = sorted({(r.doc_id, (r.text or "").encode()) for r in docs.collect()})
    seen, want = set(), {}
    for doc, text in rows:
        gone, own = bytearray(len(text)), set()
        for i in range(len(text) - 49):
            own.add(text[i : i + 50])
            if text[i : i + 50] in seen:
                gone[i : i + 50] = b"\1" * 50
        seen |= own
        want[doc] = (len(text), sum(gone), bytes(x for x, y in zip(text, gone) if not y))
    got = without_repeats(docs, carry=["key"]).collect()
    assert len(got) == docs.count() and {r.carried.key for r in got} == {"clash"}
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want


def test_byte_pairs_round_trip_and_fold(docs):
    # A small made-up vocabulary: all bytes, and a few merges.
    ranks = {bytes([i]): i for i in range(256)} | {m: 256 + i for i, m in enumerate([b"ab", b"cd", b"abcd", b" a", b"xx", b"xxxx", "é".encode()])}
    got = byte_pairs.round_trip(docs, ranks)
    rows = {r.doc_id: r for r in got.collect()}
    for r in docs.collect():
        assert rows[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert rows[0].n_tokens == 0
    assert byte_pairs.fold_word(b"abcdxxxxx", ranks) == [258, 261, ord("x")]


def test_word_ids_equal_the_public_encoder():
    tiktoken = pytest.importorskip("tiktoken")
    rng = random.Random(5)
    # A made-up vocabulary: all bytes, merges of earlier tokens, and one token that no merge reaches.
    tokens = [bytes([i]) for i in range(256)]
    while len(tokens) < 900:
        new = rng.choice(tokens[97:101] + tokens[256:]) + rng.choice(tokens[97:101] + tokens[256:])
        if new not in tokens and len(new) < 12:
            tokens.append(new)
    ranks = {token: i for i, token in enumerate([*tokens, b"qrst"])}
    known = tiktoken.Encoding("made-up", pat_str=r"[^ ]+| ", mergeable_ranks=ranks, special_tokens={})
    words = ["qrst", "qrstq", "é漢字", "a" * 300, "dcba" * 5_000]
    words += ["".join(rng.choices("abcde", k=rng.choice((1, 2, 7, 30, 48, 49, 200)))) for _ in range(2_000)]
    ids, ends = byte_pairs.WordEncoder(ranks)(pa.array([None, *words, *words[:50]]))
    assert ends[:2].tolist() == [0, 0]
    for i, word in enumerate([*words, *words[:50]], 1):
        want = known.encode_ordinary(word)
        assert ids[ends[i] : ends[i + 1]].tolist() == want
        assert byte_pairs.fold_word(word.encode(), ranks) == want


def test_packing_keeps_every_word_once(docs):
    # A small made-up vocabulary: all bytes, and runs of x.
    ranks = {bytes([i]): i for i in range(256)} | {b"x" * (1 << i): 255 + i for i in range(1, 7)}
    bins = packing.packed(docs, ranks, capacities=(32, 64)).collect()
    assert all(b.used <= b.capacity and b.used == sum(p.tokens for p in b.pieces) for b in bins)
    assert all(b.capacity == 32 or b.used > 32 for b in bins)
    pieces = sorted((p.doc_id, p.start, p.text) for b in bins for p in b.pieces)
    words = [w for _, _, text in pieces for w in text.split()]
    assert sorted(words) == sorted(w for r in docs.collect() for w in (r.text or "").split())


def test_packed_sequences_hold_no_more_tokens_than_permitted(spark):
    # A small made-up vocabulary: all bytes, and one merge.
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    texts = {1: "漢字かな" * 50, 2: "ab" * 300, 3: "ab ab\n" * 40, 4: "y" * 64, 5: None}
    bins = packing.packed(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING"), ranks, capacities=(32, 64)).collect()
    pieces = sorted((p for b in bins for p in b.pieces), key=lambda p: (p.doc_id, p.start))
    assert all(sum(len(byte_pairs.fold_word(p.text.encode(), ranks)) if p.text else 0 for p in b.pieces) <= b.used <= b.capacity for b in bins)
    for doc, text in texts.items():
        own = [p for p in pieces if p.doc_id == doc]
        assert "".join(p.text for p in own) == (text or "")
        assert sum(p.tokens for p in own) == sum(len(p.ids) for p in own) + (text is not None)


def test_fingerprints_of_equal_and_edited_texts(docs):
    got = {r.doc_id: r for r in spot_signatures.compare_with_edits(docs.dropDuplicates(["doc_id"])).collect()}
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect()}, reverse=True)
    by_text = {}
    for (doc, text), (_, follow) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        assert got[doc].edited_sha256 == hashlib.sha256((text[: len(text) - half] + follow[:half]).encode()).hexdigest()
        assert by_text.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint


def test_licence_notices_are_found_where_they_stand(spark):
    long = licences.NOTICES["MIT"][2]
    rows = [(1, "Some words before. " + long + " And after."), (2, "Released under\nthe MIT License."), (3, "The MIT people met."), (4, None)]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert [got[i].licences for i in (1, 2, 3, 4)] == [["MIT"], ["MIT"], [], []]
    assert got[1].notices[0].start == rows[0][1].index("Permission")


def test_segments_are_maximal():
    assert toxicity.segments(np.array([3, 4, 400]), np.array([2.0, 2.0, 3.0])) == [(3, 4, 4.0), (400, 400, pytest.approx(3.0))]


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 32))
    # Null, zero, non-finite and short vectors, and copies.
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 32), (1100, [float("nan")] * 32), (1150, [1.0])]
    rows += [(2000 + i, vectors[0].tolist()) for i in range(9)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    from pyspark.sql import functions as F

    got = hamming_index.nearest(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(50, 600, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-cosine)[:5].tolist()))
    assert hits >= 0.9 * 5 * 11
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [2000, 2001, 2002, 2003, 2004]
    assert not {r.query_id for r in got} & {1000, 1050, 1100, 1150}


def test_main_text_of_a_marked_page():
    model = main_text.balanced([])
    page = (
        "<body><nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text that is long enough."
        "<br><p>Second.</article><div class='comments'><p>Nice one!</p></div><script>var x = '<p>';</script><footer>End</footer>"
    )
    assert main_text.main_text(page, model) == "Title & more First bold text that is long enough. Second."
    assert main_text.main_text("", model) == ""


def test_long_runs_of_one_letter_take_linear_time(spark):
    import time

    def seconds(n):
        rows = spark.createDataFrame([(1, "a" * n), (2, "a" * (n - 5) + "b")], "doc_id long, text string").coalesce(1)
        start = time.time()
        got = {r.doc_id: r.n_removed for r in without_repeats(rows).collect()}
        assert got == {1: 0, 2: n - 5}
        return time.time() - start

    seconds(1_000)
    assert seconds(400_000) < 30
