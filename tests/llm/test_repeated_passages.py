"""Repeated passages are found with few, large packets of text. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tideline.llm import repeated_passages, tokens


def test_packets_do_not_multiply_with_the_buckets():
    letters = np.random.default_rng(1).integers(97, 123, (60, 100_000), dtype=np.uint8)
    docs = pa.record_batch([pa.array(range(60)), pa.array([row.tobytes().decode() for row in letters])], ["doc_id", "text"])
    packets = [n for found in repeated_passages._fragments(2000, 50)(iter([docs])) for n in found.column("bucket").to_pylist()]
    assert len(packets) <= 700


def test_buckets_that_travel_together_find_every_repeat(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "GROUPS", 4)
    rng = random.Random(4)
    shared = ["".join(rng.choices("abcdefgh ", k=rng.choice((49, 50, 90, 300)))) for _ in range(30)]
    texts = ["".join(rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh ", k=60)) for _ in range(6)) for _ in range(60)]
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = {j for i, string in enumerate(strings) if string in seen for j in range(i, i + 50)}
        want[doc] = "".join(c for i, c in enumerate(text) if i not in gone)
        seen.update(strings)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").repartition(3)
    assert {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.without_repeats(docs).collect()} == want


def test_shared_strings_are_found_among_suffixes():
    data = np.frombuffer(b"0123456789" * 6 + b"-" + b"0123456789" * 6 + b"!" + bytes(range(130, 200)), np.uint8)
    at = np.array([0, 61, 122, 130])
    assert sorted(repeated_passages._shared(data, at, np.array([1, 2, 2, 2]), 50)) == [0, 61]
    assert not len(repeated_passages._shared(data, at, np.array([2, 2, 2, 2]), 50))


def test_long_text_is_hashed_and_copied_in_little_memory():
    data = np.random.default_rng(5).integers(97, 123, 4_000_000, dtype=np.uint8)
    data[3_900_000:3_900_080] = data[100:180]
    start = np.arange(100, len(data) - 80, 50_000)
    start = np.append(start, 3_900_000)

    def peak(step):
        tracemalloc.start()
        try:
            return step(), tracemalloc.get_traced_memory()[1] / len(data)
        finally:
            tracemalloc.stop()

    marks, most = peak(lambda: tokens.spans(data, start, start + 80))
    assert most < 12
    assert marks[0] == marks[-1] and len(set(marks.tolist())) == len(marks) - 1
    whole = np.arange(0, len(data), 80)
    copy, most = peak(lambda: repeated_passages._gather(data, whole, np.full(len(whole), 80)))
    assert most < 3
    assert np.array_equal(copy, data)
