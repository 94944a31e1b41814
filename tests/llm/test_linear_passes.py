"""Passes over one text or page take linear time and equal plainer ways. All texts and pages are made up for the tests."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
import pytest

from tideline.llm import main_text, spot_signatures, tokens, toxicity

LONG = "The river rose slowly over the spring, and the villages along it prepared for high water. "


def _best_segments(values: list[float], start: int) -> list[tuple[int, int, float]]:
    """The best segment, then those to its left and right."""
    sums = [(sum(values[i:j]), i - j, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
    best, _, i, j = max(sums, default=(0.0, 0, 0, 0))
    if best <= 0:
        return []
    return [*_best_segments(values[:i], start), (start + i, start + j - 1, best), *_best_segments(values[j:], start + j)]


def test_segments_equal_the_best_ones_taken_in_turn():
    rng = np.random.default_rng(2)
    for _ in range(60):
        at = np.flatnonzero(rng.random(35) < 0.3)
        score = rng.random(len(at)) * 0.2 + 0.01
        values = np.full(35, -toxicity.FAVOUR_CLEAN)
        values[at] = score
        want = _best_segments(values.tolist(), 0)
        assert toxicity.segments(at, score) == [(i, j, pytest.approx(s)) for i, j, s in want]


def test_many_spread_out_hits_take_linear_time():
    at = np.arange(200_000) * 100
    start = time.time()
    assert len(toxicity.segments(at, np.full(len(at), 2.0))) == len(at)
    assert time.time() - start < 10


def test_anchors_are_the_most_frequent_words_of_all_rows(spark):
    texts = [" ".join(f"rare{i}x{j}" for j in range(150)) + " alpha" * (i < 3) + " beta" * (i < 2) for i in range(6)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    top = " ".join(word for word, _ in Counter(" ".join(t or "" for t in texts).split()).most_common(2)).encode()
    want = np.sort(tokens.words(np.frombuffer(top, np.uint8), np.array([0, len(top)]), tokens.LETTERS).hash).tolist()
    for parts in (1, 5):
        assert spot_signatures.anchors(docs.repartition(parts), count=2).tolist() == want


def test_asides_and_comments_within_an_article_are_left_out():
    page = (
        f"<body><nav><a href='/'>Home</a></nav><article><h1>Floods</h1><p>{LONG}</p><aside><p>See also: {LONG}</p></aside>"
        f"<p>{LONG}</p><section class='comments'><h2>Remarks</h2><p>I agree. {LONG}</p></section></article><footer>End</footer></body>"
    )
    assert main_text.main_text(page, main_text.balanced([])) == f"Floods {LONG}{LONG}".strip()


def test_a_page_of_plain_divisions_has_text():
    page = f"<body><div><a href='/'>Home</a></div><div><div>Floods</div><div>{LONG}</div><div>{LONG * 2}</div></div></body>"
    assert main_text.main_text(page, main_text.balanced([])) == f"Floods {LONG * 3}".strip()


@pytest.mark.parametrize("piece", ["<a ", "<a x='", '<a ">', "<!", "<p title=it's>x"])
def test_broken_tags_take_linear_time(piece):
    start = time.time()
    main_text.parse("<p>Text</p>" + piece * 100_000)
    assert time.time() - start < 15


def test_a_quote_without_end_hides_no_text():
    _, blocks = main_text.parse("<p title=it's>First</p><p>Second</p>")
    assert [text for _, text in blocks] == ["First", "Second"]


def test_the_sample_of_marked_pages_leaves_out_nulls_and_very_long_pages(spark):
    page = f"<body><nav>Home</nav><article><h1>Floods</h1><p>{LONG}</p></article></body>"
    rows = [(None,), ("",), (page,), (page,), (page + " " * main_text.LONGEST,)]
    model = main_text.train(spark.createDataFrame(rows, "html string"))
    assert main_text.main_text(page, model) == f"Floods {LONG}".strip()
