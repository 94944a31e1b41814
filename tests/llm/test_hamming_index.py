"""The search of one index block, against a plain one that follows the same rule."""

from __future__ import annotations

import numpy as np
import pytest

from tideline.llm.hamming_index import MARGIN, SUBSTRING, _Index, learn_rotation


def apart(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).min(axis=1)


def plain_search(ids, vectors, codes, own, vector, code, k):
    """Takes in all vectors at each distance and sorts them whole."""
    cosine = (vectors * vector).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((vector * vector).sum()))
    for reach in range(SUBSTRING + 1):
        found = np.flatnonzero((apart(codes, code) <= reach) & (ids != own))
        found = found[np.lexsort((ids[found], -cosine[found]))][:k]
        if len(found) == k:
            turned, bits = np.arccos(np.clip(cosine[found[-1]], -1, 1)) / np.pi, codes.shape[1] * SUBSTRING
            if codes.shape[1] * (reach + 1) - 1 >= bits * turned + MARGIN * np.sqrt(bits * turned * (1 - turned)):
                break
    return ids[found].tolist(), cosine[found].tolist()


def sets_of_vectors():
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(1500, 40))
    copies = np.repeat(rng.normal(size=(30, 40)), 50, axis=0) + rng.normal(size=(1500, 40)) * rng.choice([0, 1e-12, 0.3], (1500, 1))
    return {"spread": spread, "copies and all but copies": copies, "ties": rng.integers(-1, 2, (1500, 3)) + np.array([0, 0, 0.5]), "fewer than asked for": spread[:4]}


@pytest.mark.parametrize("name", sets_of_vectors())
def test_search_finds_what_a_plain_one_does(name):
    vectors = sets_of_vectors()[name]
    ids = np.random.default_rng(6).permutation(len(vectors)) // 2  # every id twice
    codes = learn_rotation(vectors).codes(vectors)
    index = _Index(ids, vectors, codes)
    for i in range(0, len(vectors), 29):
        got, score = index.search(ids[i], vectors[i], codes[i], 5)
        assert (got.tolist(), score.tolist()) == plain_search(ids, vectors, codes, ids[i], vectors[i], codes[i], 5)


def test_few_vectors_are_compared_in_full():
    vectors = np.random.default_rng(7).normal(size=(1000, 40))
    codes = learn_rotation(vectors).codes(vectors)
    index = _Index(np.arange(1000), vectors, codes)
    assert index.reached(codes[3]).tolist() == apart(codes, codes[3]).tolist()
    left = index.closest(np.arange(1000), vectors[3], np.linalg.norm(vectors[3]), 5, -np.inf)
    assert len(left) == 5 and 3 in left
