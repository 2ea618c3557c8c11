"""How often the comparison of signatures loses a similar pair, by exact calculation."""

from __future__ import annotations

import math

import numpy as np

from ferryman.llm import minhash


def test_pruning_loses_far_fewer_pairs_than_banding():
    similarity = minhash.THRESHOLD_PERCENT / 100
    needed = minhash.least_matches(similarity, minhash.MISS_PROBABILITY)

    def matches(n):
        return np.array([math.comb(n, m) * similarity ** m * (1 - similarity) ** (n - m) for m in range(n + 1)])

    alive, compared = np.ones(1), 0
    for values in [minhash.BATCH] * (minhash.HASHES // minhash.BATCH) + [minhash.BINS]:
        alive, compared = np.convolve(alive, matches(values)), compared + values
        alive[:needed[compared]] = 0
    banding = (1 - similarity ** minhash.BAND_ROWS) ** minhash.BANDS
    assert 1 - alive.sum() < banding / 10
