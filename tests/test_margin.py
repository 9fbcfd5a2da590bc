"""Max-margin fits: gradients, agreement of joint and single fits, and sessions that were observed before."""

from __future__ import annotations

import numpy as np

from loadlens.operators import margin as G


def test_gradient_matches_finite_differences():
    rnd = np.random.default_rng(0)
    z, label, fold = rnd.normal(size=(40, 5)), rnd.integers(0, 3, 40), rnd.integers(0, 4, 40)
    problems = [G.Problem(0), G.Problem(2, 1)]
    at, zero = rnd.normal(size=(2, 5)), np.zeros((2, 5))
    got = G.losses(z, label, fold, problems, at, zero, (0.0,))
    assert got[:, 0].tolist() == [40, (fold != 1).sum()]
    for i in range(5):
        step = np.zeros((2, 5))
        step[:, i] = 1e-5
        lo, hi = (G.losses(z, label, fold, problems, at + s * step, zero, (0.0,))[:, 1] for s in (-1, 1))
        assert np.allclose((hi - lo) / 2e-5, got[:, 2 + i], rtol=1e-4, atol=1e-4)
