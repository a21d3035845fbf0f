"""Circulant MinHash signatures and LSH band hashes.

The method is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash that derives all ``n_bands * band_size`` signature values from two permutations of ``range(universe)``.

    The first permutation randomizes the set. Value k is the set's minimum under the second, circularly shifted by
    k positions. Sets with Jaccard similarity J share a band with probability about ``1 - (1 - J**band_size) **
    n_bands``. The default false negative rate is 1 in 750,000 at J = 0.75 and 1 in 400 million at J = 0.8.
    """

    n_bands: int = 50
    band_size: int = 5
    universe: int = 2**20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant permutation."""
        rng = np.random.RandomState(self.seed)
        return rng.permutation(self.universe).astype(np.int32), rng.permutation(
            self.universe
        ).astype(np.int32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit hashes. For an empty set, every value is ``universe``."""
        positions = self.permutations[0][shingles % np.uint64(self.universe)]
        minima = np.full(self.n_bands * self.band_size, self.universe, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                self._shifts[positions[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per band of the signature. Each band is hashed independently."""
        terms = (self.signature(shingles).astype(np.int64) + 1) * self._coefficients
        return terms.reshape(self.n_bands, self.band_size).sum(axis=1)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Lookup table whose row i holds the permuted value of i under each shift. These are contiguous, so it is a view."""
        width = self.n_bands * self.band_size
        return sliding_window_view(
            np.resize(self.permutations[1], self.universe + width - 1), width
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return (
            np.random.RandomState(self.seed + 1).randint(
                2**63, size=self.n_bands * self.band_size
            )
            | 1
        )
