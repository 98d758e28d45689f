"""Choose LSH bands of sign bits that hash similar vectors to the same bucket with few false positives.

Two vectors at an angle `a` differ in a random sign bit with probability `a / pi`. As the table grows, band length
increases to keep bucket sizes constant, and band count increases to maintain recall.

Real embeddings are often anisotropic, so even unrelated vectors agree in most sign bits. *Centred* bands therefore
hash each vector's component orthogonal to the mean direction (the *pole*). If that component has norm `radius`,
the component of any neighbour within an angle `a` is within `asin(sin(a) / radius)` of it, so recall can still be
guaranteed. The guarantee fails for the few *polar* vectors too close to the mean direction, so these are also
hashed into plain (uncentred) bands.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Bands sample from this many plain sign bits, followed by the same number of centred ones.
SIGN_BITS = 256

_MAX_BAND_LENGTH = 62
# Candidate fractions of the vectors to treat as polar (too close to the mean direction).
_POLAR_FRACTIONS = (0.02, 0.05, 0.1, 0.2, 0.3)


class Banding(NamedTuple):
    """LSH `bands`. The first `centred` apply to all vectors, and the rest only to those within `polar_radius`."""

    bands: np.ndarray
    centred: int = 0
    polar_radius: float = math.inf

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        compute_signs: Callable[[np.ndarray], np.ndarray],
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_rows: int,
    ) -> Self:
        """Return the banding with the lowest estimated cost on a `sample` of unit vectors. All candidates meet `recall`."""
        (centred, radii), plain_signs = orthogonal_component(
            sample, mean_direction(sample)
        ), compute_signs(sample)
        plain_config = _choose_cheapest_config(
            num_vectors,
            threshold,
            recall,
            bucket_rows,
            _hamming_distribution(plain_signs),
        )
        candidates = []
        centred_distances = _hamming_distribution(compute_signs(centred))
        for fraction, radius in zip(
            _POLAR_FRACTIONS, np.quantile(radii, _POLAR_FRACTIONS)
        ):
            if radius**2 > 1 - threshold**2:
                min_cosine = math.sqrt(1 - (1 - threshold**2) / radius**2)
                centred_config = _choose_cheapest_config(
                    num_vectors, min_cosine, recall, bucket_rows, centred_distances
                )
                polar_distances = _hamming_distribution(plain_signs[radii < radius])
                polar_config = _choose_cheapest_config(
                    fraction * num_vectors,
                    threshold,
                    recall,
                    bucket_rows,
                    polar_distances,
                )
                candidates.append(
                    (
                        centred_config.cost + polar_config.cost,
                        centred_config,
                        polar_config,
                        float(radius),
                    )
                )
        if not candidates or min(candidates)[0] >= plain_config.cost:
            return cls(plain_config.bands())
        _, centred_config, polar_config, radius = min(candidates)
        width = max(centred_config.length, polar_config.length)
        return cls(
            np.vstack(
                [centred_config.bands(width) + SIGN_BITS, polar_config.bands(width)]
            ),
            centred_config.number,
            radius,
        )

    def bands_at(self, radii: np.ndarray) -> np.ndarray:
        """Return the number of bands that apply to a vector at each radius."""
        return np.where(radii < self.polar_radius, len(self.bands), self.centred)


def choose_bands(
    num_vectors: int, threshold: float, recall: float, bucket_rows: int
) -> np.ndarray:
    """Choose bands for uniformly distributed vectors so that a pair at the threshold collides with probability `recall`."""
    return _choose_cheapest_config(
        num_vectors, threshold, recall, bucket_rows, np.zeros(SIGN_BITS + 1)
    ).bands()


def band_keys(bands: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pack each vector's sign bits into one integer key per band."""
    return signs[:, bands] @ (1 << np.arange(bands.shape[1]))


def mean_direction(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the normalized mean of the vectors, or the zero vector if they sum to zero."""
    total = unit_vectors.sum(axis=0)
    return total / (np.linalg.norm(total) or 1)


def orthogonal_component(
    unit_vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's component orthogonal to `direction` and its norm. Skip the projection if dimensions differ."""
    centred = (
        unit_vectors - np.outer(unit_vectors @ direction, direction)
        if unit_vectors.shape[1] == len(direction)
        else unit_vectors
    )
    return centred, np.linalg.norm(centred, axis=1)


class _BandConfig(NamedTuple):
    """`number` bands of `length` bits. `cost` counts similarity estimates; bucketing a vector costs a full bucket."""

    cost: float
    number: int
    length: int

    def bands(self, width: int | None = None) -> np.ndarray:
        """Return the sign bit indices of each band. Padding to `width` repeats indices, which does not affect bucketing."""
        bit_indices = np.random.default_rng(0).integers(
            SIGN_BITS, size=(self.number, self.length)
        )
        return bit_indices[:, np.arange(width or self.length) % self.length]


def _choose_cheapest_config(
    num_vectors: float,
    cosine: float,
    recall: float,
    bucket_rows: int,
    distances: np.ndarray,
) -> _BandConfig:
    """Return the cheapest config, trying band lengths from the one for uniform data until buckets fit `bucket_rows`."""
    flip_prob = math.acos(cosine) / math.pi
    match_pmf = np.array(
        [
            math.comb(SIGN_BITS, k) * flip_prob**k * (1 - flip_prob) ** (SIGN_BITS - k)
            for k in range(SIGN_BITS + 1)
        ]
    )
    # Exclude pairs that are as close as true matches, because no band can separate them.
    non_match_pmf = distances * (np.cumsum(match_pmf) > 0.99)
    configs = []
    for length in range(
        max(4, math.ceil(math.log2(max(num_vectors, 1) / bucket_rows))),
        _MAX_BAND_LENGTH + 1,
    ):
        collision_prob = (1 - np.arange(SIGN_BITS + 1) / SIGN_BITS) ** length
        num_bands = bisect_left(
            range(2**62),
            True,
            key=lambda n: bool(match_pmf @ (1 - collision_prob) ** n <= 1 - recall),
        )
        bucket_size = num_vectors * non_match_pmf @ collision_prob
        configs.append(
            _BandConfig(
                num_vectors * num_bands * (bucket_size + bucket_rows), num_bands, length
            )
        )
        if bucket_size <= bucket_rows:
            break
    return min(configs)


def _hamming_distribution(signs: np.ndarray) -> np.ndarray:
    """Return the fraction of vector pairs at each Hamming distance from 0 to `SIGN_BITS`."""
    directed_mismatches = signs.astype(np.float32) @ (~signs).astype(np.float32).T
    distances = (directed_mismatches + directed_mismatches.T)[
        np.triu_indices(len(signs), 1)
    ].astype(np.int64)
    return np.bincount(distances, minlength=SIGN_BITS + 1) / max(1, len(distances))
