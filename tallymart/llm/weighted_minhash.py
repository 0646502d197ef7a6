"""Weighted MinHash by improved consistent weighted sampling (Ioffe, ICDM 2010), and LSH banding."""

import numpy as np

from tallymart.llm.arrays import splitmix64

# Samples are drawn in batches to keep intermediate arrays at roughly this many elements.
_CELLS = 2**16


def sample_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, sample_salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the sampled feature and its quantised log weight for each salt.

    The probability that two vectors match on both equals their weighted Jaccard similarity.
    ``features`` must be 64-bit hashes and ``weights`` must be positive.
    """
    log_weights = np.log(weights).astype(np.float32)
    step = max(_CELLS // len(features), 1)
    indices, levels = [], []
    for start in range(0, len(sample_salts), step):
        r, c, beta = _draw_random_variates(
            features ^ sample_salts[start : start + step, None]
        )
        level = np.floor(log_weights / r + beta)
        min_indices = np.argmin(np.log(c) - r * (level - beta + 1), axis=1)
        indices.append(min_indices)
        levels.append(level[np.arange(len(min_indices)), min_indices].astype(np.int64))
    return np.concatenate(indices), np.concatenate(levels)


def _draw_random_variates(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw Ioffe's r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1) deterministically for each seed."""
    bits = splitmix64(seeds)
    uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
    r = -np.log(uniform[:, 0::4] * uniform[:, 1::4])
    c = -np.log(uniform[:, 2::4] * uniform[:, 3::4])
    return r, c, splitmix64(bits).astype(np.uint16) * np.float32(2**-16)


def compute_band_keys(
    shingles: np.ndarray,
    weights: np.ndarray,
    unique_feature: np.uint64,
    unique_weight: float,
    band_salts: np.ndarray,
) -> np.ndarray:
    """Return one LSH key per row of ``band_salts``, omitting bands that cannot match another text.

    Shingles unique to this text are sampled as a single feature with their total weight,
    which preserves its similarity to every other text.
    """
    features = shingles
    if unique_weight > 0:
        features = np.append(shingles, unique_feature)
        weights = np.append(weights, unique_weight)
    indices, levels = sample_weighted_minhash(features, weights, band_salts.ravel())
    samples = splitmix64(features[indices] + splitmix64(levels)).reshape(
        band_salts.shape
    )
    can_match = (indices < len(shingles)).reshape(band_salts.shape).all(axis=1)
    return (samples * band_salts).sum(axis=1)[can_match].view(np.int64)
