"""Encode vectors as binary codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

The vectors are centred and projected onto their principal directions. A rotation is then learned
that aligns them with the vertices of the binary hypercube, which balances the bits. Rotations from
several random initialisations are concatenated into a long code, whose consecutive substrings are
the hash table keys for multi-index hashing (Norouzi et al., 2012).
"""

from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
# Number of probe pairs for estimating recall; reduced when pairs * dimensions exceeds _PROBE_CELLS.
_MOST_PROBES = 4096
_FEWEST_PROBES = 128
_PROBE_CELLS = 2**23


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``tables`` substrings of ``key_bits`` bits each.

    Codes within Hamming distance ``radius`` are considered neighbours.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one integer key per hash table."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        substrings = bits.reshape(len(unit_vectors), self.tables, self.key_bits)
        return substrings @ (1 << np.arange(self.key_bits, dtype=np.int32))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two.

    The scaling is exact and prevents overflow and underflow when squaring.
    """
    vectors = vectors.astype(float)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    scaled = rescale_vectors(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        binary_codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        # The small second term preserves the random initialisation outside the sample's span.
        u, _, vt = np.linalg.svd(projected.T @ binary_codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def fit_quantiser(
    unit_vectors: np.ndarray,
    threshold: float,
    recall: float,
    key_bits: int,
    max_tables: int,
    seed: int,
) -> Quantiser:
    """Fit a quantiser on half of the unit vectors and size its index on the held-out half.

    Requires at least two vectors. Held-out vectors are paired with synthetic neighbours at a cosine
    similarity of exactly ``threshold``. The index uses the fewest tables for which a ``recall``
    fraction of these pairs collide in at least one. If ``max_tables`` is insufficient, the keys are
    shortened, which increases bucket size but never lowers recall.
    """
    rng = np.random.default_rng(seed)
    training = unit_vectors[0::2]
    held_out = unit_vectors[1::2]
    mean = training.sum(axis=0) / (len(training) + _BITS_PER_ROTATION)
    principal_directions = _compute_principal_directions(training - mean, rng)
    num_probes = np.clip(
        _PROBE_CELLS // unit_vectors.shape[1], _FEWEST_PROBES, _MOST_PROBES
    )
    probes = held_out[np.arange(num_probes) % len(held_out)]
    pairs = [
        (vectors - mean) @ principal_directions
        for vectors in (probes, _generate_synthetic_neighbours(probes, threshold, rng))
    ]
    projected = (training - mean) @ principal_directions
    rotations = []
    bit_mismatches = np.empty((num_probes, 0), dtype=bool)
    while not (
        num_tables := _count_required_tables(
            bit_mismatches, key_bits, max_tables, recall
        )
    ):
        if bit_mismatches.shape[1] >= key_bits * max_tables:
            key_bits -= 1
        else:
            rotations.append(fit_rotation(projected, rng))
            probe_bits, neighbour_bits = (
                vectors @ rotations[-1] > 0 for vectors in pairs
            )
            bit_mismatches = np.hstack([bit_mismatches, probe_bits != neighbour_bits])
    num_bits = num_tables * key_bits
    radius = int(bit_mismatches[:, :num_bits].sum(axis=1).max())
    return Quantiser(
        mean,
        principal_directions @ np.hstack(rotations)[:, :num_bits],
        num_tables,
        key_bits,
        radius,
    )


def _compute_principal_directions(
    centred: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return principal directions as columns, adding slight noise for rank-deficient samples."""
    noise = 1e-6 * rng.normal(size=(_BITS_PER_ROTATION, centred.shape[1]))
    _, _, directions = np.linalg.svd(np.vstack([centred, noise]), full_matrices=False)
    return directions[:_BITS_PER_ROTATION].T


def _generate_synthetic_neighbours(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, in a direction where the sample varies."""
    directions = rng.permutation(unit_vectors) - rng.permutation(unit_vectors)
    directions += 1e-3 * rng.normal(size=unit_vectors.shape)
    directions -= (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalise(directions)


def _count_required_tables(
    bit_mismatches: np.ndarray, key_bits: int, max_tables: int, recall: float
) -> int:
    """Return the minimum table count that achieves ``recall``, or 0 if the available bits cannot."""
    if key_bits == 0:
        return 1
    num_tables = min(bit_mismatches.shape[1] // key_bits, max_tables)
    key_matches = (
        ~bit_mismatches[:, : num_tables * key_bits]
        .reshape(len(bit_mismatches), num_tables, key_bits)
        .any(axis=2)
    )
    meets_recall = np.logical_or.accumulate(key_matches, axis=1).mean(axis=0) >= recall
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else 0
