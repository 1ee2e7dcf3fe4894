"""Int8 quantisation of unit vectors, with rigorous error bounds on the resulting cosine similarities.

A unit vector u is stored as u' = scale x codes, with error = |u - u'|. Since u.v - u'.v' = (u - u').v + u'.(v - v'),
the Cauchy-Schwarz inequality puts the cosine within e + f + e f of the quantised dot product, for errors e and f.
"""

from typing import NamedTuple

import numpy as np

MAX_CODE = 127
# Added to every error bound to cover float32 rounding, with a safety margin.
ROUNDING_TOLERANCE = 2e-6


class QuantisedVectors(NamedTuple):
    """A batch of quantised vectors, with a row of `codes`, a `scale` and an `error` bound for each vector."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def _rescale_exponents(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. They must be finite and non-zero."""
    vectors = _rescale_exponents(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision. The result does not depend on argument order."""
    left = _rescale_exponents(left)
    right = _rescale_exponents(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8, scaling each so that its largest absolute component maps to `MAX_CODE`."""
    scale = (np.abs(unit_vectors).max(axis=1) / MAX_CODE).astype(np.float32)
    codes = np.rint(unit_vectors / scale[:, None])
    error = (
        np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        + ROUNDING_TOLERANCE
    )
    return QuantisedVectors(codes.astype(np.int8), scale, error.astype(np.float32))


def cast_codes_to_float(vectors: QuantisedVectors) -> QuantisedVectors:
    """Cast codes to the narrowest float type that keeps dot products exact, since only float matmul is fast."""
    dtype = np.float32 if vectors.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    return vectors._replace(codes=vectors.codes.astype(dtype, copy=False))


def classify_tile_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classify vector pairs against a cosine similarity `threshold` using the quantisation error bounds.

    Return the indices of the `left` rows that may match any row of `right`, followed by two masks over those rows'
    pairs: definite matches and uncertain matches.
    """
    products = cast_codes_to_float(left).codes @ cast_codes_to_float(right).codes.T
    products *= right.scale
    max_error = right.error.max()
    candidate_rows = np.flatnonzero(
        products.max(axis=1) * left.scale + left.error * (1 + max_error) + max_error
        >= threshold
    )
    excess = products[candidate_rows] * left.scale[candidate_rows, None] - threshold
    error_bound = left.error[candidate_rows, None] * (1 + right.error) + right.error
    return candidate_rows, excess > error_bound, np.abs(excess) <= error_bound
