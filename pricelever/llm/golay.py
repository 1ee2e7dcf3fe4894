"""Golay code bucketing: any two 64-bit fingerprints within Hamming distance 3 share a bucket key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords. A word's
*nearby* codewords are those that it or one of its one-bit neighbours decodes to; there are either one or six. Words
that differ in at most one bit therefore share a nearby codeword.

Each fingerprint is split into a 23-bit segment and five blocks of 8 or 9 bits. Any three bit errors fall into one of
these cases, each with its own key type:

- the segment and two blocks match exactly;
- the segment has one error, and three blocks match exactly;
- the segment has multiple errors, and four blocks match exactly.

Every key has at least 32 bits, so about four in a billion pairs of unrelated fingerprints collide.
"""

import itertools

import numpy as np

from pricelever.llm.arrays import mix64, sizes_to_offsets, concat_ranges

MAX_DISTANCE = 3
SEGMENT_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
BLOCK_MASKS = [
    2**high - 2**low
    for low, high in itertools.pairwise((SEGMENT_BITS, 32, 40, 48, 56, 64))
]
MAX_KEYS_PER_FINGERPRINT = 75
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (
            ((words >> (CHECK_BITS + shift)) & 1) * (GENERATOR_POLYNOMIAL << shift)
        )
    return words


def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    """Return all error patterns of up to four bits, grouped by syndrome, and the group offsets."""
    bit_masks = [1 << bit for bit in range(SEGMENT_BITS)]
    errors = np.array(
        [
            sum(bits)
            for weight in range(5)
            for bits in itertools.combinations(bit_masks, weight)
        ]
    )
    syndromes = _compute_syndromes(errors)
    return errors[np.argsort(syndromes, kind="stable")], sizes_to_offsets(
        np.bincount(syndromes)
    )


_ERRORS, _ERROR_OFFSETS = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearby codewords of each word, as parallel arrays of row indices and 12-bit codeword indices."""
    syndromes = _compute_syndromes(words)
    counts = np.diff(_ERROR_OFFSETS)[syndromes]
    rows = np.repeat(np.arange(len(words)), counts)
    return (
        rows,
        (words[rows] ^ _ERRORS[concat_ranges(_ERROR_OFFSETS[syndromes], counts)])
        >> CHECK_BITS,
    )


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and hashed keys, with 25 or 75 keys per signed 64-bit fingerprint."""
    segments = fingerprints % 2**SEGMENT_BITS
    all_rows = np.arange(len(fingerprints))
    segment_keys = {
        2: (all_rows, segments),
        3: find_nearby_codewords(segments),
        4: (all_rows, np.zeros_like(segments)),
    }
    tables = [
        (
            rows,
            (fingerprints.view(np.uint64)[rows] & sum(masks)) | indices.view(np.uint64),
        )
        for n_matching_blocks, (rows, indices) in segment_keys.items()
        for masks in itertools.combinations(BLOCK_MASKS, n_matching_blocks)
    ]
    hashed_keys = [
        mix64(mix64(keys) + table_idx) for table_idx, (_, keys) in enumerate(tables)
    ]
    return np.concatenate([rows for rows, _ in tables]), np.concatenate(hashed_keys)
