"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    group_sums,
    mix64,
    sizes_to_offsets,
    owners,
    run_offsets,
    to_struct_array,
)
from pricelever.llm.frames import blockwise_udf
from pricelever.llm.words import normalize, hash_words

# Each character class is measured as a share of the text's bytes.
CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTIC_NAMES = (
    "n_words",
    "word_length",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_triple_share",
    "repeated_line_share",
    "finished_line_share",
    *CHARACTER_CLASSES,
)
SENTENCE_TERMINATORS = b'.!?"'
_ROW_SHIFT = 44


def _count_repeats(
    hashes: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of duplicate hashes (excluding first occurrences) and highest hash frequency."""
    keys = np.sort(
        (row_ids << _ROW_SHIFT) | (hashes >> (64 - _ROW_SHIFT)).view(np.int64)
    )
    runs = run_offsets(keys)
    run_row_ids = keys[runs[:-1]] >> _ROW_SHIFT
    run_lengths = np.diff(runs)
    max_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_counts, run_row_ids, run_lengths)
    return np.bincount(run_row_ids, run_lengths - 1, num_rows), max_counts


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    histogram = np.bincount(
        owners(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    denominator = np.maximum(np.diff(offsets), 1)
    return {
        name: histogram[:, list(chars.encode())].sum(axis=1) / denominator
        for name, chars in CHARACTER_CLASSES.items()
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, code_point_offsets = normalize(texts, np.strings.isalnum)
    word_hashes, offsets = hash_words(code_points, code_point_offsets)
    row_ids = owners(offsets)
    word_counts = np.diff(offsets)
    denominator = np.maximum(word_counts, 1)
    repeat_counts, max_counts = _count_repeats(word_hashes, row_ids, len(texts))
    is_same_row = row_ids[2:] == row_ids[:-2]
    trigram_hashes = (
        (word_hashes[:-2] * GOLDEN_RATIO_64 + word_hashes[1:-1]) * GOLDEN_RATIO_64
        + word_hashes[2:]
    )[is_same_row]
    adjacent_repeat_rows = row_ids[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    return {
        "n_words": word_counts.astype(float),
        "word_length": (np.diff(code_point_offsets) - 1) / denominator,
        "repeated_word_share": repeat_counts / denominator,
        "top_word_share": max_counts / denominator,
        "stutter_share": np.bincount(adjacent_repeat_rows, minlength=len(texts))
        / denominator,
        "repeated_triple_share": _count_repeats(
            trigram_hashes, row_ids[2:][is_same_row], len(texts)
        )[0]
        / denominator,
    }


def _compute_line_statistics(
    texts: pa.Array, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    offsets = sizes_to_offsets(
        group_sums(
            is_nonempty, sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
        )
    )
    lines = lines.filter(is_nonempty)
    denominator = np.maximum(np.diff(offsets), 1)
    data, line_offsets = flatten_bytes(lines)
    line_hashes = mix64(lines.dictionary_encode().indices.to_numpy().astype(np.uint64))
    return {
        "words_per_line": word_counts / denominator,
        "repeated_line_share": _count_repeats(line_hashes, owners(offsets), len(texts))[
            0
        ]
        / denominator,
        "finished_line_share": group_sums(
            np.isin(data[line_offsets[1:] - 1], list(SENTENCE_TERMINATORS)), offsets
        )
        / denominator,
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    stats = _compute_character_statistics(texts) | _compute_word_statistics(texts)
    stats |= _compute_line_statistics(texts, stats["n_words"])
    return to_struct_array(**{name: stats[name] for name in STATISTIC_NAMES})


def text_statistics(text: Column) -> Column:
    """Return a struct with one double per name in `STATISTIC_NAMES`. All fields are 0 for null or empty text."""
    return blockwise_udf(
        _compute_statistics,
        make_valid_utf8(text),
        ", ".join(f"{name} DOUBLE" for name in STATISTIC_NAMES),
    )
