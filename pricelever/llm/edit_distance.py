"""Check exactly, for many string pairs at once, whether their normalized edit distance is within a threshold.

An alignment within the threshold must lie in a diagonal band of the dynamic programming (DP) matrix. Each column of
that band is a bit vector (Myers, 1999; Hyyrö, 2003), and the vectors of all pairs are packed into one long integer
as *lanes*. A dozen integer operations therefore advance every pair by one character.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pricelever.llm.arrays import sizes_to_offsets
from pricelever.llm.words import to_code_points

BITS_PER_BATCH = 2**15
# Columns processed before resolved pairs are removed from their lanes: few while many pairs remain, more at the end.
MIN_COLUMNS, MAX_COLUMNS = 32, 255
# Narrow bands with these radii around the diagonal are tried before searching the full band.
TRIAL_BAND_RADII = (8, 100)

_pack_lanes = partial(int.from_bytes, byteorder="little")


def _unpack_lanes(packed: int, like: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed.to_bytes(like.size, "little"), np.uint8).reshape(
        like.shape
    )


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return `size` characters from each start, zero-padded past the end. Equal padding preserves edit distance."""
    return sliding_window_view(data, size)[starts] * (
        np.arange(size) < (ends - starts)[:, None]
    )


def _fits_band(data: np.ndarray, pairs: np.ndarray, width: int) -> np.ndarray:
    """Return whether each pair has an alignment within its edit limit that stays in a lane of `width` bits.

    The rows of `pairs` are: start and end of the shorter string, start and end of the longer, maximum edits, and the
    lane's bit for the diagonal that ends in the DP matrix's last cell. A lane's top bit only guards against carries.
    """
    fits = np.zeros(pairs.shape[1], bool)
    active_pairs = np.arange(pairs.shape[1])
    row, row_end, column, column_end, max_edits, diagonal = pairs
    length_diff = (column_end - column) - (row_end - row)
    bits = np.arange(width)
    row = row - length_diff - diagonal
    edit_budget = max_edits - length_diff
    is_above = bits < (length_diff + diagonal)[:, None]
    is_used = np.broadcast_to(bits < width - 1, (len(row), width))
    state = np.packbits(
        [is_used & ~is_above, is_above, is_used, bits == diagonal[:, None]],
        axis=2,
        bitorder="little",
    )
    while len(active_pairs):
        step = min(
            MIN_COLUMNS + 4 * BITS_PER_BATCH // (width * len(active_pairs)), MAX_COLUMNS
        )
        band = sliding_window_view(
            _extract_padded_windows(data, row, row_end, width + step - 1), width, axis=1
        )
        chars = _extract_padded_windows(data, column, column_end, step)
        matches = np.packbits(
            np.equal(band.swapaxes(0, 1), chars.T[:, :, None], order="C"),
            bitorder="little",
        )
        (vert_pos, vert_neg, lane_mask, diagonal_mask), zero_cost_steps = (
            _pack_lanes(lanes.tobytes()) for lanes in state
        ), 0
        for match_mask in map(
            _pack_lanes, matches.view(f"V{len(matches) // step}").tolist()
        ):
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            ) & lane_mask
            horiz_pos = vert_neg | (lane_mask ^ (diag_zero | vert_pos))
            diag_shifted = (diag_zero >> 1) & lane_mask
            vert_pos = (vert_pos & diag_zero) | (lane_mask ^ (diag_shifted | horiz_pos))
            vert_neg = diag_shifted & horiz_pos
            zero_cost_steps += diag_zero & diagonal_mask
        state[0], state[1] = _unpack_lanes(vert_pos, state[0]), _unpack_lanes(
            vert_neg, state[0]
        )
        count_bytes = np.take_along_axis(
            _unpack_lanes(zero_cost_steps, state[0]),
            diagonal[:, None] // 8 + np.arange(2),
            axis=1,
        )
        edit_budget = (
            edit_budget - step + (count_bytes @ np.array([1, 256]) >> diagonal % 8)
        )
        row, column = row + step, column + step
        fits[active_pairs] = is_accepted = edit_budget >= np.maximum(
            column_end - column, 0
        )
        unresolved = np.flatnonzero(~is_accepted & (edit_budget >= 0))
        remaining = np.stack(
            [active_pairs, row, row_end, column, column_end, edit_budget, diagonal]
        )[:, unresolved]
        (
            active_pairs,
            row,
            row_end,
            column,
            column_end,
            edit_budget,
            diagonal,
        ), state = (remaining, state[:, unresolved])
    return fits


def _choose_lane_widths(num_diagonals: np.ndarray) -> np.ndarray:
    """Round up to a few distinct widths above `num_diagonals`, leaving counter bits above the tracked diagonal."""
    return np.where(
        num_diagonals < 192,
        (num_diagonals // 24 + 1) * 24,
        24 << np.frexp(num_diagonals // 24)[1],
    )


def are_similar(
    strings: pa.Array, pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Return whether 1 - edit distance / longer length >= `min_similarity`, for pairs given as two rows of indices.

    Similar strings usually take linear time. Rejecting a pair can take time quadratic in its length: about a
    second for 100,000 characters.
    """
    offsets = sizes_to_offsets(pc.utf8_length(strings).to_numpy())
    code_points = to_code_points(strings)
    sizes = np.diff(offsets)
    padding = 2 * (sizes.max(initial=0) + MAX_COLUMNS)
    data = np.pad(
        code_points.astype(np.min_scalar_type(code_points.max(initial=0))), padding
    )
    offsets = offsets + padding

    shorter, longer = np.where(sizes[pairs[0]] <= sizes[pairs[1]], pairs, pairs[::-1])
    max_edits = np.round((1 - min_similarity) * sizes[longer], 6).astype(np.int64)
    length_diff = sizes[longer] - sizes[shorter]
    by_length = np.argsort(sizes[longer])
    max_radius = (max_edits - length_diff) // 2
    is_similar = np.zeros(len(longer), bool)
    for prev_limit, limit in itertools.pairwise((-1, *TRIAL_BAND_RADII, padding)):
        radius = np.minimum(max_radius, limit)
        is_eligible = max_radius > prev_limit
        pair_params = np.stack(
            [
                offsets[shorter],
                offsets[shorter + 1],
                offsets[longer],
                offsets[longer + 1],
                max_edits,
                radius,
            ]
        )
        widths = _choose_lane_widths(length_diff + 2 * radius + 1) * (
            is_eligible & ~is_similar
        )
        for width in np.unique(widths[widths > 0]).tolist():
            selected = by_length[widths[by_length] == width]
            for batch in np.array_split(
                selected,
                min(len(selected), len(selected) * width // BITS_PER_BATCH + 1),
            ):
                is_similar[batch] = _fits_band(data, pair_params[:, batch], width)
    return is_similar
