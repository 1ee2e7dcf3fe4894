"""Segmentation lattice for a block of texts, with exact conditional probabilities for each next piece.

Texts are split into *units* (roughly words) at byte boundaries that no piece spans. Units are deduplicated, so each
is stored once. A node is a position within a unit. Nodes are ordered by the number of bytes remaining in the unit,
so the backward pass can process all units together, one byte at a time.
"""

import itertools
from typing import NamedTuple

import numpy as np

from pricelever.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from pricelever.llm.pieces import NO_PIECE, Vocabulary

# This byte never occurs in UTF-8, so no piece can match across it.
_STOP_BYTE = 0xFF
# Longer units, such as horizontal rules, are split into chunks of about this many bytes.
MAX_UNIT_BYTES = 1024


class Lattice(NamedTuple):
    """The byte offset and start node of each unit in a block, and the edges grouped by source node.

    Nodes below `n_ends` are unit end nodes. `log_chance` is an edge's log probability given its source node.
    """

    unit_starts: np.ndarray
    unit_nodes: np.ndarray
    n_ends: int
    edge_offsets: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_chance: np.ndarray


def unit_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte offsets that split the texts into units."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if not len(oversized := np.flatnonzero(np.diff(boundaries) > MAX_UNIT_BYTES)):
        return boundaries
    split_counts = (
        boundaries[oversized + 1] - boundaries[oversized] - 1
    ) // MAX_UNIT_BYTES
    split_points = np.repeat(
        boundaries[oversized], split_counts
    ) + MAX_UNIT_BYTES * concat_ranges(1, split_counts)
    # Step back over up to three UTF-8 continuation bytes to reach a character boundary.
    for _ in range(3):
        split_points -= data[split_points] >> 6 == 0b10
    return np.union1d(boundaries, split_points)


def _match_pieces(
    data: np.ndarray, starts: np.ndarray, n_ends: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces that match `data` at each node's start position, longest first, and the per-node offsets."""
    matches = []
    out_degree = np.zeros(len(starts), np.int32)
    needs_byte_fallback = np.arange(len(starts)) >= n_ends
    nodes = np.arange(n_ends, len(starts))
    positions = starts[n_ends:]
    state = np.zeros(len(nodes), np.int64)
    while len(nodes):
        state = vocabulary.transitions.take(state * 256 + data.take(positions))
        active = np.flatnonzero(state != 0)
        nodes = nodes.take(active)
        positions = positions.take(active) + 1
        state = state.take(active).astype(np.int64)
        piece = vocabulary.piece_of_state.take(state)
        match_idx = np.flatnonzero(piece != NO_PIECE)
        matched_nodes = nodes.take(match_idx)
        piece = piece.take(match_idx)
        needs_byte_fallback[matched_nodes[vocabulary.is_character.take(piece)]] = False
        out_degree[matched_nodes] = rank = out_degree.take(matched_nodes) + 1
        matches.append((matched_nodes, rank, piece))

    matched_nodes = np.flatnonzero(needs_byte_fallback)
    out_degree[matched_nodes] = rank = out_degree[matched_nodes] + 1
    matches.append(
        (matched_nodes, rank, vocabulary.byte_pieces[data[starts[matched_nodes]]])
    )
    offsets = sizes_to_offsets(out_degree)
    pieces = np.empty(offsets[-1], np.int32)
    for matched_nodes, rank, piece in matches:
        pieces[offsets[1:].take(matched_nodes) - rank] = piece
    return pieces, offsets


def _normalize_edge_weights(
    log_weights: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    edge_offsets: np.ndarray,
    levels: np.ndarray,
) -> np.ndarray:
    """Run the backward pass, converting edge weights in place to log probabilities given their source node."""
    log_beta = np.zeros(levels[-1])
    for low, high in itertools.pairwise(levels[1:].tolist()):
        edges = slice(edge_offsets[low], edge_offsets[high])
        node = source[edges] - np.int64(low)
        score = log_weights[edges] + log_beta.take(target[edges])
        max_score = np.full(high - low, -np.inf)
        np.maximum.at(max_score, node, score)
        log_beta[low:high] = max_score + np.log(
            np.bincount(node, np.exp(score - max_score.take(node)))
        )
        log_weights[edges] = score - log_beta[low:high].take(node)
    return log_weights


def build_lattice(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, alpha: float
) -> Lattice:
    """Build the segmentation lattice for a block of texts.

    A segmentation's probability is proportional to the product of its piece weights raised to the power `alpha`.
    """
    boundaries = unit_offsets(data, offsets, vocabulary)
    units = to_binary_array(data, boundaries).dictionary_encode()
    unit_bytes, unit_bounds = flatten_bytes(units.dictionary)
    sizes = np.diff(unit_bounds)
    longest_first = np.argsort(-sizes, kind="stable")
    rank = np.empty_like(longest_first)
    rank[longest_first] = np.arange(len(sizes))

    level_sizes = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]
    levels = sizes_to_offsets(level_sizes)
    bytes_left = owners(levels)
    node_rank = concat_ranges(0, level_sizes)
    delimited_bytes = np.insert(unit_bytes, unit_bounds[1:], _STOP_BYTE)
    unit_ends = (unit_bounds[1:] + np.arange(len(sizes)))[longest_first]
    piece, edge_offsets = _match_pieces(
        delimited_bytes, unit_ends.take(node_rank) - bytes_left, len(sizes), vocabulary
    )

    source = owners(edge_offsets)
    length = vocabulary.lengths.take(piece)
    target = levels.take(bytes_left.take(source) - length) + node_rank.take(source)
    log_probs = _normalize_edge_weights(
        (alpha * vocabulary.log_weights).take(piece),
        source,
        target,
        edge_offsets,
        levels,
    )
    unit_nodes = (levels[sizes] + rank).take(units.indices.to_numpy())
    return Lattice(
        boundaries[:-1],
        unit_nodes,
        len(sizes),
        edge_offsets,
        source,
        target,
        piece,
        length,
        log_probs,
    )
